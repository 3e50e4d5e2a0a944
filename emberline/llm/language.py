"""Language identification by cross-parsing.

For each language a suffix automaton is built over labelled text.  A text is read
against it as a sequence of phrases, each the longest match with any part of the
labelled text.  Text of the same language needs few, long phrases; the language
with the fewest phrases, each weighed by the length of its labelled text, wins.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.llm.words import kept_by_worker
from emberline.sources.tables import read_table

UNKNOWN = "und"
BLOCK = 1024
#: Letters with a column of their own in the tables; moves by rarer letters are looked up.
COLUMNS = 128


def suffix_automaton(text: list[int]) -> list[dict[int, int]]:
    """Transitions of each state; state 0 accepts every part of ``text`` and nothing else."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for symbol in text:
        new = len(moves)
        moves.append({})
        link.append(0)
        length.append(length[last] + 1)
        at = last
        while at >= 0 and symbol not in moves[at]:
            moves[at][symbol] = new
            at = link[at]
        if at >= 0:
            to = moves[at][symbol]
            if length[to] == length[at] + 1:
                link[new] = to
            else:
                copy = len(moves)
                moves.append(dict(moves[to]))
                link.append(link[to])
                length.append(length[at] + 1)
                link[to] = link[new] = copy
                while at >= 0 and moves[at].get(symbol) == to:
                    moves[at][symbol] = copy
                    at = link[at]
        last = new
    return moves


class PhraseReader:
    """Counts the phrases of texts against the labelled text of each language."""

    def __init__(self, labelled: dict[str, list[str]]):
        self.letter = np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)
        self.languages = sorted(labelled)
        joined = {lang: np.concatenate([np.r_[self.points(t), 0] for t in labelled[lang]]) for lang in self.languages}
        letters, counts = np.unique(np.concatenate([p[p > 0] for p in joined.values()] or [np.empty(0, np.int64)]), return_counts=True)
        self.symbols = len(letters) + 2
        self.symbol = np.ones(0x110000, np.int32)
        self.symbol[letters[np.argsort(-counts, kind="stable")]] = np.arange(2, self.symbols)
        self.symbol[0] = 0
        # A phrase costs no less than a single character, or a language with little labelled text would win everywhere.
        self.weight = [np.log2(max(self.symbols, len(joined[lang]))) for lang in self.languages]
        self.tables = [self._tables(suffix_automaton(self.symbol[joined[lang]].tolist())) for lang in self.languages]

    def _tables(self, moves: list[dict[int, int]]) -> tuple[np.ndarray, ...]:
        """Next states (as a row's start) times two, plus one where a new phrase begins.

        The first table has a column for each frequent letter.  Moves by other
        letters are kept as sorted keys and their next states, so that the size
        follows the labelled text and not the number of letters.
        """
        columns = min(COLUMNS, self.symbols)
        fresh = np.zeros(self.symbols, np.int64)
        for letter, state in moves[0].items():
            fresh[letter] = state * (letter > 1)
        fresh = fresh * columns * 2 + 1
        table = np.tile(fresh[:columns], (len(moves), 1))
        rare = []
        for state, own in enumerate(moves):
            for letter, to in own.items():
                if letter >= columns:
                    rare.append((state * self.symbols + letter, to * columns * 2))
                elif letter > 1:
                    table[state, letter] = to * columns * 2
        keys, following = np.array(sorted(rare), np.int64).reshape(-1, 2).T
        return table.astype(np.int32).ravel(), np.r_[keys, -1], np.r_[following, 0], fresh

    def points(self, text: str | None) -> np.ndarray:
        """Code points of the lower-case text, with one blank for each run of other characters than letters."""
        points = np.frombuffer((text or "").lower().encode("utf-32-le"), np.uint32)
        letter = self.letter[points]
        return np.where(letter, points, 32)[letter | np.r_[True, letter[:-1]][:len(points)]]

    def phrases(self, texts: list[np.ndarray]) -> np.ndarray:
        """Weighed phrases of each text and language.

        Texts are read side by side in blocks of 1024 characters, each of which
        begins a phrase.
        """
        blocks = [(i, t[at:at + BLOCK]) for i, t in enumerate(texts) for at in range(0, len(t), BLOCK)]
        out = np.zeros((len(texts), len(self.languages)))
        if not blocks:
            return out
        blocks.sort(key=lambda b: -len(b[1]))
        sizes = np.array([len(b) for _, b in blocks])
        grid = np.zeros((len(blocks), sizes[0]), np.int32)
        for row, (_, block) in zip(grid, blocks):
            row[:len(block)] = self.symbol[block]
        grid = np.ascontiguousarray(grid.T)
        active = np.searchsorted(-sizes, -np.arange(sizes[0]), side="left")
        owner = np.array([i for i, _ in blocks])
        columns = min(COLUMNS, self.symbols)
        rare = (grid >= columns).any(axis=1)
        for k, (table, keys, following, fresh) in enumerate(self.tables):
            state, count = np.zeros(len(blocks), np.int32), np.ones(len(blocks), np.int32)
            for column, n, has_rare in zip(grid, active, rare):
                if has_rare:
                    step = table[state[:n] + np.minimum(column[:n], columns - 1)]
                    at = np.flatnonzero(column[:n] >= columns)
                    key = state[at].astype(np.int64) // columns * self.symbols + column[at]
                    place = np.searchsorted(keys[:-1], key)
                    step[at] = np.where(keys[place] == key, following[place], fresh[column[at]])
                else:
                    step = table[state[:n] + column[:n]]
                count[:n] += step & 1
                state[:n] = step >> 1
            out[:, k] = np.bincount(owner, count, len(texts)) * self.weight[k]
        return out


def labelled_sample(docs: DataFrame, characters: int = 36_000, longest: int = 3000) -> dict[str, list[str]]:
    """Labelled passages of every language: about ``characters`` in all, or all there are.

    A text of any length serves; a long one gives ``longest`` characters from its
    middle.  Copies of a text count once.
    """
    start = F.greatest(F.lit(1), ((F.char_length("text") - longest) / 2).cast("int"))
    texts = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select(
        "lang", F.pmod(F.xxhash64("text"), F.lit(1 << 40)).alias("place"), F.substr("text", start, F.lit(longest)).alias("text"))
    held = texts.select("lang", "place", F.char_length("text").alias("n")).distinct().groupBy("lang").agg(F.sum("n").alias("held"))
    some = texts.join(F.broadcast(held), "lang").where(F.col("place").cast("double") * F.col("held") < 2.0 * characters * (1 << 40))
    found: dict[str, list[str]] = {}
    for row in sorted(some.select("lang", "place", "text").distinct().collect()):
        own = found.setdefault(row["lang"], [])
        if sum(map(len, own)) < characters:
            own.append(row["text"])
    return found


def identify_language(docs: DataFrame, labelled: dict[str, list[str]]) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``; only the text is looked at.

    ``und`` with score 0 stands for a text that is null or has no letters, or if
    nothing is labelled.  The score is the share of phrases that the winner saves
    against the next language (1 if there is no other).  The first language in
    alphabetical order wins a tie.  Columns of ``docs`` with these names are
    replaced.
    """
    own = docs.drop("lang_pred", "score")
    fingerprint = hashlib.sha256(repr(sorted(labelled.items())).encode()).hexdigest()

    def identify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader = kept_by_worker(("phrases", fingerprint), lambda: PhraseReader(labelled))
        for batch in batches:
            langs, scores = [], []
            for first in range(0, len(batch), 2000):
                texts = [reader.points(t) for t in batch["text"].iloc[first:first + 2000]]
                for text, own_counts in zip(texts, reader.phrases(texts)):
                    if not len(own_counts) or not (text != 32).any():
                        langs.append(UNKNOWN)
                        scores.append(0.0)
                        continue
                    best = int(np.argmin(own_counts))
                    others = np.delete(own_counts, best)
                    langs.append(reader.languages[best])
                    scores.append(float(1 - own_counts[best] / others.min()) if len(others) else 1.0)
            yield batch.assign(lang_pred=langs, score=scores)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in own.schema.fields)
    return own.mapInPandas(identify, f"{schema}, lang_pred string, score double")


def held_out() -> Column:
    """A third of the documents, by id, that no language is learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from labels outside the held-out third."""
    docs = read_table(spark, folder, "documents")
    labelled = labelled_sample(docs.where(~held_out()))
    return identify_language(docs.select("doc_id", "text"), labelled).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score")

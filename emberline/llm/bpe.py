"""Byte-level BPE by replaying the merges over many distinct words at once.

Texts are split into words by the tokenizer's pattern.  The distinct new words of
a batch are laid out side by side, and an index from each pair of neighbouring
tokens to the places where it stands is kept over all of them.  Merges are taken
in rank order; one merge touches only the places of its own pair and renews only
the pairs of their neighbours.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession

from emberline.llm.words import kept_by_worker
from emberline.sources.tables import read_table

#: How a text is split into words before merges apply (part of the vocabulary's definition).
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file (a base64 token and its rank on each line), by rank."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in (line.split() for line in lines if line.strip())}
    return [ranks[i] for i in range(len(ranks))]


class MergeReplay:
    """Token ids of words under a vocabulary of byte strings in rank order."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.rank = {token: i for i, token in enumerate(tokens)}
        self.of_byte = [self.rank[bytes([b])] for b in range(256)]
        self.of_pair: dict[tuple[int, int], int | None] = {}

    def merged(self, left: int, right: int) -> int | None:
        """The token that two neighbours form, if any; its id is also the merge's rank."""
        pair = left, right
        if pair not in self.of_pair:
            self.of_pair[pair] = self.rank.get(self.tokens[left] + self.tokens[right])
        return self.of_pair[pair]

    def encode(self, words: list[bytes]) -> list[list[int]]:
        """The ids of each word.

        Within a word the lowest rank goes first and the leftmost place first
        among equals.  If a merge makes a pair of a lower rank, the word's other
        places wait until that pair is merged.
        """
        if len(self.of_pair) > 300_000:
            self.of_pair.clear()
        token: list[int] = []
        word_of: list[int] = []
        for w, word in enumerate(words):
            whole = self.rank.get(word)
            ids = [whole] if whole is not None else [self.of_byte[b] for b in word]
            token += [*ids, -1]
            word_of += [w] * (len(ids) + 1)
        after = list(range(1, len(token) + 1))
        before = list(range(-1, len(token) - 1))
        places: dict[int, list[int]] = {}
        waiting: list[int] = []

        def note(at: int) -> int | None:
            left, right = token[at], token[after[at]]
            rank = self.merged(left, right) if left >= 0 <= right else None
            if rank is not None:
                if rank not in places:
                    places[rank] = []
                    heapq.heappush(waiting, rank)
                places[rank].append(at)
            return rank

        for at in range(len(token) - 1):
            note(at)
        while waiting:
            rank = heapq.heappop(waiting)
            held_back = -1
            for at in sorted(places.pop(rank)):
                right = after[at] if token[at] >= 0 else -1
                if right < 0 or token[right] < 0 or self.merged(token[at], token[right]) != rank:
                    continue
                if word_of[at] == held_back:
                    note(at)
                    continue
                token[at], token[right] = rank, -2
                after[at] = after[right]
                before[after[at]] = at
                made = [note(at)]
                if before[at] >= 0 and token[before[at]] >= 0:
                    made.append(note(before[at]))
                if any(r is not None and r < rank for r in made):
                    held_back = word_of[at]
        out: list[list[int]] = [[] for _ in words]
        for w, t in zip(word_of, token):
            if t >= 0:
                out[w].append(t)
        return out


class TextEncoder:
    """Encodes whole texts and remembers the ids of up to ``limit`` words."""

    def __init__(self, tokens: list[bytes], pattern: str, limit: int = 800_000):
        self.replay, self.split, self.limit = MergeReplay(tokens), regex.compile(pattern), limit
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """The ids of each text as little-endian 32-bit integers."""
        for first in range(0, len(texts), 500):
            split = [self.split.findall(t) if isinstance(t, str) else [] for t in texts[first:first + 500]]
            if len(self.known) > self.limit:
                self.known.clear()
            new = list(set().union(*split) - self.known.keys())
            for word, ids in zip(new, self.replay.encode([w.encode() for w in new])):
                self.known[word] = np.array(ids, "<u4").tobytes()
            for words in split:
                yield b"".join(map(self.known.__getitem__, words))


def encode_documents(docs: DataFrame, tokens: list[bytes], pattern: str = SPLIT_PATTERN,
                     report: Callable[[bytes], tuple] | None = None, report_schema: str = "ids binary") -> DataFrame:
    """``docs`` with ``ids``: the token ids of the whole text as little-endian 32-bit integers.

    No special tokens are used or recognised.  A null or empty text has no ids.
    With ``report``, the columns of ``report_schema`` that it makes of each
    document's ids take their place.  Columns of ``docs`` with the names of new
    ones are replaced.
    """
    new = [c.split()[0] for c in report_schema.split(", ")]
    own = docs.drop(*new)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = kept_by_worker(("encoder", zlib.crc32(b"".join(tokens)), pattern), lambda: TextEncoder(tokens, pattern))
        for batch in batches:
            rows = [(ids,) if report is None else report(ids) for ids in encoder.encode(batch["text"].tolist())]
            yield batch.assign(**{name: [row[i] for row in rows] for i, name in enumerate(new)})

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in own.schema.fields)
    return own.mapInPandas(encode, f"{schema}, {report_schema}")


def decode(ids: bytes, tokens: list[bytes]) -> bytes:
    """The bytes that stored ids stand for."""
    return b"".join(map(tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encoded_documents(spark: SparkSession, folder: str, ranks: str | None = None) -> DataFrame:
    """Each document's token count, digest of its ids and digest of the text decoded from them.

    ``ranks`` is the rank file; by default the multilingual one in the folder
    that the environment variable TOKENIZER_DIR names.
    """
    tokens = read_ranks(ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


    def digests(ids: bytes) -> tuple[int, str, str]:
        listed = ",".join(map(str, np.frombuffer(ids, "<u4").tolist())).encode()
        return len(ids) // 4, hashlib.sha256(listed).hexdigest(), hashlib.sha256(decode(ids, tokens)).hexdigest()

    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    schema = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    return encode_documents(docs, tokens, report=digests, report_schema=schema).drop("text")

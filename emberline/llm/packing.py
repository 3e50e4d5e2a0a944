"""Packing of tokenized documents into sequences of fixed length.

Linear grouping: large pieces are sorted by length and cut into groups of equal
size, and every length is rounded up to its group's largest.  That leaves few
distinct lengths, for which full sequences are composed and repeated as often as
the groups allow.  The documents' real pieces then take the places of the rounded
ones, and small pieces go where they fit best.

Pieces are dealt at random to cells of some thousands, which are packed
independently.  Each cell leaves about one sequence partly filled.
"""

from __future__ import annotations

import os
import string
import struct
import zlib
from collections.abc import Iterator
from itertools import filterfalse

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.llm.components import stored
from emberline.llm.words import kept_by_worker
from emberline.sources.tables import read_table

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def fullest(sizes: list[int], counts: list[int], room: int) -> list[int]:
    """How many of each size to take so that their sum is as near to ``room`` as it can be."""
    reached = [1]
    for size, count in zip(sizes, counts):
        sums = reached[-1]
        for _ in range(min(count, room // size)):
            sums |= sums << size
            sums &= (2 << room) - 1
        reached.append(sums)
    total, take = reached[-1].bit_length() - 1, [0] * len(sizes)
    for i in range(len(sizes) - 1, -1, -1):
        while not reached[i] >> total & 1:
            total -= sizes[i]
            take[i] += 1
    return take


def pack_lengths(lengths: np.ndarray, room: int, groups: int = 64, small: float = 1 / 8) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset of each piece; sequences are numbered from 0."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    order = np.argsort(-lengths, kind="stable")
    large = order[lengths[order] > room * small]
    members = [list(g) for g in np.array_split(large, min(groups, len(large)))] if len(large) else []
    sizes = [int(lengths[g[0]]) for g in members]
    used: list[int] = []

    def put(piece: int, into: int) -> None:
        sequence[piece], offset[piece] = into, used[into]
        used[into] += int(lengths[piece])

    while any(members):
        top = next(i for i, g in enumerate(members) if g)
        left = [len(g) - (i == top) for i, g in enumerate(members)]
        take = fullest(sizes, left, room - sizes[top])
        take[top] += 1
        for _ in range(min(len(g) // n for g, n in zip(members, take) if n)):
            used.append(0)
            for g, n in zip(members, take):
                for _ in range(n):
                    put(g.pop(), len(used) - 1)

    by_room: list[list[int]] = [[] for _ in range(room + 1)]
    free = 0
    for i, n in enumerate(used):
        by_room[room - n].append(i)
        free |= 1 << (room - n)
    for piece in order[len(large):]:
        size = int(lengths[piece])
        fits = free >> size
        if fits:
            at = size + (fits & -fits).bit_length() - 1
            into = by_room[at].pop()
            if not by_room[at]:
                free &= ~(1 << at)
        else:
            used.append(0)
            into = len(used) - 1
        put(piece, into)
        by_room[room - used[into]].append(into)
        free |= 1 << (room - used[into])
    return sequence, offset


class WordIds:
    """Token ids of whole texts under a tokenizer that drops white space.

    A word is what stands between ASCII white space; no token reaches over it, so
    a text's ids are those of its words.  Each new word is tokenized once and
    remembered.  After about ``limit`` words, those not met again while as many
    others came are forgotten.  Punctuation after a letter is a piece of its own, so
    "end!!" is known from "end" and "!!".  Special tokens written in a text are
    recognised, as the tokenizer does.

    Words of Latin letters alone go straight to the merges, which is faster: they are
    one piece, and only the case of their letters is normalised.
    """

    def __init__(self, vocabulary: str, limit: int = 220_000):
        from tokenizers import Tokenizer, pre_tokenizers

        self.limit, self.tokenizer = limit, Tokenizer.from_str(vocabulary)
        self.packed = [struct.pack("<I", n) for n in range(max(self.tokenizer.get_vocab().values()) + 1)]
        self.known: dict[bytes, bytes] = {}
        self.before: dict[bytes, bytes] = {}
        self.special = [t.content.encode().lower() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.lowers = self.tokenizer.normalizer is not None and self.tokenizer.normalizer.normalize_str("A") == "a"
        self.marks = "".join(m for m in string.punctuation if self.whole("a" + m) == self.whole("a") + self.whole(m)).encode()

        self.merges, as_bytes = self.tokenizer.model, pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {}
        for letter in filter(str.isalpha, map(chr, range(0x250))):
            symbols = as_bytes.pre_tokenize_str(letter.lower() if self.lowers else letter)[0][0]
            if self.merged(symbols) == self.whole(letter):
                self.letters[ord(letter)] = symbols
        self.plain = frozenset(map(chr, self.letters))
        self.unchanged = bytes(n for n, symbols in self.letters.items() if n < 128 and symbols == chr(n))

    def whole(self, text: str) -> bytes:
        """The ids of any text, by all steps of the tokenizer."""
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def merged(self, symbols: str) -> bytes:
        """The ids of one piece."""
        return b"".join([self.packed[t.id] for t in self.merges.tokenize(symbols)])

    def words(self, text: str | None) -> list[bytes]:
        """The words of a text, in lower case if that makes no difference to their ids."""
        raw = text.encode() if isinstance(text, str) else b""
        low = raw.lower() if self.lowers else raw
        return (raw if any(s in low for s in self.special) else low).split()

    def tokenized(self, word: bytes) -> bytes:
        if not word.translate(None, self.unchanged):
            return self.merged(word.decode())
        bare = word.rstrip(self.marks)
        text = bare.decode()
        if not bare or not self.plain.issuperset(text):
            return self.whole(word.decode())
        if len(bare) < len(word):
            return self.learn(bare) + self.learn(word[len(bare):])
        return self.merged(text.translate(self.letters))

    def learn(self, word: bytes) -> bytes:
        """The ids of a word, which is among the known ones from now on."""
        ids = self.known[word] = self.known.get(word) or self.before.get(word) or self.tokenized(word)
        return ids

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """The ids of each text as little-endian 32-bit integers; none for a null text."""
        for text in texts:
            if len(self.known) > self.limit:
                self.before, self.known = self.known, {}
            words, known, before = self.words(text), self.known, self.before
            for word in filterfalse(known.__contains__, words):
                known[word] = before.get(word) or self.tokenized(word)
            yield b"".join(map(known.__getitem__, words))


def word_ids(vocabulary: str) -> WordIds:
    """The word ids that this Python worker keeps for the tokenizer with the JSON text ``vocabulary``."""
    return kept_by_worker(("word ids", zlib.crc32(vocabulary.encode())), lambda: WordIds(vocabulary))


def token_pieces(docs: DataFrame, vocabulary: str, room: int = 4096, end_id: int = 1) -> DataFrame:
    """The pieces of every document: its ids and ``end_id``, cut only where they exceed ``room``.

    ``vocabulary`` is the JSON text of a tokenizer that drops white space, so the
    ids of a text are those of its words.  A null text is empty and has the
    single id ``end_id``.
    """
    end = np.array([end_id], "<u4").tobytes()

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = word_ids(vocabulary)
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"], encoder.encode(batch["text"].tolist())):
                ids += end
                rows += [(doc_id, i, at // 4, len(part) // 4, zlib.crc32(part)) for i, at in
                         enumerate(range(0, len(ids), 4 * room)) for part in (ids[at:at + 4 * room],)]
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
            yield out.astype({"doc_id": "Int64"})

    return docs.select("doc_id", "text").mapInPandas(pieces, PIECES)


def pack_documents(docs: DataFrame, vocabulary: str, room: int = 4096, cell_pieces: int = 20_000) -> DataFrame:
    """Every piece of every document with its ``sequence_id`` and ``offset``.

    ``start`` and ``length`` give the piece's span in its document's ids.
    Repeated rows and null ids are packed like any other row.
    """
    pieces = stored(token_pieces(docs, vocabulary, room), "pieces")
    cells = max(1, round(pieces.count() / cell_pieces))

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "piece", "ids_crc32"], ignore_index=True)
        sequence, offset = pack_lengths(rows["length"].to_numpy(np.int64), room)
        cell = rows.pop("cell").iloc[0]
        return rows.assign(sequence_id=(int(cell) << 32) + sequence, offset=offset)

    cell = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(cells))
    return pieces.withColumn("cell", cell).groupBy("cell").applyInPandas(pack, PIECES + ", sequence_id long, offset long")


def packed_documents(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Pack all documents into sequences of at most 4096 tokens.

    ``vocabulary`` is the tokenizer's file; by default the word-level one in the
    folder that the environment variable TOKENIZER_DIR names.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as f:
        return pack_documents(read_table(spark, folder, "documents"), f.read())

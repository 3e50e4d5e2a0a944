"""Token ids in binary files, in one or two bytes each for most.

Layout of a file (numbers are little-endian, but for the first)::

    4 bytes   EMT1
    8 bytes   number of token ids, highest byte first, so that SQL can read it
    4 bytes   number of documents
    4 bytes   number of different ids
    8 bytes   for each document: its doc_id (the smallest number stands for none)
    8 bytes   for each document: its number of ids
    4 bytes   for each different id: the id, most frequent first
    1 byte    for every four ids: control byte
    the codes

An id is written as its place among the file's ids by frequency, in as few bytes
as that takes.  Two bits of the control byte, the lowest for the first of four ids,
say how many bytes follow the first.  The control bytes stand apart from the codes,
so a reader looks up the lengths of very many ids at once and then gathers their
bytes, without a step for each id.

A file holds ascending documents.  Files are named ``part-<task>-...-c<number>.txt``
and follow each other by task, then by number.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberline.llm.packing import word_ids
from emberline.session import work_path
from emberline.sources.tables import read_table

MAGIC = b"EMT1"
NO_ID = np.iinfo(np.int64).min
#: Ids coded or decoded at once; a multiple of four.
STEP = 1 << 20
#: Lengths of the four ids of each control byte.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3).astype(np.uint8) + np.uint8(1)


def encode_ids(places: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and codes of up to ``STEP`` numbers below 2 ** 32."""
    own = np.ascontiguousarray(places, "<u4")
    extra = (own > 0xFF).astype(np.uint8) + (own > 0xFFFF) + (own > 0xFFFFFF)
    four = np.zeros(-(-len(own) // 4) * 4, np.uint8)
    four[:len(own)] = extra
    control = (four.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    return control.tobytes(), own.view(np.uint8).reshape(-1, 4)[np.arange(4) <= extra[:, None]].tobytes()


def decode_ids(control: np.ndarray, codes: np.ndarray, n: int) -> Iterator[np.ndarray]:
    """The numbers again, a step of them at a time; ``codes`` has three bytes more than are used."""
    at = 0
    for first in range(0, n, STEP):
        lengths = LENGTHS[control[first // 4:(first + STEP) // 4]].ravel()[:n - first]
        starts = np.cumsum(lengths, dtype=np.int64) - lengths + at
        out = codes[starts].astype(np.uint32)
        for more in range(1, 4):
            longer = np.flatnonzero(lengths > more)
            if not len(longer):
                break
            out[longer] |= codes[starts[longer] + more].astype(np.uint32) << np.uint32(8 * more)
        at = int(starts[-1]) + int(lengths[-1])
        yield out


def file_bytes(doc_ids: list[int], lengths: list[int], ids: bytes | bytearray) -> bytes:
    """One file of whole documents; ``ids`` are those of all of them as 32-bit integers."""
    ids = np.frombuffer(ids, "<u4")
    steps = [ids[first:first + STEP] for first in range(0, len(ids), STEP)]
    counts = np.zeros(int(ids.max(initial=0)) + 1, np.int64)
    for step in steps:
        counts += np.bincount(step, minlength=len(counts))
    by_frequency = np.argsort(-counts, kind="stable")[:np.count_nonzero(counts)]
    place = np.zeros(len(counts), "<u4")
    place[by_frequency] = np.arange(len(by_frequency))
    coded = [encode_ids(place[step]) for step in steps]
    return b"".join([MAGIC, np.array([len(ids)], ">u8").tobytes(), np.array([len(doc_ids), len(by_frequency)], "<u4").tobytes(),
                     np.array(doc_ids, "<i8").tobytes(), np.array(lengths, "<u8").tobytes(), by_frequency.astype("<u4").tobytes(),
                     *[control for control, _ in coded], *[codes for _, codes in coded]])


def documents_of(content: bytes) -> Iterator[tuple[int | None, int, bytes]]:
    """``(doc_id, start, ids)`` of each document of one file; ``start`` counts the file's ids before it."""
    if content[:4] != MAGIC:
        raise ValueError("not a file of token ids")
    n_ids = int(np.frombuffer(content, ">u8", 1, 4)[0])
    n_docs, n_different = np.frombuffer(content, "<u4", 2, 12).tolist()
    doc_ids, lengths = np.frombuffer(content, "<i8", n_docs, 20), np.frombuffer(content, "<u8", n_docs, 20 + 8 * n_docs)
    at = 20 + 16 * n_docs
    by_frequency = np.frombuffer(content, "<u4", n_different, at)
    at += 4 * n_different
    control = np.frombuffer(content, np.uint8, -(-n_ids // 4), at)
    codes = np.frombuffer(content + bytes(3), np.uint8, offset=at + len(control))
    held, start = bytearray(), 0
    more = decode_ids(control, codes, n_ids)
    for doc_id, n in zip(doc_ids.tolist(), lengths.tolist()):
        while len(held) < 4 * n:
            held += by_frequency[next(more)].tobytes()
        yield None if doc_id == NO_ID else doc_id, start, bytes(held[:4 * n])
        del held[:4 * n]
        start += n


def write_token_files(docs: DataFrame, vocabulary: str, path: str, end_id: int = 2, file_ids: int = 1 << 24) -> None:
    """Write the ids of every whole text, each followed by ``end_id``, to new files in ``path``.

    Documents are written in ascending order of ``doc_id``, those without one
    first; rows with one ``doc_id`` are in the order of their texts.  A null text
    is empty.  A file ends with the document that brings it to ``file_ids`` ids.
    ``vocabulary`` is the JSON text of a tokenizer that drops white space.
    ``path`` must not exist.
    """
    end = np.array([end_id], "<u4").tobytes()

    def files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_ids(vocabulary)
        doc_ids, lengths, ids = [], [], bytearray()
        # A batch may hold very long texts, so only some of them at a time become Python strings.
        for batch in (b.slice(first, 200) for b in batches for first in range(0, b.num_rows, 200)):
            for doc_id, own in zip(batch["doc_id"].to_pylist(), encoder.encode(batch["text"].to_pylist())):
                doc_ids.append(NO_ID if doc_id is None else doc_id)
                lengths.append(len(own) // 4 + 1)
                ids += own + end
                if len(ids) >= 4 * file_ids:
                    yield pa.record_batch({"content": [file_bytes(doc_ids, lengths, ids)]})
                    doc_ids, lengths, ids = [], [], bytearray()
        if doc_ids:
            yield pa.record_batch({"content": [file_bytes(doc_ids, lengths, ids)]})

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    # The text writer puts out the bytes of a value as they are, and one line end after it, which readers pass over.
    (ordered.mapInArrow(files, "content binary").select(F.col("content").cast("string"))
     .write.option("maxRecordsPerFile", 1).text(path))


def _files(spark: SparkSession, path: str) -> DataFrame:
    name = r"part-(\d+)-.*-c(\d+)\.txt$"
    return spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).where("length > 0").select(
        F.regexp_extract("path", name, 1).cast("long").alias("task"), F.regexp_extract("path", name, 2).cast("long").alias("number"), "content")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``(task, number, doc_id, start_in_file, ids)`` of every document in the files of ``path``.

    ``task`` and ``number`` name the file, ``start_in_file`` counts its ids before
    the document, and ``ids`` are little-endian 32-bit integers.
    """
    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for task, number, content in zip(batch["task"], batch["number"], batch["content"]):
                held, size = [], 0
                for row in documents_of(content):
                    held.append((task, number, *row))
                    size += len(row[-1])
                    if size > 1 << 24:
                        yield frame(held)
                        held, size = [], 0
                yield frame(held)

    def frame(rows: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(rows, columns=["task", "number", "doc_id", "start_in_file", "ids"]).astype({"doc_id": "Int64"})

    return _files(spark, path).mapInPandas(documents, "task long, number long, doc_id long, start_in_file long, ids binary")


def file_starts(spark: SparkSession, path: str) -> DataFrame:
    """``(task, number, ids_before)``: how many ids the files before each one hold, from their first bytes."""
    counts = _files(spark, path).select("task", "number", F.conv(F.hex(F.substring("content", 5, 8)), 16, 10).cast("long").alias("n"))
    earlier = Window.orderBy("task", "number").rowsBetween(Window.unboundedPreceding, -1)
    return counts.select("task", "number", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("ids_before"))


def tokens_on_disk(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Write all documents as token files, and return what the files say of each document.

    ``vocabulary`` is the tokenizer's file; by default the word-level one in the
    folder that the environment variable TOKENIZER_DIR names.
    """
    target = work_path(spark, "token-files")
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        write_token_files(read_table(spark, folder, "documents"), f.read(), target)
    found = read_token_files(spark, target).select(
        "task", "number", "doc_id", "start_in_file", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
    return found.join(file_starts(spark, target), ["task", "number"]).select(
        "doc_id", (F.col("start_in_file") + F.col("ids_before")).alias("start"), "n_tokens", "ids_crc32")

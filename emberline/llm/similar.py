"""Near-duplicate documents by fast similarity sketches, banding and exact comparison.

A document is the set of its distinct runs of words, four unless told otherwise.  Its sketch has 256
coordinates.  In each round every member of the set is hashed to one coordinate,
and a coordinate keeps the smallest hash of the first round that reaches it.  The
last rounds serve one coordinate each, so all are filled.  Two sketches agree in a
coordinate with a probability equal to the sets' similarity, and the number of
agreements is as concentrated as if the coordinates were independent.

Six coordinates make a band.  Sets that share a band are candidates; sets of
similarity 0.8 share none of the 42 bands in 3 of a million cases.  Sets joined by
candidate pairs form a cluster, to which their full contents are sent once.  There
they are linked if they are similar enough, and only a spanning tree of the links
leaves the cluster, so that a large group of near copies never becomes pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.llm.components import connected_components, stored
from emberline.llm.words import WordCodes, kept_by_worker, mix, window_hashes
from emberline.sources.tables import read_table

NO_ID = -(1 << 63)
#: How far a sketch may underrate the similarity of a pair that is compared (over five standard deviations).
SLACK = 0.14


def shingles(text: str | None, cache: WordCodes, width: int = 4) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``width`` words; all words as one if there are fewer."""
    codes = cache.of((text or "").encode().lower().split())
    return np.unique(window_hashes(codes, min(width, len(codes)))) if len(codes) else codes


def sketch(members: np.ndarray, size: int = 256) -> np.ndarray:
    """The ``size`` coordinates of a set that isn't empty; ``size`` is a power of two.

    A coordinate holds the round that filled it in its upper 16 bits, then the
    smallest hash of that round.
    """
    out = np.full(size, np.iinfo(np.uint64).max, np.uint64)
    shift = np.uint64(65 - size.bit_length())
    at_once = int(1.5 * size * np.log(size) / len(members)) + 1
    first = 0
    while first < size:
        rounds = np.arange(first, min(size, first + at_once), dtype=np.uint64)[:, None]
        hashed = mix(members + (rounds + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93))
        np.minimum.at(out, (hashed >> shift).astype(np.intp).ravel(), ((rounds << np.uint64(48)) | (hashed & np.uint64((1 << 48) - 1))).ravel())
        first += at_once
        if out.max() < np.iinfo(np.uint64).max:
            return out
    for at in np.flatnonzero(out == np.iinfo(np.uint64).max):
        own = np.array([size + at], np.uint64)
        hashed = mix(members + (own + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93))
        out[at] = (own[0] << np.uint64(48)) | (hashed & np.uint64((1 << 48) - 1)).min()
    return out


def bands(coordinates: np.ndarray, rows: int = 6) -> np.ndarray:
    """One 64-bit key for each ``rows`` coordinates; keys of different bands don't meet."""
    n = len(coordinates) // rows
    folded = window_hashes(coordinates[:n * rows], rows)[::rows]
    return mix(folded + np.arange(1, n + 1, dtype=np.uint64)).view(np.int64)


def set_id(members: np.ndarray) -> int:
    """A 64-bit key that depends on the set alone."""
    return int(mix(mix(members ^ np.uint64(0xA5A5A5A5A5A5A5A5)).sum(keepdims=True) + np.uint64(len(members))).view(np.int64)[0])


def _in_parts(batches: Iterator[pd.DataFrame], rows: int = 500) -> Iterator[pd.DataFrame]:
    """The same rows, few at a time, so that a worker never holds the sets of a whole batch."""
    for batch in batches:
        for first in range(0, len(batch), rows):
            yield batch.iloc[first:first + rows]


def _signatures(width: int):
    def signatures(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cache = kept_by_worker("codes", WordCodes)
        for batch in _in_parts(batches):
            sets = [shingles(t if isinstance(t, str) else None, cache, width) for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "n_shingles": [len(s) for s in sets],
                                "set_id": pd.array([set_id(s) if len(s) else None for s in sets], "Int64"),
                                "bands": [bands(sketch(s)) if len(s) else None for s in sets]})
    return signatures


def _full_sets(width: int):
    def full_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cache = kept_by_worker("codes", WordCodes)
        for batch in _in_parts(batches):
            sets = [s for t in batch["text"] if len(s := shingles(t if isinstance(t, str) else None, cache, width))]
            yield pd.DataFrame({"set_id": [set_id(s) for s in sets], "members": [s.tobytes() for s in sets],
                                "coordinates": [sketch(s).astype(np.uint8).tobytes() for s in sets]})
    return full_sets


def _tree(ids: np.ndarray, block: np.ndarray, members: list[np.ndarray], coordinates: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that join what is similar in one cluster, or in two blocks of a large one.

    Pairs whose sketches agree too seldom are passed over.  The others are taken
    in the order of their agreement, and their full sets compared unless links
    found before join them already.
    """
    least = max(0.0, percent / 100 - SLACK) * coordinates.shape[1]
    sizes, pairs = np.array([len(m) for m in members]), []
    across = block.min() != block.max()
    for i in range(len(ids) - 1):
        agree = np.count_nonzero(coordinates[i + 1:] == coordinates[i], axis=1)
        low, high = np.minimum(sizes[i], sizes[i + 1:]), np.maximum(sizes[i], sizes[i + 1:])
        near = (agree >= least) & (100 * low >= percent * high)
        if across:
            near &= block[i + 1:] != block[i]
        at = np.flatnonzero(near)
        pairs.append(np.stack([np.full(len(at), i), at + i + 1, agree[at]]))
    if not pairs:
        return []
    first, second, agree = np.concatenate(pairs, axis=1)
    root, out = list(range(len(ids))), []

    def top(x: int) -> int:
        while root[x] != x:
            root[x] = x = root[root[x]]
        return x

    for k in np.argsort(-agree, kind="stable"):
        i, j = int(first[k]), int(second[k])
        if top(i) != top(j):
            both = np.concatenate([members[i], members[j]])
            both.sort()
            shared = int((both[1:] == both[:-1]).sum())
            if 100 * shared >= percent * (len(both) - shared):
                root[top(i)] = top(j)
                out.append((int(ids[i]), int(ids[j])))
    return out


def _cluster_links(percent: int):
    def links(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["cluster", "set_id"], kind="stable", ignore_index=True)
        ids, block, cluster = (rows[c].to_numpy(np.int64) for c in ("set_id", "block", "cluster"))
        members = [np.frombuffer(m, np.uint64) for m in rows["members"]]
        coordinates = np.frombuffer(b"".join(rows["coordinates"]), np.uint8).reshape(len(rows), -1)
        out: list[tuple[int, int]] = []
        ends = [0, *(np.flatnonzero(np.diff(cluster)) + 1).tolist(), len(rows)]
        for a, b in zip(ends, ends[1:]):
            out += _tree(ids[a:b], block[a:b], members[a:b], coordinates[a:b], percent)
        return pd.DataFrame(out, columns=["a", "b"], dtype=np.int64)
    return links


def _linked_sets(signatures: DataFrame, docs: DataFrame, percent: int, width: int, block_rows: int, block_bytes: int) -> DataFrame:
    """``(node, root)`` of sets linked directly or through others.

    Small clusters share tasks.  One with more than ``block_rows`` sets, or
    ``block_bytes`` of them, is cut into blocks, and each two blocks meet in a
    task of their own.
    """
    nodes = signatures.where("set_id is not null").groupBy("set_id").agg(
        F.min(F.coalesce("doc_id", F.lit(NO_ID))).alias("doc_id"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands"))
    nodes = stored(nodes, "sets")
    keys = nodes.select("set_id", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.min("set_id").alias("low"), F.max("set_id").alias("high")).where("low < high")
    met = keys.join(shared, "key").where("set_id != low").select(F.col("set_id").alias("a"), F.col("low").alias("b"))
    clusters = connected_components(met).select(F.col("node").alias("set_id"), F.col("root").alias("cluster"))
    clustered = stored(nodes.select("set_id", "doc_id", "n").join(clusters, "set_id"), "clusters")

    sizes = clustered.groupBy("cluster").agg(F.ceil(F.greatest(F.count("*") / block_rows, F.sum("n") * 8 / block_bytes)).alias("blocks"))
    texts = docs.select("text", F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id")).join(
        clustered.select("doc_id").distinct().hint("merge"), "doc_id")
    sets = stored(texts.select("text").mapInPandas(_full_sets(width), "set_id long, members binary, coordinates binary"), "full-sets")
    shares = max(1, round((clustered.agg(F.sum("n")).first()[0] or 0) * 8 / block_bytes))
    placed = (clustered.select("set_id", "cluster").join(sizes, "cluster")
              .withColumn("block", F.pmod(F.xxhash64("set_id"), "blocks"))
              .withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
              .select("set_id", "cluster", "block",
                      F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("cluster"), F.lit(shares))).otherwise(F.col("cluster")).alias("task"),
                      F.when(F.col("blocks") == 1, -1).otherwise(F.least("block", "other")).alias("low"),
                      F.when(F.col("blocks") == 1, -1).otherwise(F.greatest("block", "other")).alias("high")))
    links = placed.join(sets, "set_id").groupBy("task", "low", "high").applyInPandas(_cluster_links(percent), "a long, b long")
    return connected_components(links)


def link_documents(docs: DataFrame, percent: int = 80, width: int = 4, block_rows: int = 2000, block_bytes: int = 16_000_000) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every row of ``docs``.

    Documents are linked if their sets of runs of ``width`` words share at least
    ``percent`` of a hundred of all runs that either holds.  ``component_id`` is the smallest ``doc_id``
    reached through links, and null only if no row reached has an id.  A text
    that is null or has no words has an empty set and is linked with nothing.
    Equal sets are compared once, whatever the number of their documents.
    """
    own = docs.select("doc_id", "text")
    signatures = stored(own.mapInPandas(_signatures(width), "doc_id long, n_shingles long, set_id long, bands array<long>"), "signatures")
    roots = _linked_sets(signatures, own, percent, width, block_rows, block_bytes)
    smallest = signatures.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("first_id"))
    known = stored(smallest.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
                   .withColumn("root", F.coalesce("root", "set_id")), "set-roots")
    smallest = known.select("set_id", "root").join(known.groupBy("root").agg(F.min("first_id").alias("first_id")), "root")
    return (signatures.select("doc_id", "n_shingles", "set_id").join(smallest.select("set_id", "first_id"), "set_id", "left")
            .withColumn("component_id", F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("first_id")))
            .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of all documents whose runs of four words are 80 % alike."""
    return link_documents(read_table(spark, folder, "documents"))

"""Near-duplicate vectors by an exact range join in metric space.

Unit vectors are compared by their Euclidean distance, which grows as the cosine
falls.  Pivots divide them into cells, each vector being at home with its nearest
pivot.  By the triangle inequality, a vector within ``r`` of one at home in
another cell lies at most ``2 r`` farther from that cell's pivot than from its
own, so it is copied there.  Each cell then finds all partners of its home
vectors on its own, in blocks that fit in memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.llm.components import connected_components, stored
from emberline.sources.tables import read_table

DEALT = "cell int, home_block int, near_block int, home boolean, row long, vector binary"


def unit_rows(vectors: list) -> np.ndarray:
    """The vectors in double precision, scaled to length 1."""
    rows = np.stack([np.asarray(v, np.float64) for v in vectors])
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _places(vectors: np.ndarray, pivots: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's home cell, and for each cell whether the vector can have partners there."""
    away = np.sqrt(np.maximum(0, 2 - 2 * vectors @ pivots.T))
    return away.argmin(axis=1), away <= away.min(axis=1, keepdims=True) + 2 * reach + 1e-7


def _deal(pivots: np.ndarray, reach: float, home_blocks: np.ndarray, near_blocks: np.ndarray, single: bool):
    """Rows for each pair of blocks of a cell: home vectors, and all that can be near them."""
    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            home, near = _places(unit_rows(batch["embedding"].tolist()), pivots, reach)
            raw = [np.asarray(v, np.float32 if single else np.float64).tobytes() for v in batch["embedding"]]
            for cell in range(len(pivots)):
                rows = []
                for at in np.flatnonzero(near[:, cell]):
                    row = int(batch["row"].iloc[at])
                    mixed = (row * 0x9E3779B97F4A7C15 >> 20) & 0xFFFFFFFF
                    if home[at] == cell:
                        rows += [(cell, mixed % home_blocks[cell], b, True, row, raw[at]) for b in range(near_blocks[cell])]
                    rows += [(cell, b, mixed % near_blocks[cell], False, row, raw[at]) for b in range(home_blocks[cell])]
                yield pd.DataFrame(rows, columns=["cell", "home_block", "near_block", "home", "row", "vector"])
    return deal


def _links(min_cosine: float, single: bool):
    """Links of one pair of blocks: their number for each home vector, and the local component of all linked."""
    def links(rows: pd.DataFrame) -> pd.DataFrame:
        ids = rows["row"].to_numpy(np.int64)
        vectors = unit_rows([np.frombuffer(v, np.float32 if single else np.float64) for v in rows["vector"]])
        home = rows["home"].to_numpy(bool)
        own, near, own_ids, near_ids = vectors[home], vectors[~home], ids[home], ids[~home]
        linked = np.zeros((len(own), len(near)), bool)
        for at in range(0, len(own), 512):
            linked[at:at + 512] = own[at:at + 512] @ near.T >= min_cosine
            linked[at:at + 512] &= own_ids[at:at + 512, None] != near_ids
        count = linked.sum(axis=1)
        some, others = np.flatnonzero(count), np.flatnonzero(linked.any(axis=0))
        linked = linked[np.ix_(some, others)]
        low, high = own_ids[some].copy(), near_ids[others].copy()
        while len(some):
            was = low.copy(), high.copy()
            for i, to in enumerate(linked):
                low[i] = min(low[i], high[to].min())
                high[to] = np.minimum(high[to], low[i])
            if (was[0] == low).all() and (was[1] == high).all():
                break
        return pd.DataFrame({"row": np.r_[own_ids[some], near_ids[others]], "root": np.r_[low, high],
                             "n": np.r_[count[some], np.zeros(len(others), np.int64)]})
    return links


def _linked_rows(valid: DataFrame, count: int, min_cosine: float, block_rows: int, most_pivots: int, single: bool) -> DataFrame:
    """``(row, root, n)`` from every pair of blocks of ``count`` vectors of one length."""
    reach = float(np.sqrt(2 - 2 * min_cosine))
    wanted = min(most_pivots, max(1, round(count / block_rows)))
    pivots = unit_rows([r[0] for r in valid.orderBy(F.xxhash64("row")).limit(wanted).select("embedding").collect()])

    def sizes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not batch.empty:
                home, near = _places(unit_rows(batch["embedding"].tolist()), pivots, reach)
                yield pd.DataFrame({"cell": np.arange(len(pivots)), "home": np.bincount(home, minlength=len(pivots)), "near": near.sum(axis=0)})

    held = (valid.mapInPandas(sizes, "cell int, home long, near long").groupBy("cell").agg(F.sum("home").alias("home"), F.sum("near").alias("near"))
            .toPandas().sort_values("cell"))
    blocks = [np.maximum(1, -(-held[c].to_numpy(np.int64) // block_rows)) for c in ("home", "near")]
    return stored(valid.mapInPandas(_deal(pivots, reach, *blocks, single), DEALT).groupBy("cell", "home_block", "near_block")
                  .applyInPandas(_links(min_cosine, single), "row long, root long, n long"), "vector-links")


def link_vectors(vectors: DataFrame, min_cosine: float = 0.9, block_rows: int = 8192, most_pivots: int = 1024) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``vectors(vec_id, embedding)``.

    Rows are linked if their cosine is at least ``min_cosine``; copies are linked
    like any others.  Vectors that are null, empty, zero or hold null or
    non-finite components link with nothing, and others only with vectors of their
    length.  ``component_id`` is the smallest ``vec_id`` reached, and null only if
    no row reached has an id.

    Each length is joined on its own.  There is one pivot for about ``block_rows``
    vectors, ``most_pivots`` at most; larger cells are compared in more blocks.
    """
    rows = stored(vectors.select("vec_id", "embedding").withColumn("row", F.monotonically_increasing_id()), "vectors")
    usable = (F.col("embedding").isNotNull() & F.exists("embedding", lambda x: x != 0)
              & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))))
    valid = rows.where(F.coalesce(usable, F.lit(False)))
    sizes = valid.groupBy(F.size("embedding").alias("size")).count().where("count > 1").collect()
    if not sizes:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    single = "float" in vectors.schema["embedding"].dataType.simpleString()
    found = reduce(DataFrame.union, [
        _linked_rows(valid.where(F.size("embedding") == s["size"]).select("row", "embedding"), s["count"], min_cosine, block_rows, most_pivots, single)
        for s in sizes])
    roots = connected_components(found.select(F.col("row").alias("a"), F.col("root").alias("b")))
    linked = (found.groupBy("row").agg(F.sum("n").alias("n_links"))
              .join(roots.withColumnRenamed("node", "row"), "row", "left"))
    all_rows = rows.select("row", "vec_id").join(linked, "row", "left").withColumn("root", F.coalesce("root", "row"))
    smallest = all_rows.groupBy("root").agg(F.min("vec_id").alias("component_id"))
    return all_rows.join(smallest, "root").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), "component_id", F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of all embeddings at a cosine of 0.9."""
    return link_vectors(read_table(spark, folder, "embeddings"))

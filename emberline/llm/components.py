"""Connected components of a distributed edge table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.session import work_path


def free_names(table: DataFrame, taken: Sequence[str]) -> dict[str, str]:
    """New names for those columns of ``table`` that have one of the names a job needs for itself."""
    return {c: f"own_{c}_{len(table.columns)}" for c in table.columns if c.lower() in taken}


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table in the shared folder and return the table."""
    spark = df.sparkSession
    path = work_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges(a, b)``; the root is the smallest node reached.

    Alternating large-star and small-star steps: every node hands its larger,
    then its smaller, neighbours to its smallest neighbour.  They end when every
    node is linked with its root alone, after a number of steps that grows with
    the logarithm of the longest chain.  Smallest neighbours are combined before
    the shuffle, so a node with very many neighbours is no single task.
    """
    now = stored(edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                 .where("u > v").distinct(), "edges")
    while not _only_stars(now):
        both = now.union(now.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        small_least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(small_least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u > v")
        now = stored(small.union(small_least).distinct(), "edges")
    roots = now.select(F.col("u").alias("node"), F.col("v").alias("root"))
    return roots.union(now.select("v", "v").distinct())


def _only_stars(edges: DataFrame) -> bool:
    """Whether each node has one smaller neighbour or only larger ones."""
    ends = edges.select(F.col("u").alias("node"), F.lit(1).alias("smaller"), F.lit(0).alias("larger")).union(
        edges.select("v", F.lit(0), F.lit(1)))
    held = ends.groupBy("node").agg(F.sum("smaller").alias("smaller"), F.max("larger").alias("larger"))
    return held.where("smaller > 1 or (smaller = 1 and larger = 1)").isEmpty()

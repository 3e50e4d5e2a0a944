"""Join operators.  Adaptive execution picks each join's strategy by measured sizes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def inner_join(left: DataFrame, right: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Equi-join; duplicate keys on both sides multiply."""
    return left.join(right, on, "inner")


def outer_join(left: DataFrame, right: DataFrame, on: str | Sequence[str],
               side: str = "right") -> DataFrame:
    if side not in ("left", "right", "full"):
        raise ValueError("side must be left, right or full")
    return left.join(right, on, side)


def merge_join(fact: DataFrame, dim: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Reduce-side (sort-merge) inner join, for two large inputs."""
    return fact.join(dim.hint("merge"), on, "inner")


def lookup_join(fact: DataFrame, dim: DataFrame, on: str | Sequence[str],
                how: str = "left", defaults: dict[str, object] | None = None) -> DataFrame:
    """Lookup of a dimension with unique keys; misses get NULL or ``defaults``."""
    out = fact.join(dim, on, how)
    for col, value in (defaults or {}).items():
        out = out.withColumn(col, F.coalesce(F.col(col), F.lit(value)))
    return out


def semi_join(left: DataFrame, right: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Rows of ``left`` whose key occurs in ``right``."""
    return left.join(right, on, "left_semi")


def anti_join(left: DataFrame, right: DataFrame, on: str | Sequence[str]) -> DataFrame:
    return left.join(right, on, "left_anti")


def cogroup(tables: Sequence[DataFrame], key: str, value: str,
            names: Sequence[str] | None = None) -> DataFrame:
    """One row per key with one sorted value list per input (empty where absent).

    The inputs are tagged and unioned, so the whole cogroup is one shuffle.
    """
    names = list(names or [f"values_{i}" for i in range(len(tables))])
    tagged = None
    for i, t in enumerate(tables):
        part = t.select(F.col(key), F.col(value).alias("__v"), F.lit(i).alias("__tag"))
        tagged = part if tagged is None else tagged.unionByName(part)

    def lst(i: int) -> Column:
        return F.sort_array(F.collect_list(F.when(F.col("__tag") == i, F.col("__v"))))

    return tagged.groupBy(key).agg(*[lst(i).alias(n) for i, n in enumerate(names)])

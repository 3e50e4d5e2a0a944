"""Row, aggregation, sorting and set operators.

Thin where Spark already states the operation (a projection is a
``select``); these functions exist for the semantics the jobs rely on:
explicit seeds for folds, integer means, repeatable samples, per-partition
profiles, side counters and sorted buckets.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

# ---------------------------------------------------------------------------
# Rows


def project(df: DataFrame, exprs: Mapping[str, Column | str]) -> DataFrame:
    """map / select / rename: one output column per (name, expression)."""
    return df.select(*[(F.col(e) if isinstance(e, str) else e).alias(n) for n, e in exprs.items()])


def filter_rows(df: DataFrame, predicate: Column | str) -> DataFrame:
    return df.where(predicate)


def flatten(df: DataFrame, col: str, out: str | None = None, with_position: bool = False) -> DataFrame:
    """flatMap: one row per element of an array column; a scalar counts as a
    one-element list; NULL or empty gives no row."""
    c = F.col(col)
    arr = c if isinstance(df.schema[col].dataType, ArrayType) else F.array(c)
    rest = [x for x in df.columns if x != col]
    if with_position:
        return df.select(*rest, F.posexplode(arr).alias("pos", out or col))
    return df.select(*rest, F.explode(arr).alias(out or col))


def sample_rows(df: DataFrame, fraction: float, with_replacement: bool = False, seed: int = 42) -> DataFrame:
    """Bernoulli sample of a table read from files (Poisson counts with replacement).

    Each row's draw is a hash of the seed and the row's place in its file, so the
    same rows are taken however the files are split.
    """
    place = F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index")
    draw = F.shiftrightunsigned(place, 11) / F.lit(float(1 << 53))
    if not with_replacement:
        return df.where(draw < fraction)
    term = total = math.exp(-fraction)
    below = [total]
    while total < 1 - 1e-12 and term > 0:
        term *= fraction / len(below)
        total += term
        below.append(total)
    times = F.size(F.filter(F.array(*map(F.lit, below)), lambda p: p <= draw))
    return df.withColumn("__copy", F.explode(F.array_repeat(F.lit(0), times))).drop("__copy")


def split_select(df: DataFrame, rules: Sequence[tuple[str, Column]], select: Sequence[str],
                 tag: str = "tag", default: str | None = None) -> DataFrame:
    """Tag each row with the first matching rule's name, then keep the chosen tags."""
    expr = F.lit(default)
    for name, cond in reversed(list(rules)):
        expr = F.when(cond, F.lit(name)).otherwise(expr)
    return df.withColumn(tag, expr).where(F.col(tag).isin(list(select)))


def query_views(sql: str, **tables: DataFrame) -> DataFrame:
    """SQL over DataFrames bound as named views (``{name}`` placeholders)."""
    first = next(iter(tables.values()))
    return first.sparkSession.sql(sql, **tables)


# ---------------------------------------------------------------------------
# Aggregation


def reduce_all(df: DataFrame, value: str) -> DataFrame:
    """Global count, sum, min, max and mean of one column."""
    return df.agg(F.count(value).alias("count"), F.sum(value).alias("sum"), F.min(value).alias("min"),
                  F.max(value).alias("max"), F.avg(value).alias("mean"))


def fold_all(df: DataFrame, value: str, zero, shards: int) -> DataFrame:
    """Global fold with a seed used once per shard and once more at the merge."""
    return df.agg((F.coalesce(F.sum(value), F.lit(0)) + F.lit(zero) * (shards + 1)).alias("total"))


def count_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """countByKey / countByValue as rows (never a driver-side map)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))


def reduce_by_key(df: DataFrame, keys: Sequence[str], aggs: Sequence[Column]) -> DataFrame:
    """reduceByKey / foldByKey: partial aggregation before the shuffle is automatic."""
    return df.groupBy(*keys).agg(*aggs)


def group_values(df: DataFrame, key: Column | str, value: str, out: str = "values") -> DataFrame:
    """groupByKey on a column or computed key: the sorted list of values per key.

    The list of a key is one row; use only where a key's values are bounded.
    """
    k = F.col(key) if isinstance(key, str) else key
    return df.groupBy(k.alias("key")).agg(F.sort_array(F.collect_list(value)).alias(out))


def two_level_aggregate(df: DataFrame, keys: Sequence[str], shard: Column | str, value: str,
                        inner: str = "max", outer: str = "sum", zero=0) -> DataFrame:
    """aggregateByKey with different inner and outer functions, such as the sum
    over shards of each shard's maximum.

    ``zero`` seeds the inner fold of every shard (so a max with seed 4 of
    [1, 3] is 4), and the shard results are combined without it.
    """
    seeded = {"max": lambda c: F.greatest(F.max(c), F.lit(zero)),
              "min": lambda c: F.least(F.min(c), F.lit(zero)),
              "sum": lambda c: F.coalesce(F.sum(c), F.lit(0)) + F.lit(zero),
              "count": lambda c: F.count(c) + F.lit(zero)}
    combine = {"max": F.max, "min": F.min, "sum": F.sum}
    s = F.col(shard) if isinstance(shard, str) else shard
    per_shard = df.groupBy(*keys, s.alias("__shard")).agg(seeded[inner](value).alias("__v"))
    return per_shard.groupBy(*keys).agg(combine[outer]("__v").alias("value"))


def mean_by_key(df: DataFrame, keys: Sequence[str], value: str, integer: bool = False) -> DataFrame:
    """Mean per key from (sum, count); ``integer`` truncates like integer division.
    A key with no values has a NULL mean."""
    s, n = F.sum(value), F.count(value)
    mean = F.when(n > 0, (s / n).cast("bigint") if integer else s / n)
    return df.groupBy(*keys).agg(mean.alias("mean"))


def partition_profile(df: DataFrame, value: str) -> DataFrame:
    """Rows, min and max of ``value`` per physical partition."""
    labelled = df.withColumn("partition_id", F.spark_partition_id())
    return labelled.groupBy("partition_id").agg(F.count(F.lit(1)).alias("rows"),
                                                F.min(value).alias("min"), F.max(value).alias("max"))


def observe_counts(df: DataFrame, name: str, metrics: Mapping[str, Column]) -> tuple[DataFrame, Observation]:
    """Side totals gathered while the DataFrame is processed (counters without a
    second pass); read ``observation.get`` after an action."""
    obs = Observation(name)
    return df.observe(obs, *[m.alias(n) for n, m in metrics.items()]), obs


# ---------------------------------------------------------------------------
# Sorting


def sort_rows(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Total order (range-partitioned sort, so no single task sorts everything)."""
    return df.orderBy(*order)


def sort_within_buckets(df: DataFrame, bucket: str, order: Sequence[Column]) -> DataFrame:
    """Rows clustered by bucket, each partition sorted by (bucket, order)."""
    return df.repartitionByRange(F.col(bucket), *order).sortWithinPartitions(F.col(bucket), *order)


def top_k(df: DataFrame, order: Sequence[Column], k: int = 10) -> DataFrame:
    """The first k rows by a lexicographic order (a top-k per task, then a merge)."""
    return df.orderBy(*order).limit(k)


def take_rows(df: DataFrame, n: int, order: Sequence[Column] | None = None) -> DataFrame:
    """take / first: at most n rows, ordered when an order is given."""
    return (df.orderBy(*order) if order else df).limit(n)


# ---------------------------------------------------------------------------
# Sets


def union_all(*tables: DataFrame) -> DataFrame:
    """Bag union by column name; duplicates stay."""
    out = tables[0]
    for t in tables[1:]:
        out = out.unionByName(t)
    return out


def distinct_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    return (df.select(*cols) if cols else df).distinct()


def connect_map(left: DataFrame, right: DataFrame, left_exprs: Mapping[str, Column | str],
                right_exprs: Mapping[str, Column | str]) -> DataFrame:
    """Merge two differently shaped inputs, each through its own projection;
    columns one side lacks are NULL."""
    return project(left, left_exprs).unionByName(project(right, right_exprs), allowMissingColumns=True)

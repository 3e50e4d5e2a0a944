"""Ordered (window) operators.

Rank-limited windows (``top_n_per_group``) plan as ``WindowGroupLimit``, which
keeps only the first rows of each key on the map side before the shuffle, so a
hot key costs no more than a cold one.

Sequence operators over one key (running extremes, positions, previous rows)
would put a whole key into one task if written as a plain keyed window.  The
``blocked_*`` helpers below split each key's sequence into blocks of a
bucketing column that grows along the order (for example arrival minute),
compute inside blocks, carry a small per-block summary across blocks, and join
it back.  A task then holds at most one block of one key, however hot the key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberline.session import work_path

_AGG = {"max": F.max, "min": F.min, "sum": F.sum}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def join_null_safe(left: DataFrame, right: DataFrame, cols: Sequence[str],
                   how: str = "inner") -> DataFrame:
    """Equi-join on ``cols`` treating NULL keys as equal; keeps left's key columns."""
    if not cols:
        raise ValueError("join_null_safe needs at least one key column")
    renamed = right
    for c in cols:
        renamed = renamed.withColumnRenamed(c, f"__r_{c}")
    cond = None
    for c in cols:
        e = left[c].eqNullSafe(renamed[f"__r_{c}"])
        cond = e if cond is None else cond & e
    out = left.join(renamed, cond, how)
    return out.drop(*[f"__r_{c}" for c in cols])


def blocked_prefix(df: DataFrame, *, value: Column, fn: str, order: Sequence[Column],
                   bucket: Column, keys: Sequence[str] = (), inclusive: bool = False,
                   descending_buckets: bool = False, out: str = "prefix") -> DataFrame:
    """Add ``out``: ``fn`` (max, min or sum) of ``value`` over the rows of the same
    key that precede each row in ``order`` (and the row itself when ``inclusive``).

    ``bucket`` must never decrease along ``order`` within a key (never
    increase, with ``descending_buckets``, which lets a reversed order use
    the same buckets).  Values are combined inside each (key, bucket) block
    with an incremental running window, across blocks with a window over the
    much smaller table of block summaries.  A sum over no rows is 0; max and
    min over no rows are NULL.  Struct values are allowed for max and min:
    the max of the earlier rows' order keys is a row's predecessor; with the
    order reversed, the min of the keys is its successor.
    """
    if fn not in _AGG:
        raise ValueError(f"fn must be one of {sorted(_AGG)}")
    agg = _AGG[fn]
    keys = list(keys)
    base = df.withColumn("__blk", bucket).withColumn("__val", value)
    end = Window.currentRow if inclusive else -1
    w_in = (Window.partitionBy(*keys, "__blk").orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, end))
    within = base.withColumn("__in", agg("__val").over(w_in))
    blocks = base.groupBy(*keys, "__blk").agg(agg("__val").alias("__bv"))
    blk_order = F.col("__blk").desc() if descending_buckets else F.col("__blk").asc()
    w_b = Window.partitionBy(*keys).orderBy(blk_order).rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(*keys, "__blk", agg("__bv").over(w_b).alias("__other"))
    joined = join_null_safe(within, blocks, [*keys, "__blk"], "left")
    if fn == "max":
        combined = F.greatest("__in", "__other")
    elif fn == "min":
        combined = F.least("__in", "__other")
    else:
        combined = F.coalesce(F.col("__in"), F.lit(0)) + F.coalesce(F.col("__other"), F.lit(0))
    return joined.withColumn(out, combined).drop("__blk", "__val", "__in", "__other")


def sequence_positions(df: DataFrame, *, keys: Sequence[str], order: Sequence[Column],
                       bucket: Column, out: str = "n") -> DataFrame:
    """1-based position of each row within its key in ``order`` (exact, blocked)."""
    return blocked_prefix(df, value=F.lit(1).cast("bigint"), fn="sum", order=order,
                          bucket=bucket, keys=keys, inclusive=True, out=out)


def stored_ranks(df: DataFrame, *, order: Sequence[Column], keys: Sequence[str] = (), out: str = "rank") -> DataFrame:
    """Write ``df`` once, in ranges of the ranking order, and return it with each row's rank in its key.

    Ranges hold about equally many rows whatever their values, so no key and no
    frequent value is ranked by a single task, and ``df`` is computed only once.
    ``order`` must be unique within a key.
    """
    path = work_path(df.sparkSession, "ranked")
    df.repartitionByRange(*keys, *order).withColumn("__part", F.spark_partition_id()).write.parquet(path)
    rows = df.sparkSession.read.parquet(path)
    earlier = Window.partitionBy(*keys).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy(*keys, "__part").agg(F.count(F.lit(1)).alias("__rows")).withColumn(
        "__before", F.coalesce(F.sum("__rows").over(earlier), F.lit(0)))
    within = F.row_number().over(Window.partitionBy(*keys, "__part").orderBy(*order))
    joined = join_null_safe(rows.withColumn("__within", within), parts.drop("__rows"), [*keys, "__part"])
    return joined.withColumn(out, F.col("__within") + F.col("__before")).drop("__part", "__within", "__before")


def neighbor_blocks(df: DataFrame, *, pos: str, before: int = 1, after: int = 0,
                    block_rows: int = 1 << 16) -> DataFrame:
    """Prepare fixed-size frames over consecutive positions ``pos`` (1, 2, ...).

    Rows are cut into blocks of ``block_rows`` positions (``__nblk``); the last
    ``before`` rows of a block are copied into the next block and the first
    ``after`` rows into the previous one, flagged ``__ctx``.  A window over
    ``neighbor_window(keys, pos)`` can then look ``before`` rows back and
    ``after`` rows ahead; drop the ``__ctx`` rows afterwards.
    """
    if before >= block_rows or after >= block_rows:
        raise ValueError("frame must be smaller than a block")
    p = F.col(pos) - 1
    blk = F.floor(p / F.lit(block_rows)).cast("bigint")
    off = F.pmod(p, F.lit(block_rows))
    slot = F.struct(blk.alias("b"), F.lit(False).alias("c"))
    nxt = F.when(off >= block_rows - before, F.struct((blk + 1).alias("b"), F.lit(True).alias("c")))
    prv = F.when(off < after, F.struct((blk - 1).alias("b"), F.lit(True).alias("c")))
    return (df.withColumn("__slot", F.explode(F.array(slot, nxt, prv)))
              .where(F.col("__slot").isNotNull())
              .withColumn("__nblk", F.col("__slot.b"))
              .withColumn("__ctx", F.col("__slot.c"))
              .drop("__slot"))


def neighbor_window(keys: Sequence[str], pos: str):
    return Window.partitionBy(*keys, "__nblk").orderBy(pos)


def drop_context(df: DataFrame) -> DataFrame:
    return df.where(~F.col("__ctx")).drop("__nblk", "__ctx")


# ---------------------------------------------------------------------------
# Plain window operators


def top_n_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                    n: int = 2, rank_col: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows of each key in ``order`` with their 1-based rank.

    ``order`` must end in a unique tie-breaker for a repeatable result.
    Plans as WindowGroupLimit (partial top-n before the shuffle).
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def adjacent_pairs(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                   value: str, out: str = "next_value") -> DataFrame:
    """Pair each row's ``value`` with the following row's in the same key."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(out, F.lead(value).over(w))


def running_aggregate(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                      value: str, fn: str = "max", out: str | None = None,
                      bucket: Column | None = None) -> DataFrame:
    """Rolling ``fn`` (sum, min or max) of ``value``, one output per input row.

    With ``bucket`` the computation is blocked (see ``blocked_prefix``).
    """
    out = out or f"running_{fn}"
    if bucket is not None:
        return blocked_prefix(df, value=F.col(value), fn=fn, order=order, bucket=bucket,
                              keys=keys, inclusive=True, out=out)
    w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumn(out, _AGG[fn](value).over(w))


def running_arg_extreme(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                        value: str, carry: Sequence[str], tie_rank: Column, fn: str = "max",
                        out: str = "arg", bucket: Column | None = None) -> DataFrame:
    """Rolling maxBy/minBy: the whole row holding the extreme so far.

    ``out`` is a struct of the number ``value`` (as ``v``) and the ``carry``
    columns of the winning row.  Of equal values, the one with the smallest
    ``tie_rank`` wins; its arrival rank makes that the earliest.
    """
    least = F.col(value) if fn == "min" else -F.col(value)
    packed = F.when(F.col(value).isNotNull(),
                    F.struct(least.alias("k"), tie_rank.alias("t"), F.col(value).alias("v"), *carry))
    if bucket is not None:
        res = blocked_prefix(df, value=packed, fn="min", order=order, bucket=bucket, keys=keys,
                             inclusive=True, out=out)
    else:
        w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
        res = df.withColumn(out, F.min(packed).over(w))
    return res.withColumn(out, F.col(out).dropFields("k", "t"))


def running_reduce(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                   rules: dict[str, str], bucket: Column | None = None) -> DataFrame:
    """Field-wise rolling merge: each field keeps its ``last`` known, ``max``, ``min`` or ``sum``.

    With ``bucket``, which must never decrease along ``order`` within a key, all
    fields are merged inside each block and then carried from block to block
    through a table with one row for each block.
    """
    fns = {"last": lambda c: F.last(c, ignorenulls=True), **_AGG}
    blocks = [] if bucket is None else ["__blk"]
    rows = df if bucket is None else df.withColumn("__blk", bucket)
    w = Window.partitionBy(*keys, *blocks).orderBy(*order)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = {f"reduce_{c}": fns[rule](c).over(running) for c, rule in rules.items()}
    if bucket is None:
        return rows.withColumns(merged)
    rows = rows.withColumns(merged | {"__more": F.lead(F.lit(True)).over(w)})
    earlier = Window.partitionBy(*keys).orderBy("__blk").rowsBetween(Window.unboundedPreceding, -1)
    before = rows.where(F.col("__more").isNull()).select(
        *keys, "__blk", *[fns[rule](f"reduce_{c}").over(earlier).alias(f"__before_{c}") for c, rule in rules.items()])
    combine = {"last": F.coalesce, "max": F.greatest, "min": F.least,
               "sum": lambda a, b: F.coalesce(a + b, a, b)}
    joined = join_null_safe(rows, before, [*keys, "__blk"])
    return joined.withColumns({f"reduce_{c}": combine[rule](F.col(f"reduce_{c}"), F.col(f"__before_{c}")) for c, rule in rules.items()}
                              ).drop("__blk", "__more", *[f"__before_{c}" for c in rules])


def split_hot_keys(df: DataFrame, keys: Sequence[str], threshold: int) -> tuple[DataFrame, DataFrame]:
    """(rows of ordinary keys, rows of hot keys): hot keys hold more than
    ``threshold`` rows.

    The hot-key set has at most rows / threshold entries; adaptive execution
    sees its measured size and broadcasts it when small, so splitting costs
    one partial-aggregated count pass.
    """
    hot = (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__rows"))
             .where(F.col("__rows") > threshold).select(*keys))
    return df.join(hot, list(keys), "left_anti"), df.join(hot, list(keys), "left_semi")

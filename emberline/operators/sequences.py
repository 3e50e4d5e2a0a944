"""Sequences of events: steps that the caller names, in strict or relaxed order, within a time limit."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Step:
    """One step of a sequence.

    ``when`` tells which rows can take the step.  With ``directly``, only the very
    next row after the step before can.  With ``until``, the step takes in all rows
    that meet ``when`` up to the next row that meets ``until``; the sequence goes on
    with that row (the following step may take it) or ends there.
    """

    name: str
    when: Column
    directly: bool = False
    until: Column | None = None


def match_sequence(df: DataFrame, keys: Sequence[str], time: str, steps: Sequence[Step], within: int,
                   carry: Sequence[str], order: Sequence[Column] = ()) -> DataFrame:
    """Each row that takes the first step, with the earliest way to complete the sequence from there.

    Rows of one key follow each other by ``time``, then by the values of ``order``.  The result has the
    keys, one struct for each step with the columns ``carry`` of its (first) row and
    ``rows``, the number of rows it took in, and ``ended``, the time of the last row.
    Of matches that end with the same row, the one with the earliest steps counts.  If
    no match ends within ``within`` units of ``time``, ``ended``, the later steps
    and the first one's ``rows`` are null.  Rows without a time take no part.

    A match that starts in one stretch of ``within`` units ends in the next one at the
    latest, so each stretch is searched with a copy of its successor: one shuffle for
    any number of steps, and a task never needs more than two stretches of one key.
    """
    if within <= 0 or not steps:
        raise ValueError("a sequence needs steps and a time limit above 0")
    flags = {f"__when{i}": s.when for i, s in enumerate(steps)} | {
        f"__until{i}": s.until for i, s in enumerate(steps) if s.until is not None}
    rows = df.where(F.col(time).isNotNull()).select(
        *[F.col(k).alias(f"__key{i}") for i, k in enumerate(keys)], F.col(time).alias("__time"),
        F.struct(*carry).alias("__row"), F.struct(F.lit(0), *[c.alias(f"o{i}") for i, c in enumerate(order)]).alias("__order"),
        *[F.coalesce(f, F.lit(False)).alias(name) for name, f in flags.items()])
    if not any(s.directly for s in steps):
        rows = rows.where(" or ".join(flags))
    own = F.floor(F.col("__time") / within)
    rows = rows.withColumn("__stretch", F.explode(F.array(own, own - 1)))
    stretch = Window.partitionBy(*[f"__key{i}" for i in range(len(keys))], "__stretch")
    rows = rows.withColumn("__n", F.row_number().over(stretch.orderBy("__time", "__order")))
    backwards = stretch.orderBy(F.desc("__n"))
    later = backwards.rowsBetween(Window.unboundedPreceding, -1)
    from_here = backwards.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    # __match: the earliest completion of the steps from this one on, if this row takes it.
    for i in reversed(range(len(steps))):
        step, last = steps[i], i + 1 == len(steps)
        taken = F.lit(1).cast("bigint")
        if step.until is not None:
            if last:
                rest = F.struct(F.col("__n").alias("end"), F.col("__time").alias("at"))
            else:
                rest = F.col("__match") if steps[i + 1].directly else F.min("__match").over(from_here)
            rows = rows.withColumn("__rest", rest).withColumn("__taken", F.count_if(f"__when{i}").over(from_here))
            closing = F.when(F.col(f"__until{i}"), F.struct("__n", "__taken", "__rest"))
            rows = rows.withColumn("__closing", F.min(closing).over(later))
            taken, rest = F.col("__taken") - F.col("__closing.__taken"), F.col("__closing.__rest")
        elif last:
            rest = F.struct(F.col("__n").alias("end"), F.col("__time").alias("at"))
        else:
            rest = F.lag("__match").over(backwards) if steps[i + 1].directly else F.min("__match").over(later)
        rows = rows.withColumn("__then", rest)
        path = F.array(F.struct("__n", taken.alias("rows"), "__row"))
        if not last:
            path = F.concat(path, "__then.path")
        rows = rows.withColumn("__match", F.when(F.col(f"__when{i}") & F.col("__then").isNotNull(), F.struct(
            "__then.end", "__then.at", path.alias("path"))))

    starts = rows.where(F.col("__when0") & (F.col("__stretch") == own)).withColumn(
        "__match", F.when(F.col("__match.at") <= F.col("__time") + within, F.col("__match")))
    found = [F.get("__match.path", F.lit(i)) for i in range(len(steps))]
    fields = lambda row, n: F.struct(*[row[c].alias(c) for c in carry], n.alias("rows"))
    return starts.select(
        *[F.col(f"__key{i}").alias(k) for i, k in enumerate(keys)], fields(F.col("__row"), found[0]["rows"]).alias(steps[0].name),
        *[F.when(F.col("__match").isNotNull(), fields(f["__row"], f["rows"])).alias(s.name) for s, f in zip(steps[1:], found[1:])],
        F.col("__match.at").alias("ended"))

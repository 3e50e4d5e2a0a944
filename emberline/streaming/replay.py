"""Stored tables played back to a stream job in the order in which their rows came."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def land_in_order(df: DataFrame, column: str, slices: int, folder: str) -> Iterator[int]:
    """Write ``df`` to ``folder`` in ``slices`` steps of ascending ``column`` values.

    After each step the caller can run its stream over what has landed, so a job
    meets a table's past as it would have met it live.  Steps hold about equally
    many rows; rows with equal values land together, rows without a value first.
    """
    cuts = sorted(set(df.approxQuantile(column, [i / slices for i in range(1, slices)], 0.01))) if slices > 1 else []
    step = sum((F.when(F.col(column) > cut, 1).otherwise(0) for cut in cuts), F.lit(0))
    for i in range(len(cuts) + 1):
        df.where(step == i).write.mode("append").parquet(folder)
        yield i

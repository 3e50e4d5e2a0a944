"""Event-time operators in batch form: watermarks, lateness and windows.

Arrival order is an explicit column list (a DataFrame has no order of its
own).  Watermark-like prefix maxima over the whole input are computed by
``blocked_prefix`` in arrival-time blocks, so no single task sees the whole
stream.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.operators.windows import blocked_prefix


def watermark_before(df: DataFrame, *, ts: str, order: Sequence[Column], delay: int,
                     bucket: Column, marker: Column | None = None, inclusive: bool = False,
                     out: str = "wm") -> DataFrame:
    """Watermark per row: the greatest ``ts`` among rows arriving before it
    (and itself when ``inclusive``), minus ``delay``; NULL before any row.

    With ``marker``, only rows where it is true advance the watermark
    (punctuated watermark).
    """
    value = F.col(ts) if marker is None else F.when(marker, F.col(ts))
    res = blocked_prefix(df, value=value, fn="max", order=order, bucket=bucket,
                         inclusive=inclusive, out="__hw")
    return res.withColumn(out, F.col("__hw") - F.lit(delay)).drop("__hw")


def lateness_status(df: DataFrame, *, ts: str, order: Sequence[Column], size: int,
                    delay: int, lateness: int, bucket: Column) -> DataFrame:
    """Classify rows as 'on_time', 'revision' or 'late' for tumbling windows of
    ``size`` seconds: late when the watermark has passed the window end plus
    the allowed lateness, a revision when it has passed the window end."""
    with_wm = watermark_before(df, ts=ts, order=order, delay=delay, bucket=bucket)
    end = F.col(ts) - F.pmod(F.col(ts), F.lit(size)) + F.lit(size)
    wm = F.col("wm")
    status = (F.when(wm >= end + F.lit(lateness), "late")
               .when(wm >= end, "revision")
               .otherwise("on_time"))
    return with_wm.withColumn("status", status).drop("wm")


def tumbling_start(ts: Column | str, size: int) -> Column:
    """Start of the epoch-aligned half-open tumbling window holding ``ts``."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return c - F.pmod(c, F.lit(size))


def sliding_windows(ts_seconds: Column | str, size: str, slide: str) -> Column:
    """Every [start, end) window of length ``size`` starting at multiples of ``slide``."""
    c = F.col(ts_seconds) if isinstance(ts_seconds, str) else ts_seconds
    return F.window(F.timestamp_seconds(c), size, slide)


def session_windows(ts_seconds: Column | str, gap: str) -> Column:
    c = F.col(ts_seconds) if isinstance(ts_seconds, str) else ts_seconds
    return F.session_window(F.timestamp_seconds(c), gap)


def processing_time_window(df: DataFrame, keys: Sequence[str], size: str,
                           clock: str | None = None) -> DataFrame:
    """Counts per key in windows of arrival (processing) time.

    ``clock`` names an arrival-time column; without it the ingest time
    (``current_timestamp``) is used, as a processing-time window would.
    """
    t = F.col(clock) if clock else F.current_timestamp()
    w = F.window(t, size)
    return (df.groupBy(*keys, w.alias("w")).agg(F.count(F.lit(1)).alias("rows"))
              .select(*keys, F.col("w.start").alias("window_start"),
                      F.col("w.end").alias("window_end"), "rows"))


def with_event_time(df: DataFrame, ts: str, unit: str = "s", delay: str = "0 seconds",
                    out: str = "event_time") -> DataFrame:
    """Add a TIMESTAMP event-time column from epoch seconds/millis (converted once,
    at the scan) and declare a watermark of ``delay`` behind the highest time seen."""
    conv = {"s": F.timestamp_seconds, "ms": F.timestamp_millis, "us": F.timestamp_micros}[unit]
    return df.withColumn(out, conv(F.col(ts))).withWatermark(out, delay)


def process_window(df: DataFrame, keys: Sequence[str], ts: str, size: int, fn, schema: str) -> DataFrame:
    """Run ``fn(key, rows)`` over every complete tumbling window of ``size``
    seconds per key (``key`` ends with the window start); rows of one window
    are handed to the function together, so windows must stay small."""
    start = tumbling_start(ts, size).alias("window_start")
    return df.withColumn("window_start", start).groupBy(*keys, "window_start").applyInPandas(fn, schema)

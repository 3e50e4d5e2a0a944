"""Time normalisation: epoch numbers and text layouts to UTC timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ACTION_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
ACCESS_LOG_TIME_FORMAT = "dd/MM/yyyy:HH:mm:ss"


def to_timestamp(col: Column | str, unit_or_format: str) -> Column:
    """TIMESTAMP from epoch ``s``/``ms``/``us`` numbers or from a text layout.

    Unparsable text gives NULL instead of failing the job.
    """
    c = F.col(col) if isinstance(col, str) else col
    if unit_or_format == "s":
        return F.timestamp_seconds(c)
    if unit_or_format == "ms":
        return F.timestamp_millis(c)
    if unit_or_format == "us":
        return F.timestamp_micros(c)
    return F.try_to_timestamp(c, F.lit(unit_or_format))


def normalize_time(df, col: str, unit_or_format: str, prefix: str | None = None):
    """Add ``<prefix>_ts`` (timestamp), ``<prefix>_day`` (date) and ``<prefix>_hour`` ('HH')."""
    p = prefix or col
    ts = to_timestamp(col, unit_or_format)
    return (df.withColumn(f"{p}_ts", ts)
              .withColumn(f"{p}_day", utc_date(F.col(f"{p}_ts")))
              .withColumn(f"{p}_hour", utc_hour(F.col(f"{p}_ts"))))


def epoch_day(col: Column | str) -> Column:
    """UTC DATE of epoch seconds (independent of the session time zone)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_from_unix_date(F.floor(c / 86400).cast("int"))


def parse_utc(col: Column | str, fmt: str) -> Column:
    """TIMESTAMP from text in layout ``fmt`` read as UTC, whatever the session zone.

    Unparsable text gives NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.try_to_timestamp(F.concat(c, F.lit("+00:00")), F.lit(fmt + "XXX"))


def _epoch_seconds(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.unix_seconds(c)


def utc_date(col: Column | str) -> Column:
    """UTC calendar date of a timestamp, computed from its epoch seconds, so it
    does not depend on the session time zone (or its daylight-saving shifts)."""
    return F.date_from_unix_date(F.floor(_epoch_seconds(col) / 86400).cast("int"))


def utc_hour(col: Column | str) -> Column:
    """UTC hour of day of a timestamp as two-digit text ('00'-'23')."""
    hour = F.pmod(F.floor(_epoch_seconds(col) / 3600), F.lit(24))
    return F.lpad(hour.cast("string"), 2, "0")


def utc_day_text(col: Column | str) -> Column:
    """UTC date of a timestamp as 'yyyy-MM-dd' text."""
    return utc_date(col).cast("string")

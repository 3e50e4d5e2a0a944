"""Tables laid out along a space-filling curve, so that filters on any of several columns read few files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, TimestampType


def _as_number(df: DataFrame, name: str) -> Column:
    """A number that grows with the column; texts count by their first six bytes."""
    kind = df.schema[name].dataType
    if isinstance(kind, StringType):
        first = F.rpad(F.hex(F.substring(F.encode(name, "utf-8"), 1, 6)), 12, "0")
        return F.conv(first, 16, 10).cast("double")
    if kind.simpleString() == "date":
        return F.unix_date(name).cast("double")
    return F.col(name).cast("timestamp").cast("double") if isinstance(kind, TimestampType) else F.col(name).cast("double")


def curve_position(df: DataFrame, cols: Sequence[str], bits: int = 8, out: str = "position") -> DataFrame:
    """Add ``out``, the place of each row on a Z-shaped curve through the ranges of ``cols``.

    Each column is cut into ``2 ** bits`` ranges that hold about equally many rows;
    nulls count as smallest.  The numbers of a row's ranges are mixed bit by bit,
    the first column's bit first, so rows near each other on the curve are near
    each other in every column.  The range bounds are the only values that reach
    the driver.
    """
    if len(cols) * bits > 62:
        raise ValueError("too many columns for this number of bits")
    names = {f"__value{i}": _as_number(df, c) for i, c in enumerate(cols)}
    rows = df.withColumns(names)
    shares = [i / 2**bits for i in range(1, 2**bits)]
    bounds = rows.agg(*[F.percentile_approx(v, shares, 20 * 2**bits).alias(v) for v in names]).first()
    known = [v for v in names if bounds[v]]
    rows = rows.withColumns({f"__range{v}": F.lit(0) for v in names} | {out: F.lit(0).cast("bigint")})
    # A search by halves: each step finds the next bit of every column's range.
    for bit in reversed(range(bits)):
        above = {v: F.coalesce(F.col(v) >= F.get(F.lit(bounds[v]), F.col(f"__range{v}") + (2**bit - 1)), F.lit(False)).cast("int")
                 for v in known}
        rows = rows.withColumns({f"__above{v}": a for v, a in above.items()})
        place = F.col(out)
        for v in names:
            place = place * 2 + (F.col(f"__above{v}") if v in known else 0)
        rows = rows.withColumns({f"__range{v}": F.col(f"__range{v}") + F.col(f"__above{v}") * 2**bit for v in known} | {out: place})
    return rows.drop(*names, *[f"__range{v}" for v in names], *[f"__above{v}" for v in names])


def write_clustered(df: DataFrame, cols: Sequence[str], path: str, files: int, bits: int = 8,
                    mode: str = "errorifexists") -> None:
    """Write ``df`` as about ``files`` Parquet files that each cover small ranges of all ``cols``.

    The files' minima and maxima then let Spark skip most of them for a filter on
    any of the columns, and Bloom filters most row groups that lack a value asked
    for.  Rows that are alike in all ``cols`` are spread by their other columns,
    so no frequent value makes one large file.
    """
    placed = curve_position(df, cols, bits, "__position")
    spread = F.xxhash64(*[c for c in df.columns if df.schema[c].dataType.typeName() != "map"])
    laid = placed.repartitionByRange(files, "__position", spread).sortWithinPartitions("__position", *cols).drop("__position")
    blooms = {f"parquet.bloom.filter.enabled#{c}": "true" for c in cols}
    laid.write.mode(mode).options(**blooms).parquet(path)

"""Fixed-width record layouts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def extract_fixed_width(df: DataFrame, col: str,
                        layout: Sequence[tuple[str, int, int, str]]) -> DataFrame:
    """Cut typed fields from fixed positions.

    ``layout`` holds (name, start, end, type) with 0-based, end-exclusive
    positions; text that does not parse as the type gives NULL.  Signed
    numbers such as '+0123' and '-0048' parse as integers.
    """
    fields = []
    for name, start, end, typ in layout:
        piece = F.substring(F.col(col), start + 1, end - start)
        fields.append((piece if typ == "string" else piece.try_cast(typ)).alias(name))
    return df.select("*", *fields)

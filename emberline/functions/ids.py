"""Sentinel handling and comma-joined id lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A missing id in clickstream logs is written as -1 and a missing keyword or
# id list as the text 'null'.
MISSING_ID = -1
MISSING_TEXT = "null"

_INTEGER_PIECE = r"^[+-]?[0-9]+$"


def id_or_null(col: Column | str) -> Column:
    """BIGINT id with the -1 sentinel read as NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c != F.lit(MISSING_ID), c)


def text_or_null(col: Column | str) -> Column:
    """Text with the 'null' sentinel read as NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c != F.lit(MISSING_TEXT), c)


def parse_id_list(col: Column | str) -> Column:
    """ARRAY<BIGINT> from a comma-joined list, in written order.

    Pieces are trimmed; pieces that are not integers are dropped; the text
    'null' (or NULL) gives NULL.  Repeated ids stay repeated.
    """
    c = F.col(col) if isinstance(col, str) else col
    pieces = F.transform(F.split(c, ","), lambda p: F.trim(p))
    ints = F.transform(
        F.filter(pieces, lambda p: p.rlike(_INTEGER_PIECE)),
        lambda p: p.try_cast("bigint"))
    return F.when(c.isNotNull() & (c != F.lit(MISSING_TEXT)),
                  F.filter(ints, lambda x: x.isNotNull()))

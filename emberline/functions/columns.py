"""Derived columns by name: text, numeric and collection expressions.

Specs map an output name to a built-in expression, so derived columns stay
inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TEXT = {
    "length": lambda c: F.length(c),
    "lower": lambda c: F.lower(c),
    "upper": lambda c: F.upper(c),
    "first_char": lambda c: F.substring(c, 1, 1),
    "words": lambda c: F.split(c, " "),
    "trimmed": lambda c: F.trim(c),
}

NUMERIC = {
    "as_long": lambda c: c.try_cast("bigint"),
    "as_double": lambda c: c.try_cast("double"),
    "abs": lambda c: F.abs(c),
    "is_even": lambda c: F.pmod(c, F.lit(2)) == 0,
}

COLLECTION = {
    "size": lambda c: F.size(c),
    "tail": lambda c: F.slice(c, 2, F.greatest(F.size(c) - 1, F.lit(0))),
    "sorted": lambda c: F.sort_array(c),
    "distinct": lambda c: F.array_distinct(c),
}


def _derive(df: DataFrame, col: str, specs: Mapping[str, str], table: dict) -> DataFrame:
    return df.withColumns({out: table[name](F.col(col)) for out, name in specs.items()})


def derive_text_columns(df: DataFrame, col: str, specs: Mapping[str, str]) -> DataFrame:
    """e.g. ``{"n": "length", "initial": "first_char"}``."""
    return _derive(df, col, specs, TEXT)


def derive_numeric_columns(df: DataFrame, col: str, specs: Mapping[str, str]) -> DataFrame:
    return _derive(df, col, specs, NUMERIC)


def derive_collections(df: DataFrame, col: str, specs: Mapping[str, str]) -> DataFrame:
    return _derive(df, col, specs, COLLECTION)


def ratio(a: Column | str, b: Column | str) -> Column:
    """a / b, NULL when b is 0."""
    return F.try_divide(F.col(a) if isinstance(a, str) else a, F.col(b) if isinstance(b, str) else b)


def lookup(map_col: Column, key: Column, default=None) -> Column:
    """Map lookup with a default for missing keys."""
    return F.coalesce(F.try_element_at(map_col, key), F.lit(default))

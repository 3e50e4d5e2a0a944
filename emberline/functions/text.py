"""Tokenizers and text normalisation."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

# Java regex for one run of Unicode white space (the White_Space property).
WHITESPACE_RUN = r"(?U)\s+"
# Single-space and lower-cased non-word tokenizers, the other two styles of
# word counting the jobs offer.
SINGLE_SPACE = " "
NON_WORD_RUN = r"(?U)\W+"


def tokens(col: Column | str, style: str = "whitespace") -> Column:
    """ARRAY<STRING> of tokens of a text column; empty tokens are dropped.

    ``whitespace`` splits on runs of Unicode white space and keeps case and
    punctuation; ``space`` splits on single spaces; ``word`` lower-cases and
    splits on runs of non-word characters.
    """
    c = F.col(col) if isinstance(col, str) else col
    if style == "whitespace":
        parts = F.split(c, WHITESPACE_RUN)
    elif style == "space":
        parts = F.split(c, SINGLE_SPACE)
    elif style == "word":
        parts = F.split(F.lower(c), NON_WORD_RUN)
    else:
        raise ValueError(f"unknown tokenizer style {style!r}")
    return F.filter(parts, lambda t: F.length(t) > 0)


def _normalize_keyword(text: str | None) -> str | None:
    if text is None:
        return None
    return unicodedata.normalize("NFC", text).strip().lower()


@pandas_udf(T.StringType())
def normalize_keyword(texts: pd.Series) -> pd.Series:
    """Unicode NFC, surrounding white space removed, then Unicode lower case.

    Spark has no built-in Unicode normalisation, so this runs as an
    Arrow-batched function; callers apply it to distinct values only.
    """
    return texts.map(_normalize_keyword)


def strip_trailing(col: Column | str, ch: str = " ") -> Column:
    """Remove trailing runs of one character (e.g. blanks before splitting)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, "[" + ch + "]+$", "")

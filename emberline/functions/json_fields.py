"""JSON decoding with declared schemas (no inference per batch)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# App marketing events: {"userId", "behavior", "channel", "timestamp" (epoch millis)}.
MARKETING_SCHEMA = "userId BIGINT, behavior STRING, channel STRING, timestamp BIGINT"

# Change records of the member table.
VIEWER_IMAGE = "viewer_id BIGINT, age INT, gender STRING, occupation STRING, zip STRING"
VIEWER_CHANGE_SCHEMA = (f"op STRING, ts_ms BIGINT, source STRUCT<lsn: BIGINT>, "
                        f"before STRUCT<viewer_id: BIGINT>, after STRUCT<{VIEWER_IMAGE}>")


def parse_json(col: Column | str, schema: str) -> Column:
    """Struct of the declared fields; text that does not parse gives NULL fields."""
    c = F.col(col) if isinstance(col, str) else col
    return F.from_json(c, schema, {"mode": "PERMISSIVE"})


def transform_json(df: DataFrame, col: str, schema: str, predicate: Column) -> DataFrame:
    """Decode ``col``, keep rows where ``predicate`` (over the decoded struct ``j``)
    holds, and encode the struct as JSON again into ``col``."""
    decoded = df.withColumn("j", parse_json(col, schema))
    return decoded.where(predicate).withColumn(col, F.to_json("j")).drop("j")

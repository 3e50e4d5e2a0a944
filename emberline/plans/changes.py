"""Change-data jobs: member change records applied to the member snapshot.

Change records carry an operation (c, u, d), a log sequence number ``lsn``
that orders one key's changes, and before/after images.  The latest change per
key decides; deletes are kept as markers in the maintained state so an older
change arriving later cannot bring a row back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.functions.json_fields import VIEWER_CHANGE_SCHEMA, parse_json
from emberline.session import work_path
from emberline.sources.tables import read_table, stream_table
from emberline.streaming.keyed import KeyedTable
from emberline.streaming.sinks import run_available_now

CDC_TOPIC = "viewer_cdc"
IMAGE_COLUMNS = ["age", "gender", "occupation", "zip"]
# Snapshot rows rank below every change: they carry this sequence number.
SNAPSHOT_LSN = -(1 << 62)


def parsed_changes(records: DataFrame) -> DataFrame:
    """Every change record with its parsed fields and a ``valid`` flag.

    Valid records parse as JSON with op c, u or d, a numeric source.lsn and
    a key (after.viewer_id for c/u, before.viewer_id for d).
    """
    j = parse_json("value", VIEWER_CHANGE_SCHEMA)
    rows = records.where(F.col("topic") == CDC_TOPIC).select("partition", "offset", j.alias("j"))
    op = F.col("j.op")
    key = F.when(op == "d", F.col("j.before.viewer_id")).otherwise(F.col("j.after.viewer_id"))
    valid = (op.isin("c", "u", "d") & F.col("j.source.lsn").isNotNull() & key.isNotNull())
    return rows.select(
        "partition", "offset", key.alias("viewer_id"), op.alias("op"),
        F.col("j.source.lsn").alias("lsn"), F.col("j.ts_ms").alias("ts_ms"),
        *[F.when(op != "d", F.col(f"j.after.{c}")).alias(c) for c in IMAGE_COLUMNS],
        F.coalesce(valid, F.lit(False)).alias("valid"))


def changes_since(records: DataFrame, start_ms: int = 0) -> DataFrame:
    """Typed change feed from ``start_ms`` (event time of the change), duplicates kept."""
    ch = parsed_changes(records).where(F.col("valid") & (F.col("ts_ms") >= start_ms))
    return ch.select("partition", "offset", "viewer_id", "op", "lsn", "ts_ms", *IMAGE_COLUMNS)


def _images(rows: DataFrame) -> DataFrame:
    """A key and, as one value ``s`` that orders its changes, the state after each of them."""
    return rows.select("viewer_id", F.struct(F.col("lsn"), (F.col("op") == "d").alias("deleted"), *IMAGE_COLUMNS).alias("s"))


def _latest(rows: DataFrame) -> DataFrame:
    """Latest state per key: greatest lsn wins (duplicates of one lsn count once)."""
    return _images(rows).groupBy("viewer_id").agg(F.max("s").alias("s")).select("viewer_id", "s.*")


def _snapshot_events(snapshot: DataFrame) -> DataFrame:
    return snapshot.select("viewer_id", F.lit(SNAPSHOT_LSN).alias("lsn"), F.lit("r").alias("op"),
                           *IMAGE_COLUMNS)


def _change_events(changes: DataFrame) -> DataFrame:
    return changes.where(F.col("valid")).select("viewer_id", "lsn", "op", *IMAGE_COLUMNS)


def apply_changes(snapshot: DataFrame, records: DataFrame) -> DataFrame:
    """Current member table: the snapshot with all valid changes applied."""
    events = _change_events(parsed_changes(records)).unionByName(_snapshot_events(snapshot))
    return _visible(_latest(events))


def _visible(state: DataFrame) -> DataFrame:
    return state.where(~F.col("deleted")).select("viewer_id", *IMAGE_COLUMNS)


def member_table(target: str) -> KeyedTable:
    """The maintained member states, delete markers included."""
    return KeyedTable(target, ["viewer_id"], {"s": F.max("s")}, prepare=lambda parsed: _images(_change_events(parsed)))


def current_members(spark: SparkSession, target: str) -> DataFrame:
    """The members that the maintained states leave visible."""
    return _visible(member_table(target).read(spark).select("viewer_id", "s.*"))


class ChangeApplier:
    """foreachBatch sink maintaining the member state (with delete markers) and a
    per-batch count of skipped malformed records."""

    def __init__(self, target: str, snapshot: DataFrame):
        self.table = member_table(target)
        self.table.start_with(_images(_snapshot_events(snapshot)))
        self.metrics = target + "_malformed"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        parsed = parsed_changes(batch).persist()
        try:
            (parsed.where(~F.col("valid")).agg(F.count(F.lit(1)).alias("malformed"))
             .withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
             .parquet(f"{self.metrics}/batch_id={batch_id}"))
            self.table(parsed, batch_id)
        finally:
            parsed.unpersist()


def apply_change_stream(snapshot: DataFrame, change_stream: DataFrame, target: str,
                        checkpoint: str) -> None:
    run_available_now(change_stream.writeStream.foreachBatch(ChangeApplier(target, snapshot)),
                      checkpoint)


# ---------------------------------------------------------------------------
# Reports over a folder of tables


def viewer_cdc_apply(spark: SparkSession, root: str) -> DataFrame:
    """Stream the change topic into the maintained member table; return its visible rows."""
    target = work_path(spark, "viewer_state")
    apply_change_stream(read_table(spark, root, "viewers"), stream_table(spark, root, "message_log"),
                        target, target + "-checkpoint")
    return current_members(spark, target)


def viewer_changes_since(spark: SparkSession, root: str, start_ms: int = 0) -> DataFrame:
    return changes_since(read_table(spark, root, "message_log"), start_ms)


_CDC_SQL = """
WITH p AS (
  SELECT partition, "offset", value,
         CASE WHEN json_valid(value) THEN value END AS j FROM message_log WHERE topic = 'viewer_cdc'),
c AS (
  SELECT partition, "offset", json_extract_string(j, '$.op') AS op,
         TRY_CAST(json_extract(j, '$.source.lsn') AS BIGINT) AS lsn,
         TRY_CAST(json_extract(j, '$.ts_ms') AS BIGINT) AS ts_ms,
         CASE WHEN json_extract_string(j, '$.op') = 'd'
              THEN TRY_CAST(json_extract(j, '$.before.viewer_id') AS BIGINT)
              ELSE TRY_CAST(json_extract(j, '$.after.viewer_id') AS BIGINT) END AS viewer_id,
         TRY_CAST(json_extract(j, '$.after.age') AS INTEGER) AS age,
         json_extract_string(j, '$.after.gender') AS gender,
         json_extract_string(j, '$.after.occupation') AS occupation,
         json_extract_string(j, '$.after.zip') AS zip
  FROM p WHERE j IS NOT NULL),
v AS (SELECT * FROM c WHERE op IN ('c', 'u', 'd') AND lsn IS NOT NULL AND viewer_id IS NOT NULL)
"""

VIEWER_CHANGES_SINCE_SQL = _CDC_SQL + """
SELECT partition, "offset", viewer_id, op, lsn, ts_ms,
       CASE WHEN op <> 'd' THEN age END AS age, CASE WHEN op <> 'd' THEN gender END AS gender,
       CASE WHEN op <> 'd' THEN occupation END AS occupation, CASE WHEN op <> 'd' THEN zip END AS zip
FROM v WHERE ts_ms >= 0
"""

VIEWER_CDC_APPLY_SQL = _CDC_SQL + """,
l AS (SELECT viewer_id, arg_max(op, lsn) AS op, arg_max({'a': age, 'g': gender, 'o': occupation, 'z': zip}, lsn) AS img
      FROM v GROUP BY viewer_id)
SELECT viewer_id, age, gender, occupation, zip FROM viewers
WHERE viewer_id NOT IN (SELECT viewer_id FROM l)
UNION ALL
SELECT viewer_id, img.a, img.g, img.o, img.z FROM l WHERE op <> 'd'
"""

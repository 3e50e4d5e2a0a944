"""Member profiles over time: all versions with their validity, and the change feed from a chosen start."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.operators.windows import blocked_prefix
from emberline.plans.changes import _CDC_SQL, CDC_TOPIC, IMAGE_COLUMNS, SNAPSHOT_LSN, parsed_changes
from emberline.session import work_path
from emberline.sources.tables import read_table, stream_table
from emberline.streaming.sinks import BatchFolders, path_exists, run_available_now

LSN_BLOCK = 1 << 16
FEED_COLUMNS = ["partition", "offset", "viewer_id", "op", "lsn", "ts_ms", *IMAGE_COLUMNS]


def profile_versions(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of each member's profile, from its own change to the next one.

    ``changes`` are parsed change records; of those redelivered, the first counts.
    Versions are numbered in blocks of log positions, so a member with very many
    changes is more than one task.
    """
    image = F.struct("partition", "offset", "op", "ts_ms", *IMAGE_COLUMNS)
    once = changes.where("valid").groupBy("viewer_id", "lsn").agg(F.min(image).alias("c")).select(
        "viewer_id", "lsn", "c.op", "c.ts_ms", *[f"c.{c}" for c in IMAGE_COLUMNS])
    first = snapshot.select("viewer_id", F.lit(SNAPSHOT_LSN).alias("lsn"), F.lit("r").alias("op"), F.lit(None).cast("bigint").alias("ts_ms"), *IMAGE_COLUMNS)
    block = F.floor(F.col("lsn") / LSN_BLOCK)
    rows = blocked_prefix(first.unionByName(once), value=F.struct("lsn", "ts_ms"), fn="min", order=[F.col("lsn").desc()], bucket=block,
                          keys=["viewer_id"], descending_buckets=True, out="following")
    rows = blocked_prefix(rows.where("op != 'd'"), value=F.lit(1).cast("bigint"), fn="sum", order=[F.col("lsn").asc()], bucket=block,
                          keys=["viewer_id"], inclusive=True, out="version")
    return rows.select("viewer_id", F.col("version").cast("int").alias("version"), *IMAGE_COLUMNS, F.col("ts_ms").alias("valid_from"),
                       F.col("following.ts_ms").alias("valid_to"), F.col("following").isNull().alias("is_current"))


def first_offsets(records: DataFrame, start: str | dict[int, int]) -> dict[int, int]:
    """For each partition of the change topic, the first offset to deliver; one that isn't named is delivered whole."""
    if isinstance(start, dict):
        return start
    if start == "latest":
        ends = records.where(F.col("topic") == CDC_TOPIC).groupBy("partition").agg(F.max("offset").alias("last"))
        return {r["partition"]: r["last"] + 1 for r in ends.collect()}
    if start in ("initial", "earliest"):
        return {}
    raise ValueError(f"unknown start: {start}")


class ChangeFeed:
    """Delivers member changes to ``<target>/rows``, after a snapshot if ``start`` is ``initial``.

    The start is settled by the first run and kept in ``<target>/start``; a later
    run with the same target goes on where the last one ended.
    """

    def __init__(self, target: str, start: str | dict[int, int] = "initial"):
        self.target, self.start = target, start

    def run(self, snapshot: DataFrame, records: DataFrame, stream: DataFrame) -> None:
        spark = snapshot.sparkSession
        if not path_exists(spark, f"{self.target}/start/_SUCCESS"):
            first = snapshot.select(F.lit("r").alias("op"), "viewer_id", *IMAGE_COLUMNS, *[
                F.lit(None).cast(t).alias(c) for c, t in (("partition", "int"), ("offset", "bigint"), ("lsn", "bigint"), ("ts_ms", "bigint"))])
            (first if self.start == "initial" else first.limit(0)).select(*FEED_COLUMNS).write.mode("overwrite").parquet(f"{self.target}/rows/batch_id=-1")
            spark.createDataFrame(list(first_offsets(records, self.start).items()), "partition int, offset bigint").write.mode(
                "overwrite").parquet(f"{self.target}/start")
        begin = {r["partition"]: r["offset"] for r in spark.read.parquet(f"{self.target}/start").collect()}

        def wanted(batch: DataFrame, batch_id: int) -> DataFrame:
            rows = parsed_changes(batch).where("valid")
            for partition, offset in begin.items():
                rows = rows.where((F.col("partition") != partition) | (F.col("offset") >= offset))
            return rows.select(*FEED_COLUMNS)

        run_available_now(stream.writeStream.foreachBatch(BatchFolders(f"{self.target}/rows", wanted)), f"{self.target}/checkpoint")

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.target}/rows").select(*FEED_COLUMNS)


def viewer_history(spark: SparkSession, root: str) -> DataFrame:
    """All profile versions; the number of malformed change records is written beside the other work tables."""
    changes = parsed_changes(read_table(spark, root, "message_log"))
    changes.agg(F.count_if(~F.col("valid")).alias("malformed")).write.parquet(work_path(spark, "viewer_history_malformed"))
    return profile_versions(read_table(spark, root, "viewers"), changes)


def viewer_change_feed(spark: SparkSession, root: str, start: str | dict[int, int] = "initial") -> DataFrame:
    feed = ChangeFeed(work_path(spark, "viewer_change_feed"), start)
    feed.run(read_table(spark, root, "viewers"), read_table(spark, root, "message_log"), stream_table(spark, root, "message_log"))
    return feed.read(spark)


# ---------------------------------------------------------------------------
# Independent SQL (DuckDB) used as test oracles

VIEWER_HISTORY_SQL = _CDC_SQL + """,
o AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY viewer_id, lsn ORDER BY partition, "offset") = 1),
e AS (SELECT viewer_id, lsn, op, ts_ms, age, gender, occupation, zip FROM o
      UNION ALL SELECT viewer_id, NULL, 'r', NULL, age, gender, occupation, zip FROM viewers),
n AS (SELECT *, lead(ts_ms) OVER w AS valid_to, lead(op) OVER w IS NULL AS is_current
      FROM e WINDOW w AS (PARTITION BY viewer_id ORDER BY lsn NULLS FIRST))
SELECT viewer_id, CAST(row_number() OVER (PARTITION BY viewer_id ORDER BY lsn NULLS FIRST) AS INTEGER) AS version,
       age, gender, occupation, zip, ts_ms AS valid_from, valid_to, is_current FROM n WHERE op <> 'd'
"""

VIEWER_CHANGE_FEED_SQL = _CDC_SQL + """
SELECT partition, "offset", viewer_id, op, lsn, ts_ms, CASE WHEN op <> 'd' THEN age END AS age, CASE WHEN op <> 'd' THEN gender END AS gender,
       CASE WHEN op <> 'd' THEN occupation END AS occupation, CASE WHEN op <> 'd' THEN zip END AS zip FROM v
UNION ALL SELECT NULL, NULL, viewer_id, 'r', NULL, NULL, age, gender, occupation, zip FROM viewers
"""

"""Structured Streaming reports.

Every job here reads its input as a file stream, keeps progress in a
checkpoint under the session's checkpoint folder and writes through a sink
that is idempotent per micro-batch, so a stopped job resumes without losing
or repeating records.  The report functions run the stream over everything
available and return the sink's final contents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emberline.functions.text import tokens
from emberline.functions.time import utc_day_text, utc_hour
from emberline.session import work_path
from emberline.sources.tables import stream_table
from emberline.streaming.keyed import KeyedTable
from emberline.streaming.sinks import (BatchFolders, SnapshotUpsert, read_latest, run_available_now,
                                       with_batch_id)


def running_page_views(behavior_stream: DataFrame) -> DataFrame:
    """Running count of 'pv' rows (a one-row streaming aggregate)."""
    return behavior_stream.where(F.col("behavior") == "pv").groupBy().agg(
        F.count(F.lit(1)).alias("page_views"))


def running_unique_visitors(behavior_stream: DataFrame) -> DataFrame:
    """Exact running count of distinct page-viewing users.

    Streams cannot count distinct values directly, so users are de-duplicated
    first (the state holds each user once) and then counted.
    """
    users = behavior_stream.where(F.col("behavior") == "pv").select("user_id").dropDuplicates(["user_id"])
    return users.groupBy().agg(F.count(F.lit(1)).alias("unique_visitors"))


def running_word_counts(records_stream: DataFrame) -> DataFrame:
    words = records_stream.where(F.col("topic") == "app_log").select(
        F.explode(tokens("value")).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"))


def batch_word_counts(batch: DataFrame, batch_id: int) -> DataFrame:
    """Token counts of one micro-batch only (no state carried between batches)."""
    words = batch.where(F.col("topic") == "app_log").select(F.explode(tokens("value")).alias("word"))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"))
    return with_batch_id(counts, batch_id)


def land_by_hour(records_stream: DataFrame, target: str, checkpoint: str,
                 topic: str = "app_log") -> None:
    """Land records in day=yyyy-MM-dd/hour=HH folders of their UTC timestamp.

    The file sink commits each micro-batch's files in its metadata log, so a
    restart from the checkpoint neither loses nor repeats records.
    """
    rows = records_stream.where(F.col("topic") == topic).select(
        utc_day_text("timestamp").alias("day"),
        utc_hour("timestamp").alias("hour"),
        "partition", "offset", "key", "value")
    # cluster each hour's records so every hour folder gets one file per batch
    writer = (rows.repartition("day", "hour").writeStream.format("parquet")
              .partitionBy("day", "hour").option("path", target))
    run_available_now(writer, checkpoint)


LANDED_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
    T.StructField("key", T.StringType()), T.StructField("value", T.StringType()),
    T.StructField("day", T.StringType()), T.StructField("hour", T.StringType())])


def read_landed(spark: SparkSession, target: str) -> DataFrame:
    """Landed records with day and hour taken from the folder names (as text)."""
    return spark.read.schema(LANDED_SCHEMA).parquet(target).select(
        "day", "hour", "partition", "offset", "key", "value")


def _complete_snapshot(stream: DataFrame, name: str, spark: SparkSession) -> DataFrame:
    target = work_path(spark, name)
    sink = SnapshotUpsert(target, lambda previous, batch: batch)
    run_available_now(stream.writeStream.outputMode("complete").foreachBatch(sink),
                      target + "-checkpoint")
    return read_latest(spark, target)


# ---------------------------------------------------------------------------
# Reports over a folder of tables


def page_view_total(spark: SparkSession, root: str) -> DataFrame:
    return _complete_snapshot(running_page_views(stream_table(spark, root, "shop_behavior")),
                              "page_views", spark)


def unique_visitor_total(spark: SparkSession, root: str) -> DataFrame:
    return _complete_snapshot(running_unique_visitors(stream_table(spark, root, "shop_behavior")),
                              "unique_visitors", spark)


def running_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Update-mode word counts kept in a keyed table; a batch writes the words whose counts changed."""
    target = work_path(spark, "running_words")
    counts = running_word_counts(stream_table(spark, root, "message_log"))
    table = KeyedTable(target, ["word"], {"occurrences": F.max_by("occurrences", "changed_in")})
    run_available_now(counts.writeStream.outputMode("update").foreachBatch(table),
                      target + "-checkpoint")
    return table.read(spark)


def per_batch_word_count(spark: SparkSession, root: str) -> DataFrame:
    target = work_path(spark, "batch_words")
    sink = BatchFolders(target, batch_word_counts)
    run_available_now(stream_table(spark, root, "message_log").writeStream.foreachBatch(sink),
                      target + "-checkpoint")
    return spark.read.parquet(target).select("batch_id", "word", "occurrences")


def time_bucketed_landing(spark: SparkSession, root: str) -> DataFrame:
    target = work_path(spark, "landed_app_log")
    land_by_hour(stream_table(spark, root, "message_log"), target, target + "-checkpoint")
    return read_landed(spark, target)


PAGE_VIEW_TOTAL_SQL = "SELECT count(*)::BIGINT AS page_views FROM shop_behavior WHERE behavior = 'pv'"

UNIQUE_VISITOR_TOTAL_SQL = """
SELECT count(DISTINCT user_id)::BIGINT AS unique_visitors FROM shop_behavior WHERE behavior = 'pv'
"""

_WS = r"[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+"

RUNNING_WORD_COUNT_SQL = f"""
WITH t AS (SELECT unnest(regexp_split_to_array(value, '{_WS}')) AS word FROM message_log
           WHERE topic = 'app_log')
SELECT word, count(*)::BIGINT AS occurrences FROM t WHERE word <> '' GROUP BY word
"""

TIME_BUCKETED_LANDING_SQL = """
SELECT strftime("timestamp", '%Y-%m-%d') AS day, strftime("timestamp", '%H') AS hour,
       partition, "offset", key, value
FROM message_log WHERE topic = 'app_log'
"""

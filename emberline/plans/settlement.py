"""Payments and receipts settled as streams, with both sides of what never matched."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.session import work_path
from emberline.sources.tables import read_table
from emberline.streaming.replay import land_in_order
from emberline.streaming.sinks import run_available_now

EVENTS = "side string, tx_id string, ts bigint, order_id bigint, pay_channel string"
STATE_VERSIONS = "spark.sql.streaming.maxBatchesToRetainInMemory"


def payment_events(orders: DataFrame, receipt_log: DataFrame) -> DataFrame:
    """Payments and receipts in one shape, told apart by ``side``, for a stream that takes in both."""
    paid = orders.where((F.col("event_type") == "pay") & (F.col("tx_id") != ""))
    return paid.select(F.lit("payment").alias("side"), "tx_id", "ts", "order_id", F.lit(None).cast("string").alias("pay_channel")).unionByName(
        receipt_log.select(F.lit("receipt").alias("side"), "tx_id", "ts", F.lit(None).cast("bigint").alias("order_id"), "pay_channel"))


def settle_payments(payment_stream: DataFrame, receipt_stream: DataFrame, within_s: int = 120, delay_s: int = 0) -> DataFrame:
    """Every match of a payment and a receipt, and every event that found none in time.

    Both streams have the columns of ``payment_events``.  An event waits in the
    state until the watermark, ``delay_s`` seconds behind the newest event of the
    slower stream, has passed its time by ``within_s``; it then leaves the state,
    and leaves as ``payment_only`` or ``receipt_only`` if it met no counterpart.
    Exact repeats count once.  Events without a transaction id only
    move time on.
    """
    def once(stream: DataFrame, side: str, time: str, *columns: str) -> DataFrame:
        return (stream.where(F.col("side") == side).withColumn(time, F.timestamp_seconds("ts"))
                .withWatermark(time, f"{delay_s} seconds").select("tx_id", time, *columns).dropDuplicates())

    pays = once(payment_stream, "payment", "pay_time", "order_id")
    recs = once(receipt_stream, "receipt", "receipt_time", "pay_channel").withColumnRenamed("tx_id", "receipt_tx_id")
    wait = F.expr(f"INTERVAL {within_s} SECONDS")
    met = pays.join(recs, (F.col("tx_id") == F.col("receipt_tx_id")) & (F.col("receipt_time") >= F.col("pay_time") - wait)
                    & (F.col("receipt_time") <= F.col("pay_time") + wait), "full_outer")
    outcome = (F.when(F.col("receipt_time").isNull(), "payment_only").when(F.col("pay_time").isNull(), "receipt_only").otherwise("matched"))
    return met.select(outcome.alias("outcome"), F.coalesce("tx_id", "receipt_tx_id").alias("tx_id"), "order_id",
                      F.unix_seconds("pay_time").alias("pay_ts"), F.unix_seconds("receipt_time").alias("receipt_ts"), "pay_channel").where("tx_id is not null")


def settle_landed_payments(spark: SparkSession, landing: str, target: str, within_s: int = 120) -> None:
    """Take the payment events that are new in ``landing`` into ``target``, going on where the last call ended.

    Only the newest version of the waiting events stays in memory; the one before
    it also holds all events that the run has just let go.
    """
    arrivals = [spark.readStream.schema(EVENTS).parquet(landing) for _ in range(2)]
    versions = spark.conf.get(STATE_VERSIONS)
    spark.conf.set(STATE_VERSIONS, "1")
    try:
        run_available_now(settle_payments(*arrivals, within_s).writeStream.format("parquet").option("path", target), f"{target}-checkpoint")
    finally:
        spark.conf.set(STATE_VERSIONS, versions)


def end_of_payments(events: DataFrame, within_s: int = 120) -> DataFrame:
    """Events without transaction ids, so late that all earlier ones stop waiting once they land."""
    last = events.agg((F.max("ts") + 3 * within_s + 3).alias("ts")).where("ts is not null")
    return last.select(F.explode(F.array(F.lit("payment"), F.lit("receipt"))).alias("side"), F.lit(None).cast("string").alias("tx_id"), "ts",
                       F.lit(None).cast("bigint").alias("order_id"), F.lit(None).cast("string").alias("pay_channel"))


def payment_reconciliation_stream(spark: SparkSession, root: str, within_s: int = 120, slices: int = 2) -> DataFrame:
    """Play both logs back in the order of their times, in ``slices`` steps, and settle them as streams.

    Every run of the stream loads all waiting events again, so the last step is
    settled together with the end of the logs.
    """
    events = payment_events(read_table(spark, root, "order_log"), read_table(spark, root, "receipt_log"))
    landing, target = work_path(spark, "payment_events"), work_path(spark, "settled_payments")
    for step in land_in_order(events, "ts", slices, landing):
        if step < slices - 1:
            settle_landed_payments(spark, landing, target, within_s)
    end_of_payments(events, within_s).write.mode("append").parquet(landing)
    settle_landed_payments(spark, landing, target, within_s)
    return spark.read.parquet(target)


PAYMENT_RECONCILIATION_STREAM_SQL = """
WITH p AS (SELECT DISTINCT tx_id, order_id, ts FROM order_log WHERE event_type = 'pay' AND tx_id <> ''),
r AS (SELECT DISTINCT tx_id, pay_channel, ts FROM receipt_log)
SELECT CASE WHEN r.ts IS NULL THEN 'payment_only' WHEN p.ts IS NULL THEN 'receipt_only' ELSE 'matched' END AS outcome,
       coalesce(p.tx_id, r.tx_id) AS tx_id, p.order_id, p.ts AS pay_ts, r.ts AS receipt_ts, r.pay_channel
FROM p FULL JOIN r ON p.tx_id = r.tx_id AND r.ts BETWEEN p.ts - 120 AND p.ts + 120
"""

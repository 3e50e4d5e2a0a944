"""Order and payment reconciliation over ``order_log`` and ``receipt_log``.

Payments are ``pay`` events with a non-empty transaction id; receipts come
from the payment provider.  Both sides are reduced to one row per transaction
id before they meet, so the join is one-to-one however often rows repeat.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.session import work_path
from emberline.sources.tables import read_table, stream_table
from emberline.streaming.keyed import KeyedTable
from emberline.streaming.sinks import run_available_now


class Reconciliation(NamedTuple):
    matched: DataFrame
    unmatched_payments: DataFrame
    unmatched_receipts: DataFrame


def payments(orders: DataFrame) -> DataFrame:
    """One row per paid transaction: smallest order id, earliest payment time."""
    paid = orders.where((F.col("event_type") == "pay") & (F.col("tx_id") != ""))
    return paid.groupBy("tx_id").agg(F.min("order_id").alias("order_id"),
                                     F.min("ts").alias("pay_ts"))


def receipts(receipt_log: DataFrame) -> DataFrame:
    """One row per receipted transaction: earliest receipt time and its channel."""
    first = F.min(F.struct("ts", "pay_channel"))
    return receipt_log.groupBy("tx_id").agg(first["ts"].alias("receipt_ts"),
                                            first["pay_channel"].alias("pay_channel"))


def reconcile_payments(orders: DataFrame, receipt_log: DataFrame) -> Reconciliation:
    """Matched transactions plus both unmatched sides, in batch form."""
    pays = payments(orders)
    recs = receipts(receipt_log)
    matched = pays.join(recs, "tx_id").select("tx_id", "order_id", "pay_ts", "receipt_ts",
                                               "pay_channel")
    no_receipt = pays.join(receipt_log.select("tx_id"), "tx_id", "left_anti")
    any_pay = orders.where(F.col("event_type") == "pay").select("tx_id")
    no_payment = recs.join(any_pay, "tx_id", "left_anti")
    return Reconciliation(matched, no_receipt.select("tx_id", "order_id", "pay_ts"),
                          no_payment.select("tx_id", "receipt_ts", "pay_channel"))


def reconcile_payment_streams(order_stream: DataFrame, receipt_stream: DataFrame,
                              within_s: int = 3600) -> DataFrame:
    """Stream-stream form: each paid event meets receipts within ``within_s`` seconds
    either way.  Watermarks of ``within_s`` on both sides bound the join state,
    so unmatched rows are dropped from state after that time.
    """
    pays = (order_stream.where((F.col("event_type") == "pay") & (F.col("tx_id") != ""))
            .select("tx_id", "order_id", F.col("ts").alias("pay_ts"),
                    F.timestamp_seconds("ts").alias("pay_time"))
            .withWatermark("pay_time", f"{within_s} seconds"))
    recs = (receipt_stream.select(F.col("tx_id").alias("r_tx_id"), "pay_channel",
                                  F.col("ts").alias("receipt_ts"),
                                  F.timestamp_seconds("ts").alias("receipt_time"))
            .withWatermark("receipt_time", f"{within_s} seconds"))
    cond = ((F.col("tx_id") == F.col("r_tx_id"))
            & (F.col("receipt_time") >= F.col("pay_time") - F.expr(f"INTERVAL {within_s} SECONDS"))
            & (F.col("receipt_time") <= F.col("pay_time") + F.expr(f"INTERVAL {within_s} SECONDS")))
    return pays.join(recs, cond, "inner").select("tx_id", "order_id", "pay_ts", "receipt_ts",
                                                 "pay_channel")


def payment_delays(matched: DataFrame) -> DataFrame:
    delay = F.col("receipt_ts") - F.col("pay_ts")
    return matched.groupBy("pay_channel").agg(
        F.count("tx_id").alias("matched"), F.avg(delay).alias("mean_delay_s"),
        F.min(delay).alias("min_delay_s"), F.max(delay).alias("max_delay_s"))


def _latest_event() -> Column:
    # greatest ts, then 'pay' over 'create', then greatest tx_id
    return F.max(F.struct("ts", (F.col("event_type") == "pay").alias("is_pay"), "tx_id",
                          "event_type"))


def order_status(orders: DataFrame) -> DataFrame:
    """Latest event of each order with its event count (batch form of the upsert)."""
    agg = orders.groupBy("order_id").agg(_latest_event().alias("last"),
                                         F.count(F.lit(1)).alias("events"))
    return _status_columns(agg)


def _status_columns(agg: DataFrame) -> DataFrame:
    return agg.select("order_id", F.col("last.event_type").alias("status"),
                      F.col("last.tx_id").alias("tx_id"), F.col("last.ts").alias("ts"),
                      "events",
                      F.when(F.col("events") == 1, "insert").otherwise("update").alias("up_type"))


def _order_batch_summary(batch: DataFrame) -> DataFrame:
    return batch.groupBy("order_id").agg(_latest_event().alias("last"),
                                         F.count(F.lit(1)).alias("events"))


def order_status_table(target: str) -> KeyedTable:
    """The table of each order's latest event and number of events."""
    return KeyedTable(target, ["order_id"], {"last": F.max("last"), "events": F.sum("events")}, prepare=_order_batch_summary)


def upsert_order_status(order_stream: DataFrame, target: str, checkpoint: str) -> None:
    """Keep ``target`` as the table of each order's latest event; a batch writes only
    its own orders, and a replayed batch leaves the target unchanged."""
    run_available_now(order_stream.writeStream.foreachBatch(order_status_table(target)), checkpoint)


def commerce_event_union(orders: DataFrame, receipt_log: DataFrame) -> DataFrame:
    """Order events and receipts, each projected to one event shape, as one table."""
    o = orders.select(F.lit("order").alias("source"), "order_id", "event_type",
                      F.when(F.col("tx_id") != "", F.col("tx_id")).alias("tx_id"),
                      F.lit(None).cast("string").alias("pay_channel"), "ts")
    r = receipt_log.select(F.lit("receipt").alias("source"),
                           F.lit(None).cast("bigint").alias("order_id"),
                           F.lit("receipt").alias("event_type"), "tx_id", "pay_channel", "ts")
    return o.unionByName(r)


# ---------------------------------------------------------------------------
# Reports over a folder of tables


def _tables(spark, root):
    return read_table(spark, root, "order_log"), read_table(spark, root, "receipt_log")


def payment_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return reconcile_payments(*_tables(spark, root)).matched


def unmatched_payments(spark: SparkSession, root: str) -> DataFrame:
    return reconcile_payments(*_tables(spark, root)).unmatched_payments


def unmatched_receipts(spark: SparkSession, root: str) -> DataFrame:
    return reconcile_payments(*_tables(spark, root)).unmatched_receipts


def payment_delay_by_channel(spark: SparkSession, root: str) -> DataFrame:
    return payment_delays(reconcile_payments(*_tables(spark, root)).matched)


def order_status_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Stream order_log into the keyed status table and return its latest snapshot."""
    target = work_path(spark, "order_status")
    upsert_order_status(stream_table(spark, root, "order_log"), target, target + "-checkpoint")
    return _status_columns(order_status_table(target).read(spark))


def commerce_event_union_report(spark: SparkSession, root: str) -> DataFrame:
    return commerce_event_union(*_tables(spark, root))


# ---------------------------------------------------------------------------
# Independent SQL (DuckDB) used as test oracles

_RECON_SQL = """
WITH p AS (
  SELECT tx_id, min(order_id) AS order_id, min(ts) AS pay_ts FROM order_log
  WHERE event_type = 'pay' AND tx_id <> '' GROUP BY tx_id),
r AS (
  SELECT tx_id, min(ts) AS receipt_ts, arg_min(pay_channel, (ts, pay_channel)) AS pay_channel
  FROM receipt_log GROUP BY tx_id)
"""

PAYMENT_RECONCILIATION_SQL = _RECON_SQL + """
SELECT tx_id, order_id, pay_ts, receipt_ts, pay_channel FROM p JOIN r USING (tx_id)
"""

UNMATCHED_PAYMENTS_SQL = _RECON_SQL + """
SELECT tx_id, order_id, pay_ts FROM p WHERE tx_id NOT IN (SELECT tx_id FROM receipt_log)
"""

UNMATCHED_RECEIPTS_SQL = _RECON_SQL + """
SELECT tx_id, receipt_ts, pay_channel FROM r
WHERE tx_id NOT IN (SELECT tx_id FROM order_log WHERE event_type = 'pay' AND tx_id IS NOT NULL)
"""

PAYMENT_DELAY_BY_CHANNEL_SQL = _RECON_SQL + """
SELECT pay_channel, count(tx_id)::BIGINT AS matched, avg(receipt_ts - pay_ts) AS mean_delay_s,
       min(receipt_ts - pay_ts) AS min_delay_s, max(receipt_ts - pay_ts) AS max_delay_s
FROM p JOIN r USING (tx_id) GROUP BY pay_channel
"""

ORDER_STATUS_UPSERT_SQL = """
SELECT order_id,
       arg_max(event_type, (ts, event_type = 'pay', tx_id)) AS status,
       arg_max(tx_id, (ts, event_type = 'pay', tx_id)) AS tx_id,
       max(ts) AS ts, count(*)::BIGINT AS events,
       CASE WHEN count(*) = 1 THEN 'insert' ELSE 'update' END AS up_type
FROM order_log GROUP BY order_id
"""

COMMERCE_EVENT_UNION_SQL = """
SELECT 'order' AS source, order_id, event_type, nullif(tx_id, '') AS tx_id,
       CAST(NULL AS VARCHAR) AS pay_channel, ts FROM order_log
UNION ALL
SELECT 'receipt', CAST(NULL AS BIGINT), 'receipt', tx_id, pay_channel, ts FROM receipt_log
"""

import pytest

from emberline.plans import payments as pm
from tests.oracle import assert_matches_sql

ORACLES = {
    "payment_reconciliation": (pm.payment_reconciliation, pm.PAYMENT_RECONCILIATION_SQL),
    "unmatched_payments": (pm.unmatched_payments, pm.UNMATCHED_PAYMENTS_SQL),
    "unmatched_receipts": (pm.unmatched_receipts, pm.UNMATCHED_RECEIPTS_SQL),
    "payment_delay_by_channel": (pm.payment_delay_by_channel, pm.PAYMENT_DELAY_BY_CHANNEL_SQL),
    "order_status_upsert": (pm.order_status_upsert, pm.ORDER_STATUS_UPSERT_SQL),
    "commerce_event_union": (pm.commerce_event_union_report, pm.COMMERCE_EVENT_UNION_SQL),
}


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_sql(spark, sf001, name):
    job, sql = ORACLES[name]
    assert_matches_sql(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_odd_rows_match_sql(spark, odd, name):
    job, sql = ORACLES[name]
    assert_matches_sql(job(spark, odd), odd, sql)


def test_create_rows_never_match(spark):
    orders = spark.createDataFrame(
        [(1, "create", "", 10), (2, "create", "", 11), (1, "pay", "x", 12), (3, "pay", "y", 13)],
        "order_id bigint, event_type string, tx_id string, ts bigint")
    receipts = spark.createDataFrame([("x", "wallet", 9), ("", "wallet", 9)],
                                     "tx_id string, pay_channel string, ts bigint")
    rec = pm.reconcile_payments(orders, receipts)
    assert [r.tx_id for r in rec.matched.collect()] == ["x"]
    assert [r.tx_id for r in rec.unmatched_payments.collect()] == ["y"]


def test_upsert_replay_leaves_target_unchanged(spark, scratch):
    orders = spark.createDataFrame([(1, "create", "", 10), (1, "pay", "x", 12)],
                                   "order_id bigint, event_type string, tx_id string, ts bigint")
    sink = pm.order_status_table(scratch + "/t")
    sink(orders, 0)
    sink(orders, 0)  # replayed batch
    snap = pm._status_columns(sink.read(spark)).collect()
    assert [(r.status, r.events, r.up_type) for r in snap] == [("pay", 2, "update")]
    sink(orders.limit(1), 1)
    snap = pm._status_columns(sink.read(spark)).collect()
    assert [(r.status, r.events) for r in snap] == [("pay", 3)]


def test_stream_stream_join_agrees_with_batch_when_the_bound_covers_all_lags(spark, sf001, scratch):
    from pyspark.sql import functions as F

    from emberline.sources.tables import read_table, stream_table
    from emberline.streaming.sinks import BatchFolders, run_available_now

    orders, receipts = read_table(spark, sf001, "order_log"), read_table(spark, sf001, "receipt_log")
    lags = pm.payment_delays(pm.reconcile_payments(orders, receipts).matched)
    bound = int(lags.select(F.max(F.greatest(F.abs("min_delay_s"), F.abs("max_delay_s")))).first()[0]) + 1
    joined = pm.reconcile_payment_streams(stream_table(spark, sf001, "order_log"),
                                          stream_table(spark, sf001, "receipt_log"), within_s=bound)
    run_available_now(joined.writeStream.foreachBatch(BatchFolders(scratch + "/pairs")), scratch + "/ck")
    pairs = spark.read.parquet(scratch + "/pairs")
    first = F.min(F.struct("receipt_ts", "pay_channel"))
    got = pairs.groupBy("tx_id").agg(F.min("order_id").alias("order_id"), F.min("pay_ts").alias("pay_ts"),
                                     first["receipt_ts"].alias("receipt_ts"),
                                     first["pay_channel"].alias("pay_channel"))
    want = pm.reconcile_payments(orders, receipts).matched
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in want.collect())

import pytest

from emberline.plans import settlement as st
from emberline.plans.settlement import end_of_payments, payment_events, settle_landed_payments
from emberline.streaming.replay import land_in_order
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("slices", [1, 3, 10])
def test_steps_do_not_change_the_rows(spark, sf001, slices):
    assert_matches_sql(st.payment_reconciliation_stream(spark, sf001, slices=slices), sf001, st.PAYMENT_RECONCILIATION_STREAM_SQL)


def test_odd_rows_match_sql(spark, odd):
    assert_matches_sql(st.payment_reconciliation_stream(spark, odd), odd, st.PAYMENT_RECONCILIATION_STREAM_SQL)


def test_the_last_step_and_the_end_take_one_run_that_keeps_one_state_version(spark, odd, monkeypatch):
    before, versions = spark.conf.get(st.STATE_VERSIONS), []
    run = st.run_available_now

    def noted(*args):
        versions.append(spark.conf.get(st.STATE_VERSIONS))
        run(*args)

    monkeypatch.setattr(st, "run_available_now", noted)
    assert_matches_sql(st.payment_reconciliation_stream(spark, odd, slices=2), odd, st.PAYMENT_RECONCILIATION_STREAM_SQL)
    assert versions == ["1", "1"]
    assert spark.conf.get(st.STATE_VERSIONS) == before


def test_empty_logs_and_rows_without_values(spark, scratch):
    orders = spark.createDataFrame([(1, "pay", "a", None), (None, "pay", "b", 100), (None, "pay", "b", 100), (2, "pay", None, 100)],
                                   "order_id bigint, event_type string, tx_id string, ts bigint")
    receipts = spark.createDataFrame([("b", None, 100), (None, "wallet", 100)], "tx_id string, pay_channel string, ts bigint")
    for name, keep in (("some", "true"), ("none", "false")):
        orders.where(keep).write.parquet(f"{scratch}/{name}/order_log.parquet")
        receipts.where(keep).write.parquet(f"{scratch}/{name}/receipt_log.parquet")
    for slices in (1, 2):
        found = [tuple(r) for r in st.payment_reconciliation_stream(spark, f"{scratch}/some", slices=slices).collect()]
        assert [r for r in found if r[1] == "b"] == [("matched", "b", None, 100, 100, None)]
        assert st.payment_reconciliation_stream(spark, f"{scratch}/none", slices=slices).count() == 0


def test_an_unmatched_payment_is_reported_while_the_stream_goes_on(spark, scratch):
    orders = spark.createDataFrame([(1, "pay", "a", 100), (1, "pay", "a", 100), (1, "pay", "a", 400), (2, "pay", "b", 5000), (3, "create", "", 90)],
                                   "order_id bigint, event_type string, tx_id string, ts bigint")
    receipts = spark.createDataFrame([("a", "wallet", 90), ("c", "wallet", 5000)], "tx_id string, pay_channel string, ts bigint")
    events, target = payment_events(orders, receipts), f"{scratch}/settled"
    events.where("ts < 1000").write.parquet(f"{scratch}/landing")
    settle_landed_payments(spark, f"{scratch}/landing", target)
    assert [r.outcome for r in spark.read.parquet(target).collect()] == ["matched"]
    events.where("ts > 1000").write.mode("append").parquet(f"{scratch}/landing")
    settle_landed_payments(spark, f"{scratch}/landing", target)
    first = {("matched", "a", 1, 100, 90, "wallet"), ("payment_only", "a", 1, 400, None, None)}
    assert {tuple(r) for r in spark.read.parquet(target).collect()} == first
    end_of_payments(events).write.mode("append").parquet(f"{scratch}/landing")
    settle_landed_payments(spark, f"{scratch}/landing", target)
    assert {tuple(r) for r in spark.read.parquet(target).collect()} == first | {
        ("payment_only", "b", 2, 5000, None, None), ("receipt_only", "c", None, None, 5000, "wallet")}


def test_rows_land_in_order_and_all_of_them(spark, scratch):
    rows = spark.createDataFrame([(i * 7 % 50,) for i in range(50)] + [(None,), (49,), (49,)], "t long")
    seen = []
    for _ in land_in_order(rows, "t", 4, f"{scratch}/t"):
        held = [r.t for r in spark.read.parquet(f"{scratch}/t").collect()]
        seen.append(held)
        assert max(x for x in held if x is not None) < min([x for x in range(50) if x not in held], default=99)
    assert len(seen) == 4 and len(seen[-1]) == 53

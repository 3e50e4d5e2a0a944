import pytest
from pyspark.sql import functions as F

from emberline.plans import messages as ms
from emberline.plans import streams as st
from emberline.sources.tables import read_table
from tests.oracle import assert_matches_sql

ORACLES = {
    "marketing_channel_counts": (ms.marketing_channel_counts, ms.MARKETING_CHANNEL_COUNTS_SQL),
    "channel_behavior_grid": (ms.channel_behavior_grid_report, ms.CHANNEL_BEHAVIOR_GRID_SQL),
    "clean_marker_messages": (ms.clean_marker_messages, ms.CLEAN_MARKER_MESSAGES_SQL),
    "stamp_messages": (ms.stamp_messages, ms.STAMP_MESSAGES_SQL),
    "message_replay": (ms.message_replay, ms.MESSAGE_REPLAY_SQL),
    "log_event_routing": (ms.log_event_routing, ms.LOG_EVENT_ROUTING_SQL),
    "page_view_total": (st.page_view_total, st.PAGE_VIEW_TOTAL_SQL),
    "unique_visitor_total": (st.unique_visitor_total, st.UNIQUE_VISITOR_TOTAL_SQL),
    "running_word_count": (st.running_word_count, st.RUNNING_WORD_COUNT_SQL),
    "time_bucketed_landing": (st.time_bucketed_landing, st.TIME_BUCKETED_LANDING_SQL),
}


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_sql(spark, sf001, name):
    job, sql = ORACLES[name]
    assert_matches_sql(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_odd_rows_match_sql(spark, odd, name):
    job, sql = ORACLES[name]
    assert_matches_sql(job(spark, odd), odd, sql)


def test_publish_keeps_keys_together_and_numbers_offsets(spark, sf001):
    out = ms.message_publish(spark, sf001)
    src = ms.topic(read_table(spark, sf001, "message_log"), "mkt_behavior")
    assert out.count() == src.count()
    assert out.groupBy("key").agg(F.count_distinct("partition").alias("p")).where("p > 1").count() == 0
    per = out.groupBy("partition").agg(F.count(F.lit(1)).alias("n"), F.min("offset").alias("lo"),
                                       F.max("offset").alias("hi"),
                                       F.count_distinct("offset").alias("d")).collect()
    for r in per:
        assert (r.lo, r.hi, r.d) == (0, r.n - 1, r.n)


def test_publish_round_robin_for_keyless(spark):
    rows = [("t", 0, i, None, f"v{i}", None) for i in range(8)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, key string, "
                                     "value string, timestamp timestamp")
    got = sorted((r.partition, r.offset, r.value) for r in ms.publish(df, 4).collect())
    assert [p for p, _, _ in got] == [0, 0, 1, 1, 2, 2, 3, 3]


def test_replay_start_positions(spark, sf001):
    recs = read_table(spark, sf001, "message_log")
    assert ms.replay(recs, start="latest").count() == 0
    part = ms.replay(recs, ["app_log"], {("app_log", 0): 10}).where("partition = 0")
    assert part.select(F.min("offset")).first()[0] == 10
    assert ms.replay(recs, ["app_log"]).count() == recs.where("topic = 'app_log'").count()


def test_marketing_json_filter_keeps_installs(spark, sf001):
    import json
    out = ms.marketing_json_filter_report(spark, sf001).collect()
    assert out and all(json.loads(r.value)["behavior"] == "install" for r in out)
    assert list(json.loads(out[0].value)) == ["userId", "behavior", "channel", "timestamp"]


def test_tagging_bounds_are_inclusive(spark):
    # made-up log bodies for the test
    rows = [("app_log", 0, i, None, body, None) for i, body in enumerate(["a1", "9z", "Z", "", "-x"])]
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, key string, "
                                     "value string, timestamp timestamp")
    got = {r.body: (r.headers.get("type"), r.channel) for r in ms.multiplex(ms.tag_events(df)).collect()}
    assert got == {"a1": ("letter", "c1"), "9z": ("number", "c2"), "Z": ("letter", "c1"),
                   "": (None, "c3"), "-x": (None, "c3")}


def test_per_batch_counts_do_not_carry_over(spark, scratch):
    from emberline.streaming.sinks import BatchFolders, run_available_now
    schema = "topic string, partition int, offset bigint, key string, value string, timestamp timestamp"
    src = scratch + "/in"
    for i, text in enumerate(["a b a", "a c"]):
        spark.createDataFrame([("app_log", 0, i, None, text, None)], schema).write.parquet(f"{src}/f{i}")
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
              .option("recursiveFileLookup", "true").parquet(src))
    run_available_now(stream.writeStream.foreachBatch(BatchFolders(scratch + "/out", st.batch_word_counts)),
                      scratch + "/ck")
    batches: dict[int, dict[str, int]] = {}
    for r in spark.read.parquet(scratch + "/out").collect():
        batches.setdefault(r.batch_id, {})[r.word] = r.occurrences
    assert sorted(batches.values(), key=lambda d: sorted(d)) == [{"a": 2, "b": 1}, {"a": 1, "c": 1}]


def test_day_buckets_follow_utc_in_any_session_zone(spark, sf001):
    from emberline.plans import shop
    base = sorted(shop.daily_active_shoppers_report(spark, sf001).collect())
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        shifted = sorted(shop.daily_active_shoppers_report(spark, sf001).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert base == shifted


def test_hour_buckets_follow_utc_across_a_daylight_saving_switch(spark, sf001):
    from emberline.plans import weblogs
    jobs = [weblogs.hourly_request_counts, st.time_bucketed_landing]
    base = [sorted(map(repr, (tuple(r) for r in job(spark, sf001).collect()))) for job in jobs]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")  # switches on 2026-03-08
    try:
        shifted = [sorted(map(repr, (tuple(r) for r in job(spark, sf001).collect()))) for job in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert base == shifted


def _marketing(spark, values):
    """Marketing messages made up for the tests."""
    rows = [("mkt_behavior", 0, i, None, v, None) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "topic string, partition int, offset bigint, key string, value string, timestamp timestamp")


def test_marketing_takes_one_object_with_text_fields(spark):
    good = '{"userId": 1, "behavior": "install", "channel": "a", "timestamp": null}'
    records = _marketing(spark, [good, good + " tail", '{"userId": 1, "behavior": 3, "channel": "a"}', "{"])
    assert [r.events for r in ms.marketing_counts(records).where("channel = 'a'").collect()] == [1]
    assert [r.value for r in ms.marketing_json_filter(records).collect()] == [
        '{"userId":1,"behavior":"install","channel":"a","timestamp":null}']


def test_grid_takes_any_behaviour_text(spark):
    texts = ["view", "VIEW", "a`b", "channel"]
    records = _marketing(spark, ['{"behavior": "%s", "channel": "c%d"}' % (t, i) for i, t in enumerate(texts)])
    got = {(r.channel, r.behavior): r.events for r in ms.channel_behavior_grid(records).collect()}
    assert got == {(f"c{i}", t): int(i == j) for i in range(4) for j, t in enumerate(texts)}


def test_fan_out_spreads_tagged_events(spark, sf001):
    events = ms.tag_events(read_table(spark, sf001, "message_log"))
    out = ms.fan_out(events, ["x", "y"], "balance")
    assert out.count() == events.count() and out.select("channel").distinct().count() == 2

"""Reports on journeys, affinity, days, incidents and histories against SQL and small examples."""

import pytest
from pyspark.sql import functions as F

from emberline.operators.windows import running_reduce
from emberline.plans import affinity, cells, daily, history, incidents, journeys, sensors
from emberline.streaming.windows import window_emissions

ORACLES = {
    "session_funnel": (journeys.session_funnel_report, journeys.SESSION_FUNNEL_SQL),
    "purchases_after_views": (journeys.purchases_after_views_report, journeys.PURCHASES_AFTER_VIEWS_SQL),
    "user_retention_cohorts": (journeys.user_retention_cohorts, journeys.USER_RETENTION_COHORTS_SQL),
    "products_ordered_together": (affinity.products_ordered_together, affinity.PRODUCTS_ORDERED_TOGETHER_SQL),
    "related_titles": (affinity.related_titles, affinity.RELATED_TITLES_SQL),
    "shop_daily_report": (daily.shop_daily_report, daily.SHOP_DAILY_REPORT_SQL),
    "site_traffic_daily": (daily.site_traffic_daily, daily.SITE_TRAFFIC_DAILY_SQL),
    "sensor_heat_incidents": (incidents.sensor_heat_incidents, incidents.SENSOR_HEAT_INCIDENTS_SQL),
    "sensor_running_state": (incidents.sensor_running_state, incidents.SENSOR_RUNNING_STATE_SQL),
    "sensor_window_min_stream": (incidents.sensor_window_min_stream, incidents.SENSOR_WINDOW_MIN_STREAM_SQL),
    "viewer_history": (history.viewer_history, history.VIEWER_HISTORY_SQL),
    "viewer_change_feed": (history.viewer_change_feed, history.VIEWER_CHANGE_FEED_SQL),
}


@pytest.mark.parametrize("name", sorted(ORACLES))
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_matches_sql(spark, request, name, tables):
    from tests.oracle import assert_matches_sql

    job, sql = ORACLES[name]
    root = request.getfixturevalue(tables)
    assert_matches_sql(job(spark, root), root, sql)


def test_heat_incident_opens_at_two_hot_readings(spark):
    rows = [("a", t, t, float(x)) for t, x in [(0, 31), (5, 25), (9, 30), (12, 33), (20, 22), (30, 35), (40, 19)]]
    df = spark.createDataFrame(rows, "sensor_id string, ts bigint, recv_ms bigint, temperature double")
    assert [tuple(r) for r in incidents.heat_incidents(df).collect()] == [("a", 9, "recovered", 40, 3, 35.0)]
    assert [tuple(r) for r in incidents.heat_incidents(df, within_s=15).collect()] == [("a", 9, "timed_out", None, 2, 33.0)]


def test_running_state_is_the_same_in_blocks_of_any_size(spark, sf0001):
    rows = spark.read.parquet(sf0001 + "/sensor_readings.parquet").distinct().withColumns({"low": F.col("temperature"), "all": F.col("ts")})
    rules = {"temperature": "last", "ts": "max", "low": "min", "all": "sum"}
    order = [F.col("recv_ms"), F.col("ts"), F.col("low")]
    plain = sorted(map(repr, running_reduce(rows, ["sensor_id"], order, rules).collect()))
    for size in (60_000, 86_400_000):
        blocked = running_reduce(rows, ["sensor_id"], order, rules, bucket=F.floor(F.col("recv_ms") / size))
        assert sorted(map(repr, blocked.collect())) == plain


def test_window_emits_on_close_and_on_each_revision(spark):
    rows = [("a", ts, i, 20.0 - i, s) for i, (ts, s) in enumerate(
        [(11, "on_time"), (17, "on_time"), (12, "revision"), (76, "on_time"), (13, "revision"), (77, "on_time"), (14, "late")])]
    df = spark.createDataFrame(rows, "sensor_id string, ts bigint, recv_ms bigint, temperature double, status string")
    got = window_emissions(df).where("window_start = 10").orderBy("emission").collect()
    assert [(r.emission, r.readings, r.min_ts) for r in got] == [(1, 1, 11), (2, 2, 12), (3, 3, 13)]


def test_given_zero_counts_in_each_days_maximum(spark):
    rows = [("a", d * 86400, 0, float(t)) for d, t in [(0, 2), (0, 7), (1, 1), (1, 3)]]
    df = spark.createDataFrame(rows, "sensor_id string, ts bigint, recv_ms bigint, temperature double")
    assert sensors.daily_max_sum(df).first().sum_of_daily_max == 10
    assert sensors.daily_max_sum(df, 4.0).first().sum_of_daily_max == 11


def test_change_feed_starts(spark, sf0001):
    every = history.viewer_change_feed(spark, sf0001, "earliest")
    some = every.orderBy("partition", "offset").first()
    assert history.viewer_change_feed(spark, sf0001, "latest").isEmpty()
    later = history.viewer_change_feed(spark, sf0001, {some.partition: some.offset + 1})
    assert later.count() == every.count() - 1


def test_versions_of_cells(spark, sf0001):
    current = cells.cell_get_rows(spark, sf0001)
    newest = cells.cell_read_versions(spark, sf0001, versions=1).drop("version_rank")
    assert sorted(map(str, newest.collect())) == sorted(map(str, current.collect()))
    old = cells.cell_read_versions(spark, sf0001).where("version_rank = 2").first()
    exact = cells.cell_read_versions(spark, sf0001, [old.row_key], old.family, old.qualifier, at=old.version).collect()
    assert exact == [old]


def test_related_titles_are_the_same_in_any_blocks_and_shares(spark):
    likes = [(v, t) for v in range(60) for t in range(25) if (v * 7 + t * t) % 5 < 2 or v == 0]
    ratings = spark.createDataFrame([(v, t, 1, 5) for v, t in likes], "viewer_id long, title_id long, ts long, rating int")
    titles = spark.createDataFrame([(t, f"title {t}") for t in range(20)], "title_id long, name string")
    fans = {t: {v for v, own in likes if own == t} for t in range(25)}
    want = []
    for t in fans:
        near = sorted((-len(fans[t] & fans[o]) / len(fans[t] | fans[o]), o) for o in fans if o != t and fans[t] & fans[o])[:3]
        want += [(t, i + 1, o, f"title {o}" if o < 20 else None, len(fans[t] & fans[o]), -s) for i, (s, o) in enumerate(near)]
    for sizes in ({}, {"block_pairs": 2000}, {"block_pairs": 2000, "share_likes": 200}):
        got = affinity.titles_liked_together(ratings, titles, n=3, **sizes)
        assert sorted(map(tuple, got.collect())) == sorted(want)

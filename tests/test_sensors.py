import pytest

from emberline.plans import sensors as sn
from tests.oracle import assert_matches_sql

ORACLES = {
    "sensor_lateness_classes": (sn.sensor_lateness_classes, sn.SENSOR_LATENESS_CLASSES_SQL),
    "sensor_window_min": (sn.sensor_window_min, sn.SENSOR_WINDOW_MIN_SQL),
    "sensor_sliding_window_stats": (sn.sensor_sliding_window_stats, sn.SENSOR_SLIDING_WINDOW_STATS_SQL),
    "sensor_session_windows": (sn.sensor_session_windows, sn.SENSOR_SESSION_WINDOWS_SQL),
    "sensor_arrival_windows": (sn.sensor_arrival_windows, sn.SENSOR_ARRIVAL_WINDOWS_SQL),
    "sensor_window_counts": (sn.sensor_window_counts, sn.SENSOR_WINDOW_COUNTS_SQL),
    "sensor_count_window_min": (sn.sensor_count_window_min, sn.SENSOR_COUNT_WINDOW_MIN_SQL),
    "sensor_marker_watermark": (sn.sensor_marker_watermark, sn.SENSOR_MARKER_WATERMARK_SQL),
    "sensor_jump_alerts": (sn.sensor_jump_alerts, sn.SENSOR_JUMP_ALERTS_SQL),
    "sensor_rising_alerts": (sn.sensor_rising_alerts, sn.SENSOR_RISING_ALERTS_SQL),
    "sensor_threshold_alerts": (sn.sensor_threshold_alerts, sn.SENSOR_THRESHOLD_ALERTS_SQL),
    "temperature_level_split": (sn.temperature_level_split, sn.TEMPERATURE_LEVEL_SPLIT_SQL),
    "sensor_first_seen_timer": (sn.sensor_first_seen_timer, sn.SENSOR_FIRST_SEEN_TIMER_SQL),
    "sensor_running_extremes": (sn.sensor_running_extremes, sn.SENSOR_RUNNING_EXTREMES_SQL),
    "sensor_pattern_match": (sn.sensor_pattern_match, sn.SENSOR_PATTERN_MATCH_SQL),
    "sensor_sequence_match": (sn.sensor_sequence_match, sn.SENSOR_SEQUENCE_MATCH_SQL),
    "sensor_latest_values": (sn.sensor_latest_values, sn.SENSOR_LATEST_VALUES_SQL),
    "sensor_readings_compacted": (sn.sensor_readings_compacted, sn.SENSOR_READINGS_COMPACTED_SQL),
    "sensor_daily_max_sum": (sn.sensor_daily_max_sum, sn.SENSOR_DAILY_MAX_SUM_SQL),
    "sensor_mean_temperature": (sn.sensor_mean_temperature, sn.SENSOR_MEAN_TEMPERATURE_SQL),
}


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_sql(spark, sf001, name):
    job, sql = ORACLES[name]
    assert_matches_sql(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_odd_rows_match_sql(spark, odd, name):
    job, sql = ORACLES[name]
    assert_matches_sql(job(spark, odd), odd, sql)


def _readings(spark, rows):
    return spark.createDataFrame(rows, "sensor_id string, ts bigint, temperature double, recv_ms bigint")


def test_jump_alerts_example(spark):
    df = _readings(spark, [("a", 1, 25.0, 1), ("a", 2, 45.0, 2), ("a", 3, 24.0, 3)])
    assert [r.ts for r in sn.jump_alerts(df).orderBy("ts").collect()] == [1, 3]
    assert [r.ts for r in sn.jump_alerts(df, initial=None).collect()] == [3]


def test_rising_alerts_example(spark):
    pts = [(0, 10.0), (2, 10.0), (6, 12.0), (7, 9.0), (9, 8.0), (15, 11.0)]
    df = _readings(spark, [("a", t, v, t * 1000) for t, v in pts])
    assert sorted(r.alert_ts for r in sn.rising_alerts(df).collect()) == [5, 14]


def test_lateness_example(spark):
    arrivals = [11, 17, 12, 76, 13, 77, 14]
    df = _readings(spark, [("a", t, 1.0, i) for i, t in enumerate(arrivals)])
    got = {r.ts: r.status for r in sn.lateness_classes(df).collect()}
    assert got == {11: "on_time", 17: "on_time", 12: "revision", 76: "on_time",
                   13: "revision", 77: "on_time", 14: "late"}


def test_count_window_example(spark):
    vals = [1, 7, 6, 5, 4, 3, 2]
    df = _readings(spark, [("a", i, float(v), i) for i, v in enumerate(vals)])
    got = [(r.n, r.min_temperature) for r in sn.count_window_min(df).orderBy("n").collect()]
    assert got == [(2, 1.0), (4, 1.0), (6, 3.0)]


def test_session_gap_boundary(spark):
    df = _readings(spark, [("a", 0, 1.0, 0), ("a", 15, 2.0, 1), ("a", 31, None, 2)])
    got = sorted((r.session_start, r.session_end, r.readings) for r in sn.session_stats(df).collect())
    assert got == [(0, 30, 2), (31, 46, 1)]


def test_running_extremes_example(spark):
    df = _readings(spark, [("a", 1, 10.0, 1), ("a", 2, 30.0, 2), ("a", 3, 20.0, 3)])
    last = sn.running_extremes(df).orderBy("recv_ms").collect()[-1]
    assert (last.running_max, last.max_ts, last.reduce_ts) == (30.0, 2, 3)


def test_sequence_match_takes_first_cold_within_a_minute(spark):
    df = _readings(spark, [("a", 0, 31.0, 0), ("a", 10, 25.0, 1), ("a", 50, 19.0, 2),
                           ("a", 55, 10.0, 3), ("a", 100, 35.0, 4), ("a", 200, 1.0, 5)])
    got = [(r.start_ts, r.end_ts) for r in sn.sequence_match(df).collect()]
    assert got == [(0, 50)]


def test_keyed_history(spark):
    df = _readings(spark, [("a", i, None if v is None else float(v), i) for i, v in enumerate([1.5, 2.5, 2.7, 3, 4, 5, None])])
    r = sn.keyed_history(df).collect()[0]
    assert r.last_temperature == 5.0
    assert r.recent == [2.5, 2.7, 3.0, 4.0, 5.0]
    assert r.degree_counts == {1: 1, 2: 2, 3: 1, 4: 1, 5: 1}


def test_means_keep_tiny_values(spark):
    rows = [("s", 1, 1e-7, 1), ("s", 2, 3e-7, 2)]
    readings = spark.createDataFrame(rows, "sensor_id string, ts bigint, temperature double, recv_ms bigint")
    assert abs(sn.mean_temperature(readings).first().mean_temperature - 2e-7) < 1e-15

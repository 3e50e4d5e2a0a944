import random

import pytest
from pyspark.sql import functions as F

from emberline.plans import summaries as sm
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_visitors_match_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert_matches_sql(sm.visitors_last_hour(spark, root), root, sm.VISITORS_LAST_HOUR_SQL)


def test_visitors_of_any_windows(spark):
    pick = random.Random(2)
    rows = [(pick.randint(1, 6), "pv", pick.randint(-900, 6000)) for _ in range(120)] + [(1, "buy", 9000)]
    got = sm.visitors_in_windows(spark.createDataFrame(rows, "user_id long, behavior string, ts long"), size_s=900, slide_s=100)
    want = set()
    for start in range(-3000, 9000, 100):
        own = [u for u, kind, ts in rows if kind == "pv" and start <= ts < start + 900]
        if own:
            want.add((start, len(set(own)), len(own)))
    assert {tuple(r) for r in got.select(F.unix_seconds("window_start"), "visitors", "views").collect()} == want


def rank_errors(found, readings):
    """The greatest distance in rank of each result, as a share of the readings."""
    worst = 0.0
    for sensor, row in found.items():
        own = sorted(readings[sensor])
        assert row.readings == len(own) and row.p50 <= row.p90 <= row.p99
        for share, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert value in own
            below, upto = sum(x < value for x in own) / len(own), sum(x <= value for x in own) / len(own)
            worst = max(worst, below - share, share - upto)
    return worst


@pytest.mark.parametrize("days", [(None, None), ("2026-03-05", "2026-03-11"), ("2026-03-09", "2026-03-09")])
def test_percentiles_of_any_days_are_within_the_error(spark, sf001, days):
    day = F.date_from_unix_date((F.col("ts") / 86400).cast("int"))
    rows = spark.read.parquet(f"{sf001}/sensor_readings.parquet").where("temperature is not null and not isnan(temperature)").where(
        day.between(days[0] or "2000-01-01", days[1] or "2100-01-01"))
    readings = {}
    for r in rows.select("sensor_id", "temperature").collect():
        readings.setdefault(r.sensor_id, []).append(r.temperature)
    found = {r.sensor_id: r for r in sm.temperature_percentiles(spark, sf001, *days).collect()}
    assert found.keys() == readings.keys()
    assert rank_errors(found, readings) <= 0.01


def test_merging_very_many_days_keeps_error_and_size_bounded(spark):
    rows = spark.range(600_000).select(F.lit("s").alias("sensor_id"), (F.col("id") % 200 * 86400).alias("ts"), F.rand(4).alias("temperature"))
    rows = rows.unionByName(spark.createDataFrame([("s", 5, None), ("s", 5, float("nan")), ("none", 5, None)], "sensor_id string, ts long, temperature double")).persist()
    daily = sm.daily_temperature_summaries(rows)
    assert daily.agg(F.max(F.octet_length("summary"))).first()[0] < 100_000
    found = {r.sensor_id: r for r in sm.percentiles_of_days(daily).collect()}
    assert found.keys() == {"s"} and found["s"].readings == 600_000
    for name, share in sm.SHARES.items():
        assert abs(rows.where((F.col("temperature") <= found["s"][name]) & ~F.isnan("temperature")).count() / 600_000 - share) <= 0.01

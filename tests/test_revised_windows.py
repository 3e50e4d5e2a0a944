import pytest

from emberline.plans import incidents
from emberline.plans.sensors import SENSOR_WINDOW_MIN_SQL
from emberline.streaming.sinks import committed_batches
from emberline.streaming.windows import RevisedWindows
from tests.oracle import assert_matches_sql

READINGS = "sensor_id string, ts bigint, temperature double, recv_ms bigint"


@pytest.mark.parametrize("slices", [1, 3, 10])
def test_steps_do_not_change_the_results(spark, sf001, slices):
    assert_matches_sql(incidents.sensor_window_min_stream(spark, sf001, slices), sf001, incidents.SENSOR_WINDOW_MIN_STREAM_SQL)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_last_results_are_the_final_minima(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert_matches_sql(incidents.final_window_minima(spark, root), root, SENSOR_WINDOW_MIN_SQL)


def test_each_batch_writes_the_windows_that_it_closes_or_revises(spark, scratch):
    windows = RevisedWindows(f"{scratch}/w")
    times = [11, 17, 12, 76, 13, 77, 14]
    found = []
    for i, part in enumerate([times[:1], times[1:2], times[2:4], times[4:], []]):
        first = times.index(part[0]) if part else 0
        batch = spark.createDataFrame([("s", ts, float(ts), 1000 * (first + k)) for k, ts in enumerate(part)], READINGS)
        for _ in range(2):  # a replayed batch writes the same again
            windows(batch, i)
        own = spark.read.parquet(f"{scratch}/w/results/batch_id={i}")
        found.append(sorted((r.window_start, r.emission, r.readings) for r in own.collect()))
    assert found == [[], [(10, 1, 1)], [(10, 2, 2), (15, 1, 1)], [(10, 3, 3)], []]
    assert [r.ts for r in spark.read.parquet(f"{scratch}/w/late").collect()] == [14]
    windows.finish(spark)
    assert sorted((r.window_start, r.emission) for r in windows.results(spark).collect()) == [(10, 1), (10, 2), (10, 3), (15, 1), (75, 1)]


def test_the_state_holds_only_windows_that_can_still_change(spark, scratch):
    windows = RevisedWindows(f"{scratch}/w")
    for i in range(3):
        windows(spark.createDataFrame([("s", 1000 * i + k, 1.0, 1_000_000 * i + 1000 * k) for k in range(500)], READINGS), i)
    last = committed_batches(spark, f"{scratch}/w/state")[-1]
    starts = [r.window_start for r in spark.read.parquet(f"{scratch}/w/state/batch_id={last}").collect()]
    assert min(starts) > 2499 - 2 - 5 - 60 - 5 and len(starts) <= 15

"""Stream forms agree with the batch forms over several micro-batches and a restart."""

import pandas as pd
from pyspark.sql import functions as F

from emberline.plans import sensors as sn
from emberline.plans.ingest import SENSOR_SCHEMA
from emberline.sources.files import stream_files
from emberline.streaming import stateful
from emberline.streaming.event_time import process_window
from emberline.streaming.sinks import BatchFolders, run_available_now


def _land_in_arrival_order(spark, sf001, folder, parts=4, which=None):
    readings = spark.read.parquet(sf001 + "/sensor_readings.parquet")
    bounds = readings.approxQuantile("recv_ms", [i / parts for i in range(1, parts)], 0.0)
    edges = [None] + bounds + [None]
    for i in (range(parts) if which is None else which):
        part = readings
        if edges[i] is not None:
            part = part.where(F.col("recv_ms") > edges[i])
        if edges[i + 1] is not None:
            part = part.where(F.col("recv_ms") <= edges[i + 1])
        part.coalesce(1).write.parquet(f"{folder}/b{i}")
    return readings


def test_jump_alert_stream_matches_batch_across_batches_and_restart(spark, sf001, scratch):
    src = scratch + "/landing"
    out, ck = scratch + "/alerts", scratch + "/ck"
    # half the files land before the first run, the rest before the restart
    for which in ([0, 1], [2, 3]):
        readings = _land_in_arrival_order(spark, sf001, src, which=which)
        stream = stream_files(spark, src, SENSOR_SCHEMA, max_files_per_trigger=1)
        alerts = stateful.jump_alerts_stream(stream)
        query = (alerts.writeStream.foreachBatch(BatchFolders(out)).option("checkpointLocation", ck)
                 .trigger(availableNow=True).start())
        query.awaitTermination()
    got = sorted(tuple(r) for r in spark.read.parquet(out).drop("batch_id").collect())
    want = sorted(tuple(r) for r in sn.jump_alerts(readings).collect())
    assert got == want


def test_window_min_stream_final_values_match_batch_for_on_time_rows(spark, sf001, scratch):
    src = scratch + "/landing"
    readings = _land_in_arrival_order(spark, sf001, src)
    out = scratch + "/wm"
    stream = stream_files(spark, src, SENSOR_SCHEMA, max_files_per_trigger=1)
    q = (stateful.window_min_stream(stream).writeStream.outputMode("update")
         .foreachBatch(BatchFolders(out)).option("checkpointLocation", scratch + "/ck2")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    emitted = spark.read.parquet(out)
    # the last emission of each window holds its final value
    final = {(r.sensor_id, r.window_start): r.readings for r in emitted.groupBy("sensor_id", "window_start")
             .agg(F.max_by("readings", "batch_id").alias("readings")).collect()}
    batch = {(r.sensor_id, r.window_start): r.readings
             for r in sn.window_counts(readings).collect()}
    assert final.keys() <= batch.keys()
    assert all(final[k] <= batch[k] for k in final)


def test_process_window_counts(spark, sf001):
    readings = spark.read.parquet(sf001 + "/sensor_readings.parquet")

    def count(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"sensor_id": [key[0]], "window_start": [key[1]], "readings": [len(rows)]})

    got = {tuple(r) for r in process_window(readings, ["sensor_id"], "ts", 5, count,
                                            "sensor_id string, window_start bigint, readings bigint").collect()}
    want = {(r.sensor_id, r.window_start, r.readings) for r in sn.window_counts(readings).collect()}
    assert got == want


def test_lateness_stream_matches_batch(spark, sf001, scratch):
    src = scratch + "/landing"
    readings = _land_in_arrival_order(spark, sf001, src, parts=5)
    stream = stream_files(spark, src, SENSOR_SCHEMA, max_files_per_trigger=1)
    sink = sn.LatenessClassifier(scratch + "/classes")
    run_available_now(stream.writeStream.foreachBatch(sink), scratch + "/ck3")
    got = sorted(map(repr, (tuple(r) for r in spark.read.parquet(scratch + "/classes/rows")
                            .select("sensor_id", "ts", "temperature", "recv_ms", "status").collect())))
    want = sorted(map(repr, (tuple(r) for r in sn.lateness_classes(readings).collect())))
    assert got == want
    late = spark.read.parquet(scratch + "/classes/late").count()
    assert late == sn.lateness_classes(readings).where("status = 'late'").count()


def test_rising_stream_matches_batch_with_a_closing_reading(spark, sf001, scratch):
    src = scratch + "/landing"
    readings = _land_in_arrival_order(spark, sf001, src, parts=3)
    # a far-future reading of another sensor closes every open deadline
    closer = spark.createDataFrame([("zz_closer", 4102444800, 0.0, 4102444800000)],
                                   "sensor_id string, ts bigint, temperature double, recv_ms bigint")
    closer.write.parquet(src + "/b9")
    delay = 3 * 3600  # covers the latest arrival in the tables
    stream = stream_files(spark, src, SENSOR_SCHEMA, max_files_per_trigger=1)
    q = (stateful.rising_alerts_stream(stream, delay=delay).writeStream.outputMode("append")
         .foreachBatch(BatchFolders(scratch + "/rise")).option("checkpointLocation", scratch + "/ck4")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    got = sorted(tuple(r) for r in spark.read.parquet(scratch + "/rise").drop("batch_id").collect())
    want = sorted(tuple(r) for r in sn.rising_alerts(readings.unionByName(closer)).collect())
    assert got == [w for w in want if w[0] != "zz_closer"]


def test_sequence_stream_matches_batch(spark, sf001, scratch):
    src = scratch + "/landing"
    readings = _land_in_arrival_order(spark, sf001, src, parts=3)
    closer = spark.createDataFrame([("zz_closer", 4102444800, 25.0, 4102444800000)],
                                   "sensor_id string, ts bigint, temperature double, recv_ms bigint")
    closer.write.parquet(src + "/b9")
    stream = stream_files(spark, src, SENSOR_SCHEMA, max_files_per_trigger=1)
    q = (stateful.sequence_match_stream(stream, delay=3 * 3600).writeStream.outputMode("append")
         .foreachBatch(BatchFolders(scratch + "/seq")).option("checkpointLocation", scratch + "/ck5")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    got = sorted(tuple(r) for r in spark.read.parquet(scratch + "/seq").drop("batch_id").collect())
    want = sorted(tuple(r) for r in sn.sequence_match(readings).collect())
    assert got == want


def test_hot_items_stream_matches_batch_for_closed_windows(spark, sf001, scratch):
    from emberline.plans import shop
    behavior = spark.read.parquet(sf001 + "/shop_behavior.parquet")
    src = scratch + "/behavior"
    bounds = behavior.approxQuantile("ts", [0.33, 0.66], 0.0)
    parts = [behavior.where(F.col("ts") <= bounds[0]),
             behavior.where((F.col("ts") > bounds[0]) & (F.col("ts") <= bounds[1])),
             behavior.where(F.col("ts") > bounds[1])]
    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(f"{src}/p{i}")
    # a far-future view closes every real window
    closer = spark.createDataFrame([(0, -1, 0, "pv", 4102444800)], behavior.schema)
    closer.write.parquet(src + "/p9")
    stream = stream_files(spark, src, behavior.schema, max_files_per_trigger=1)
    q = (shop.item_view_window_stream(stream).writeStream.outputMode("append")
         .foreachBatch(shop.RankClosedWindows(scratch + "/hot")).option("checkpointLocation", scratch + "/ck6")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    got = sorted(tuple(r) for r in spark.read.parquet(scratch + "/hot").drop("batch_id").collect())
    want = sorted(tuple(r) for r in shop.hot_items(behavior).collect())
    assert got == want

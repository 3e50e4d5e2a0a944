"""Sensor-stream jobs over ``sensor_readings`` in batch form.

A reading has an event time ``ts`` (epoch seconds), an arrival time
``recv_ms`` (epoch millis) and a temperature that may be NULL.  Arrival order
is (recv_ms, ts, temperature with NULLs first).  Jobs that walk one sensor's
readings in order use positions and frames computed in time blocks
(``emberline.operators.windows``), so a sensor holding a large share of all
readings is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.functions.time import epoch_day
from emberline.operators.windows import (blocked_prefix, drop_context, neighbor_blocks,
                                         neighbor_window, sequence_positions, top_n_per_group)
from emberline.session import work_path
from emberline.sources.tables import read_table, stream_table
from emberline.streaming.event_time import (lateness_status, session_windows,
                                            sliding_windows, tumbling_start, watermark_before)
from emberline.streaming.keyed import KeyedTable
from emberline.streaming.sinks import run_available_now

# Block widths for sequence work: arrival minutes for the global watermark,
# hours for per-sensor sequences.
GLOBAL_BLOCK_MS = 60_000
SENSOR_BLOCK_MS = 3_600_000
SENSOR_BLOCK_S = 3_600

KEYS = ["sensor_id"]


def arrival_order() -> list[Column]:
    return [F.col("recv_ms").asc(), F.col("ts").asc(), F.col("temperature").asc_nulls_first()]


def total_arrival_order() -> list[Column]:
    """Arrival order over all sensors; sensor id breaks the remaining ties."""
    return arrival_order() + [F.col("sensor_id").asc()]


def event_order() -> list[Column]:
    return [F.col("ts").asc(), F.col("recv_ms").asc(), F.col("temperature").asc_nulls_first()]


def reversed_event_order() -> list[Column]:
    return [F.col("ts").desc(), F.col("recv_ms").desc(), F.col("temperature").desc_nulls_last()]


def _known(readings: DataFrame) -> DataFrame:
    return readings.where(F.col("temperature").isNotNull())


def _arrival_positions(readings: DataFrame) -> DataFrame:
    return sequence_positions(readings, keys=KEYS, order=arrival_order(),
                              bucket=F.floor(F.col("recv_ms") / SENSOR_BLOCK_MS), out="n")


# ---------------------------------------------------------------------------
# Lateness and watermarks


def lateness_classes(readings: DataFrame, size: int = 5, delay: int = 2,
                     lateness: int = 60) -> DataFrame:
    """Each reading with status on_time, revision or late (see lateness_status)."""
    res = lateness_status(readings, ts="ts", order=total_arrival_order(), size=size,
                          delay=delay, lateness=lateness,
                          bucket=F.floor(F.col("recv_ms") / GLOBAL_BLOCK_MS))
    return res.select("sensor_id", "ts", "temperature", "recv_ms", "status")


def late_readings(classified: DataFrame) -> DataFrame:
    """Side output: readings whose window had already expired."""
    return classified.where(F.col("status") == "late")


def window_min(classified: DataFrame, size: int = 5) -> DataFrame:
    """Final coldest reading per sensor and tumbling window of readings with their status; late ones are excluded."""
    kept = classified.where(F.col("status") != "late")
    coldest = F.min(F.when(F.col("temperature").isNotNull(),
                           F.struct("temperature", "recv_ms", "ts")))
    agg = (kept.groupBy("sensor_id", tumbling_start("ts", size).alias("window_start"))
           .agg(coldest.alias("m"), F.count(F.lit(1)).alias("readings")))
    return agg.where(F.col("m").isNotNull()).select(
        "sensor_id", "window_start", (F.col("window_start") + size).alias("window_end"),
        F.col("m.temperature").alias("min_temperature"), F.col("m.ts").alias("min_ts"),
        "readings")


def marker_watermark(readings: DataFrame, marker_sensor: str = "sensor_1",
                     delay: int = 60) -> DataFrame:
    """Watermark advanced only by readings of ``marker_sensor`` (itself included)."""
    res = watermark_before(readings, ts="ts", order=total_arrival_order(), delay=delay,
                           bucket=F.floor(F.col("recv_ms") / GLOBAL_BLOCK_MS),
                           marker=F.col("sensor_id") == marker_sensor, inclusive=True,
                           out="watermark")
    return res.select("sensor_id", "ts", "recv_ms", "watermark")


class LatenessClassifier:
    """foreachBatch sink classifying each micro-batch of readings as on time,
    revision or late, with the high-water mark carried between batches.

    The mark after batch ``n`` is stored as ``<target>/hwm/batch_id=n``; a
    batch is classified against the mark of the latest earlier committed
    batch, so a retried batch gets the same answer.  Rows go to
    ``<target>/rows`` and late rows also to the side output ``<target>/late``.
    """

    def __init__(self, target: str, size: int = 5, delay: int = 2, lateness: int = 60):
        self.target, self.size, self.delay, self.lateness = target, size, delay, lateness

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        from emberline.streaming.sinks import committed_batches

        spark = batch.sparkSession
        earlier = [i for i in committed_batches(spark, f"{self.target}/hwm") if i < batch_id]
        prev = (spark.read.parquet(f"{self.target}/hwm/batch_id={earlier[-1]}").first().hwm
                if earlier else None)
        seen = blocked_prefix(batch, value=F.col("ts"), fn="max", order=total_arrival_order(),
                              bucket=F.floor(F.col("recv_ms") / GLOBAL_BLOCK_MS), out="__hw")
        hw = F.greatest(F.col("__hw"), F.lit(prev).cast("bigint"))
        wm = hw - F.lit(self.delay)
        end = tumbling_start("ts", self.size) + self.size
        status = (F.when(wm >= end + self.lateness, "late").when(wm >= end, "revision")
                  .otherwise("on_time"))
        rows = seen.withColumn("status", status).select("sensor_id", "ts", "temperature", "recv_ms",
                                                        "status").persist()
        try:
            rows.write.mode("overwrite").parquet(f"{self.target}/rows/batch_id={batch_id}")
            late_readings(rows).write.mode("overwrite").parquet(f"{self.target}/late/batch_id={batch_id}")
            top = batch.agg(F.max("ts").alias("m")).first().m
            marks = [v for v in (prev, top) if v is not None]
            spark.createDataFrame([(max(marks) if marks else None,)], "hwm bigint").write.mode(
                "overwrite").parquet(f"{self.target}/hwm/batch_id={batch_id}")
        finally:
            rows.unpersist()


# ---------------------------------------------------------------------------
# Windows


def sliding_window_stats(readings: DataFrame, size: str = "15 seconds",
                         slide: str = "5 seconds") -> DataFrame:
    w = sliding_windows("ts", size, slide)
    agg = _known(readings).groupBy("sensor_id", w.alias("w")).agg(
        F.count("temperature").alias("readings"), F.avg("temperature").alias("mean_temperature"),
        F.min("temperature").alias("min_temperature"), F.max("temperature").alias("max_temperature"))
    return agg.select("sensor_id", F.unix_seconds("w.start").alias("window_start"),
                      F.unix_seconds("w.end").alias("window_end"), "readings",
                      "mean_temperature", "min_temperature", "max_temperature")


def session_stats(readings: DataFrame, gap: str = "15 seconds") -> DataFrame:
    w = session_windows("ts", gap)
    agg = readings.groupBy("sensor_id", w.alias("w")).agg(
        F.count(F.lit(1)).alias("readings"), F.avg("temperature").alias("mean_temperature"))
    return agg.select("sensor_id", F.unix_seconds("w.start").alias("session_start"),
                      F.unix_seconds("w.end").alias("session_end"), "readings", "mean_temperature")


def arrival_windows(readings: DataFrame, size_ms: int = 15_000) -> DataFrame:
    start = tumbling_start("recv_ms", size_ms)
    agg = readings.groupBy("sensor_id", start.alias("window_start_ms")).agg(
        F.count(F.lit(1)).alias("readings"))
    return agg.select("sensor_id", "window_start_ms",
                      (F.col("window_start_ms") + size_ms).alias("window_end_ms"), "readings")


def window_counts(readings: DataFrame, size: int = 5) -> DataFrame:
    agg = readings.groupBy("sensor_id", tumbling_start("ts", size).alias("window_start")).agg(
        F.count(F.lit(1)).alias("readings"))
    return agg.select("sensor_id", "window_start", (F.col("window_start") + size).alias("window_end"),
                      "readings")


def count_window_min(readings: DataFrame, size: int = 5, slide: int = 2) -> DataFrame:
    """Minimum over each sensor's last ``size`` readings, emitted every ``slide`` readings."""
    pos = _arrival_positions(_known(readings))
    framed = neighbor_blocks(pos, pos="n", before=size - 1)
    w = neighbor_window(KEYS, "n").rowsBetween(-(size - 1), 0)
    lowest = F.min(F.struct("temperature", "n", "ts")).over(w)
    res = drop_context(framed.withColumn("m", lowest)).where(F.pmod(F.col("n"), F.lit(slide)) == 0)
    return res.select("sensor_id", "n", F.col("m.temperature").alias("min_temperature"),
                      F.col("m.ts").alias("min_ts"))


# ---------------------------------------------------------------------------
# Alerts and patterns


def jump_alerts(readings: DataFrame, delta: float = 20.0, initial: float | None = 0.0) -> DataFrame:
    """Readings differing from the sensor's previous reading by more than ``delta``.

    The previous reading is the greatest arrival key among the sensor's
    earlier readings (one blocked scan).  The first reading is compared with
    ``initial``; ``None`` suppresses that alert.
    """
    prev = blocked_prefix(_known(readings), value=_arrival_key(), fn="max", order=arrival_order(),
                          bucket=F.floor(F.col("recv_ms") / SENSOR_BLOCK_MS), keys=KEYS, out="p")
    previous = F.coalesce(F.col("p.temperature"), F.lit(initial).cast("double"))
    res = prev.withColumn("previous_temperature", previous).where(
        F.abs(F.col("temperature") - F.col("previous_temperature")) > delta)
    return res.select("sensor_id", "ts", "recv_ms", "previous_temperature", "temperature")


def rising_alerts(readings: DataFrame, horizon: int = 5) -> DataFrame:
    """One alert per run of non-falling readings that lasts ``horizon`` seconds.

    A run starts at a sensor's first reading and at every strict fall; it
    alerts at start + horizon unless the next fall comes at or before then,
    and only once some reading of any sensor has reached that time.
    """
    event_key = F.struct("ts", "recv_ms", "temperature")
    bucket = F.floor(F.col("ts") / SENSOR_BLOCK_S)
    prev = blocked_prefix(_known(readings), value=event_key, fn="max", order=event_order(),
                          bucket=bucket, keys=KEYS, out="p")
    starts = prev.where(F.col("p").isNull() | (F.col("temperature") < F.col("p.temperature")))
    # the next fall: the smallest start time among later starts (a prefix in reversed order)
    nxt = blocked_prefix(starts.drop("p"), value=F.col("ts"), fn="min", order=reversed_event_order(),
                         bucket=bucket, keys=KEYS, descending_buckets=True, out="next_fall")
    reached = readings.select(F.max("ts")).scalar()
    deadline = F.col("ts") + horizon
    alerts = nxt.where((F.col("next_fall").isNull() | (F.col("next_fall") > deadline))
                       & (reached >= deadline))
    return alerts.select("sensor_id", F.col("ts").alias("run_start"), deadline.alias("alert_ts"))


def threshold_split(readings: DataFrame, limit: float = 30.0) -> tuple[DataFrame, DataFrame]:
    """(main output, alarm side output): every reading passes; hot ones also alarm."""
    return readings, readings.where(F.col("temperature") > limit)


def level_split(readings: DataFrame, limit: float = 30.0, select: str = "high") -> DataFrame:
    level = (F.when(F.col("temperature") > limit, "high")
              .when(F.col("temperature") <= limit, "low"))
    tagged = readings.withColumn("level", level)
    return tagged.where(F.col("level") == select).select("sensor_id", "ts", "temperature", "level")


def first_seen_timer(readings: DataFrame, after: int = 4) -> DataFrame:
    agg = readings.groupBy("sensor_id").agg(F.min("ts").alias("first_ts"))
    return agg.withColumn("fire_ts", F.col("first_ts") + after)


def running_extremes(readings: DataFrame) -> DataFrame:
    """Running max, the earliest row holding it (maxBy), and the field-wise reduce."""
    packed = F.when(F.col("temperature").isNotNull(),
                    F.struct(F.col("temperature").alias("t"), (-F.col("recv_ms")).alias("r"),
                             (-F.col("ts")).alias("s")))
    res = blocked_prefix(readings, value=packed, fn="max", order=arrival_order(),
                         bucket=F.floor(F.col("recv_ms") / SENSOR_BLOCK_MS), keys=KEYS,
                         inclusive=True, out="best")
    return res.select("sensor_id", "recv_ms", "ts", "temperature",
                      F.col("best.t").alias("running_max"), (-F.col("best.s")).alias("max_ts"),
                      F.col("ts").alias("reduce_ts"))


def pattern_match(readings: DataFrame) -> DataFrame:
    """One-step pattern (a AND b) OR c: hot sensor_1 readings, or any sensor_6 reading."""
    cond = (((F.col("sensor_id") == "sensor_1") & (F.col("temperature") >= 30))
            | (F.col("sensor_id") == "sensor_6"))
    return readings.where(cond).select("sensor_id", "ts", "temperature", "recv_ms")


def sequence_match(readings: DataFrame, hot: float = 30.0, cold: float = 20.0,
                   within: int = 60) -> DataFrame:
    """Each hot reading with the first later cold reading of its sensor within ``within`` s."""
    cold_row = F.when(F.col("temperature") < cold, F.struct("ts", "recv_ms", "temperature"))
    nxt = blocked_prefix(_known(readings), value=cold_row, fn="min", order=reversed_event_order(),
                         bucket=F.floor(F.col("ts") / SENSOR_BLOCK_S), keys=KEYS,
                         descending_buckets=True, out="end")
    hits = nxt.where((F.col("temperature") >= hot) & F.col("end").isNotNull()
                     & (F.col("end.ts") <= F.col("ts") + within))
    return hits.select("sensor_id", F.col("ts").alias("start_ts"),
                       F.col("temperature").alias("start_temperature"),
                       F.col("end.ts").alias("end_ts"), F.col("end.temperature").alias("end_temperature"))


# ---------------------------------------------------------------------------
# Keyed state, serving tables and aggregates


def _arrival_key() -> Column:
    return F.struct("recv_ms", "ts", "temperature")


def keyed_history(readings: DataFrame, recent: int = 5) -> DataFrame:
    """Last value, the ``recent`` latest values (oldest first) and counts per whole degree."""
    known = _known(readings)
    last = known.groupBy("sensor_id").agg(
        F.max_by("temperature", _arrival_key()).alias("last_temperature"))
    latest = top_n_per_group(known, KEYS, [F.col("recv_ms").desc(), F.col("ts").desc(),
                                           F.col("temperature").desc()], recent, rank_col="k")
    lists = latest.groupBy("sensor_id").agg(
        F.sort_array(F.collect_list(F.struct(_arrival_key().alias("a"), "temperature"))).alias("l"))
    lists = lists.select("sensor_id", F.transform("l", lambda e: e["temperature"]).alias("recent"))
    degrees = (known.groupBy("sensor_id", F.floor("temperature").cast("int").alias("d"))
               .agg(F.count(F.lit(1)).alias("c"))
               .groupBy("sensor_id")
               .agg(F.map_from_entries(F.collect_list(F.struct("d", "c"))).alias("degree_counts")))
    return last.join(lists, "sensor_id").join(degrees, "sensor_id")


def latest_values(readings: DataFrame) -> DataFrame:
    agg = _known(readings).groupBy("sensor_id").agg(F.max(_arrival_key()).alias("last"))
    return agg.select("sensor_id", F.col("last.temperature").alias("temperature"),
                      F.col("last.ts").alias("ts"))


def _latest_batch(batch: DataFrame) -> DataFrame:
    return _known(batch).groupBy("sensor_id").agg(F.max(_arrival_key()).alias("last"))


def latest_value_table(target: str) -> KeyedTable:
    """The serving table with each sensor's latest reading."""
    return KeyedTable(target, ["sensor_id"], {"last": F.max("last")}, prepare=_latest_batch)


def serve_latest_values(stream: DataFrame, target: str, checkpoint: str) -> None:
    """Keep a keyed serving table of each sensor's latest reading; a batch writes only
    the sensors that it has readings of."""
    run_available_now(stream.writeStream.foreachBatch(latest_value_table(target)), checkpoint)


def compact_readings(readings: DataFrame) -> DataFrame:
    """One row per (sensor, event time): the last arrival, known temperatures first."""
    best = F.max(F.struct("recv_ms", F.col("temperature").isNotNull().alias("k"), "temperature"))
    agg = readings.groupBy("sensor_id", "ts").agg(best.alias("b"))
    return agg.select("sensor_id", "ts", F.col("b.temperature").alias("temperature"),
                      F.col("b.recv_ms").alias("recv_ms"))


def daily_max_sum(readings: DataFrame, zero: float | None = None) -> DataFrame:
    """Two-level aggregate: each sensor's daily maxima, then their sum.

    A given ``zero`` takes part in each day's maximum.
    """
    daily = (_known(readings)
             .groupBy("sensor_id", epoch_day("ts").alias("day"))
             .agg(F.greatest(F.max("temperature"), F.lit(zero).cast("double")).alias("m")))
    return daily.groupBy("sensor_id").agg(F.count(F.lit(1)).alias("days"),
                                          F.sum("m").alias("sum_of_daily_max"))


def mean_temperature(readings: DataFrame) -> DataFrame:
    """Per-sensor mean from mergeable (sum, count) partials."""
    return readings.groupBy("sensor_id").agg(F.count("temperature").alias("readings"),
                                             F.avg("temperature").alias("mean_temperature"))


# ---------------------------------------------------------------------------
# Reports over a folder of tables


def _readings(spark, root):
    return read_table(spark, root, "sensor_readings")


def _with_late_output(spark: SparkSession, root: str) -> DataFrame:
    """All readings with their status, after the late ones were written to a folder of their own."""
    classified = lateness_classes(_readings(spark, root))
    late_readings(classified).write.parquet(work_path(spark, "late_readings"))
    return classified


def sensor_lateness_classes(spark: SparkSession, root: str) -> DataFrame:
    return _with_late_output(spark, root)


def sensor_window_min(spark: SparkSession, root: str) -> DataFrame:
    return window_min(_with_late_output(spark, root))


def sensor_sliding_window_stats(spark: SparkSession, root: str) -> DataFrame:
    return sliding_window_stats(_readings(spark, root))


def sensor_session_windows(spark: SparkSession, root: str) -> DataFrame:
    return session_stats(_readings(spark, root))


def sensor_arrival_windows(spark: SparkSession, root: str) -> DataFrame:
    return arrival_windows(_readings(spark, root))


def sensor_window_counts(spark: SparkSession, root: str) -> DataFrame:
    return window_counts(_readings(spark, root))


def sensor_count_window_min(spark: SparkSession, root: str) -> DataFrame:
    return count_window_min(_readings(spark, root))


def sensor_marker_watermark(spark: SparkSession, root: str) -> DataFrame:
    return marker_watermark(_readings(spark, root))


def sensor_jump_alerts(spark: SparkSession, root: str) -> DataFrame:
    return jump_alerts(_readings(spark, root))


def sensor_rising_alerts(spark: SparkSession, root: str) -> DataFrame:
    return rising_alerts(_readings(spark, root))


def sensor_threshold_alerts(spark: SparkSession, root: str) -> DataFrame:
    return threshold_split(_readings(spark, root))[1]


def temperature_level_split(spark: SparkSession, root: str) -> DataFrame:
    return level_split(_readings(spark, root))


def sensor_first_seen_timer(spark: SparkSession, root: str) -> DataFrame:
    return first_seen_timer(_readings(spark, root))


def sensor_running_extremes(spark: SparkSession, root: str) -> DataFrame:
    return running_extremes(_readings(spark, root))


def sensor_pattern_match(spark: SparkSession, root: str) -> DataFrame:
    return pattern_match(_readings(spark, root))


def sensor_sequence_match(spark: SparkSession, root: str) -> DataFrame:
    return sequence_match(_readings(spark, root))


def sensor_keyed_history(spark: SparkSession, root: str) -> DataFrame:
    return keyed_history(_readings(spark, root))


def sensor_latest_values(spark: SparkSession, root: str) -> DataFrame:
    """Stream the readings into the serving table and return its latest snapshot."""
    target = work_path(spark, "sensor_latest")
    serve_latest_values(stream_table(spark, root, "sensor_readings"), target,
                        target + "-checkpoint")
    snap = latest_value_table(target).read(spark)
    return snap.select("sensor_id", F.col("last.temperature").alias("temperature"),
                       F.col("last.ts").alias("ts"))


def sensor_readings_compacted(spark: SparkSession, root: str) -> DataFrame:
    """Write the compacted readings to a new location and return them read back."""
    target = work_path(spark, "sensor_compacted")
    compact_readings(_readings(spark, root)).hint("rebalance", "sensor_id").write.parquet(target)
    return spark.read.parquet(target)


def sensor_daily_max_sum(spark: SparkSession, root: str) -> DataFrame:
    return daily_max_sum(_readings(spark, root))


def sensor_mean_temperature(spark: SparkSession, root: str) -> DataFrame:
    return mean_temperature(_readings(spark, root))


# ---------------------------------------------------------------------------
# Independent SQL (DuckDB) used as test oracles

_ARRIVAL = "recv_ms, ts, temperature NULLS FIRST"

SENSOR_LATENESS_CLASSES_SQL = f"""
WITH w AS (
  SELECT *, max(ts) OVER (ORDER BY {_ARRIVAL}, sensor_id
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2 AS wm,
         ts - (ts % 5) + 5 AS wend
  FROM sensor_readings)
SELECT sensor_id, ts, temperature, recv_ms,
       CASE WHEN wm >= wend + 60 THEN 'late' WHEN wm >= wend THEN 'revision' ELSE 'on_time' END AS status
FROM w
"""

SENSOR_WINDOW_MIN_SQL = f"""
WITH w AS (
  SELECT *, max(ts) OVER (ORDER BY {_ARRIVAL}, sensor_id
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2 AS wm,
         ts - (ts % 5) AS ws
  FROM sensor_readings),
k AS (SELECT * FROM w WHERE wm IS NULL OR wm < ws + 5 + 60)
SELECT sensor_id, ws AS window_start, ws + 5 AS window_end,
       min(temperature) AS min_temperature,
       arg_min(ts, (temperature, recv_ms, ts)) FILTER (WHERE temperature IS NOT NULL) AS min_ts,
       count(*)::BIGINT AS readings
FROM k GROUP BY sensor_id, ws HAVING count(temperature) > 0
"""

SENSOR_SLIDING_WINDOW_STATS_SQL = """
WITH k AS (SELECT * FROM sensor_readings WHERE temperature IS NOT NULL),
w AS (SELECT sensor_id, temperature, s FROM k,
        generate_series(ts - (ts % 5) - 10, ts - (ts % 5), 5) AS g(s))
SELECT sensor_id, s AS window_start, s + 15 AS window_end, count(*)::BIGINT AS readings,
       avg(temperature) AS mean_temperature, min(temperature) AS min_temperature,
       max(temperature) AS max_temperature
FROM w GROUP BY sensor_id, s
"""

SENSOR_SESSION_WINDOWS_SQL = """
WITH o AS (
  SELECT *, CASE WHEN ts - lag(ts) OVER w > 15 THEN 1 ELSE 0 END AS brk, row_number() OVER w AS rn
  FROM sensor_readings WINDOW w AS (PARTITION BY sensor_id ORDER BY ts, recv_ms, temperature)),
s AS (SELECT *, sum(brk) OVER (PARTITION BY sensor_id ORDER BY rn ROWS UNBOUNDED PRECEDING) AS sid FROM o)
SELECT sensor_id, min(ts) AS session_start, max(ts) + 15 AS session_end, count(*)::BIGINT AS readings,
       avg(temperature) AS mean_temperature
FROM s GROUP BY sensor_id, sid
"""

SENSOR_ARRIVAL_WINDOWS_SQL = """
SELECT sensor_id, recv_ms - (recv_ms % 15000) AS window_start_ms,
       recv_ms - (recv_ms % 15000) + 15000 AS window_end_ms, count(*)::BIGINT AS readings
FROM sensor_readings GROUP BY ALL
"""

SENSOR_WINDOW_COUNTS_SQL = """
SELECT sensor_id, ts - (ts % 5) AS window_start, ts - (ts % 5) + 5 AS window_end,
       count(*)::BIGINT AS readings
FROM sensor_readings GROUP BY ALL
"""

SENSOR_COUNT_WINDOW_MIN_SQL = f"""
WITH n AS (
  SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY {_ARRIVAL}) AS n
  FROM sensor_readings WHERE temperature IS NOT NULL),
m AS (
  SELECT sensor_id, n,
         min({{'t': temperature, 'n': n, 's': ts}}) OVER (PARTITION BY sensor_id ORDER BY n
             ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS m
  FROM n)
SELECT sensor_id, n::BIGINT AS n, m.t AS min_temperature, m.s AS min_ts FROM m WHERE n % 2 = 0
"""

SENSOR_MARKER_WATERMARK_SQL = f"""
SELECT sensor_id, ts, recv_ms,
       max(CASE WHEN sensor_id = 'sensor_1' THEN ts END) OVER (
         ORDER BY {_ARRIVAL}, sensor_id ROWS UNBOUNDED PRECEDING) - 60 AS watermark
FROM sensor_readings
"""

SENSOR_JUMP_ALERTS_SQL = f"""
WITH p AS (
  SELECT sensor_id, ts, recv_ms, temperature,
         coalesce(lag(temperature) OVER (PARTITION BY sensor_id ORDER BY {_ARRIVAL}), 0.0) AS previous_temperature
  FROM sensor_readings WHERE temperature IS NOT NULL)
SELECT sensor_id, ts, recv_ms, previous_temperature, temperature FROM p
WHERE abs(temperature - previous_temperature) > 20
"""

SENSOR_RISING_ALERTS_SQL = """
WITH p AS (
  SELECT *, row_number() OVER w AS n, lag(temperature) OVER w AS prev
  FROM sensor_readings WHERE temperature IS NOT NULL
  WINDOW w AS (PARTITION BY sensor_id ORDER BY ts, recv_ms, temperature)),
s AS (SELECT sensor_id, ts, n FROM p WHERE n = 1 OR temperature < prev),
r AS (SELECT sensor_id, ts, lead(ts) OVER (PARTITION BY sensor_id ORDER BY n) AS next_fall FROM s)
SELECT sensor_id, ts AS run_start, ts + 5 AS alert_ts FROM r
WHERE (next_fall IS NULL OR next_fall > ts + 5)
  AND (SELECT max(ts) FROM sensor_readings) >= ts + 5
"""

SENSOR_THRESHOLD_ALERTS_SQL = """
SELECT sensor_id, ts, temperature, recv_ms FROM sensor_readings WHERE temperature > 30
"""

TEMPERATURE_LEVEL_SPLIT_SQL = """
SELECT sensor_id, ts, temperature, 'high' AS level FROM sensor_readings WHERE temperature > 30
"""

SENSOR_FIRST_SEEN_TIMER_SQL = """
SELECT sensor_id, min(ts) AS first_ts, min(ts) + 4 AS fire_ts FROM sensor_readings GROUP BY ALL
"""

SENSOR_RUNNING_EXTREMES_SQL = f"""
SELECT sensor_id, recv_ms, ts, temperature,
       max(temperature) OVER w AS running_max,
       -(max(CASE WHEN temperature IS NOT NULL THEN {{'t': temperature, 'r': -recv_ms, 's': -ts}} END) OVER w).s AS max_ts,
       ts AS reduce_ts
FROM sensor_readings
WINDOW w AS (PARTITION BY sensor_id ORDER BY {_ARRIVAL} ROWS UNBOUNDED PRECEDING)
"""

SENSOR_PATTERN_MATCH_SQL = """
SELECT sensor_id, ts, temperature, recv_ms FROM sensor_readings
WHERE (sensor_id = 'sensor_1' AND temperature >= 30) OR sensor_id = 'sensor_6'
"""

SENSOR_SEQUENCE_MATCH_SQL = """
WITH k AS (
  SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY ts, recv_ms, temperature) AS n
  FROM sensor_readings WHERE temperature IS NOT NULL),
m AS (
  SELECT s.sensor_id, s.n, s.ts AS start_ts, s.temperature AS start_temperature,
         min({'ts': c.ts, 'r': c.recv_ms, 't': c.temperature}) AS e
  FROM k s JOIN k c ON c.sensor_id = s.sensor_id AND c.n > s.n AND c.temperature < 20
  WHERE s.temperature >= 30
  GROUP BY s.sensor_id, s.n, s.ts, s.temperature)
SELECT sensor_id, start_ts, start_temperature, e.ts AS end_ts, e.t AS end_temperature
FROM m WHERE e.ts <= start_ts + 60
"""

SENSOR_LATEST_VALUES_SQL = """
SELECT sensor_id, arg_max(temperature, (recv_ms, ts, temperature)) AS temperature,
       arg_max(ts, (recv_ms, ts, temperature)) AS ts
FROM sensor_readings WHERE temperature IS NOT NULL GROUP BY ALL
"""

SENSOR_READINGS_COMPACTED_SQL = """
SELECT sensor_id, ts,
       (arg_max({'t': temperature}, (recv_ms, temperature IS NOT NULL, temperature))).t AS temperature,
       max(recv_ms) AS recv_ms
FROM sensor_readings GROUP BY sensor_id, ts
"""

SENSOR_DAILY_MAX_SUM_SQL = """
WITH d AS (
  SELECT sensor_id, CAST(to_timestamp(ts) AS DATE) AS day, max(temperature) AS m
  FROM sensor_readings WHERE temperature IS NOT NULL GROUP BY ALL)
SELECT sensor_id, count(*)::BIGINT AS days, sum(m) AS sum_of_daily_max FROM d GROUP BY ALL
"""

SENSOR_MEAN_TEMPERATURE_SQL = """
SELECT sensor_id, count(temperature)::BIGINT AS readings, avg(temperature) AS mean_temperature
FROM sensor_readings GROUP BY ALL
"""

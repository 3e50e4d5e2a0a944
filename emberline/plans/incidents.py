"""Sensor reports that follow a sequence: overheating incidents and the results of revised windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.operators.windows import blocked_prefix, running_reduce
from emberline.plans.sensors import KEYS, SENSOR_BLOCK_MS, SENSOR_BLOCK_S, arrival_order, event_order, reversed_event_order
from emberline.session import work_path
from emberline.sources.tables import read_table
from emberline.streaming.replay import land_in_order
from emberline.streaming.sinks import run_available_now
from emberline.streaming.windows import RevisedWindows


def heat_incidents(readings: DataFrame, hot: float = 30.0, cold: float = 20.0, within_s: int = 86_400) -> DataFrame:
    """Two hot readings in a row open an incident; the next cold one ends it, or ``within_s`` seconds do.

    Cold readings cut a sensor's readings into stretches, and each stretch has one
    incident at most: it opens at its first hot reading that another one follows.
    """
    known = readings.where("temperature is not null").select("sensor_id", "ts", "recv_ms", "temperature").distinct()
    block = F.floor(F.col("ts") / SENSOR_BLOCK_S)
    key = F.struct("ts", "recv_ms", "temperature")
    rows = blocked_prefix(known, value=(F.col("temperature") < cold).cast("bigint"), fn="sum", order=event_order(), bucket=block,
                          keys=KEYS, out="stretch")
    rows = blocked_prefix(rows, value=key, fn="min", order=reversed_event_order(), bucket=block, keys=KEYS,
                          descending_buckets=True, out="following")
    opens = (F.col("temperature") >= hot) & (F.col("following.temperature") >= hot)
    found = rows.groupBy("sensor_id", "stretch").agg(
        F.min(F.when(opens, key)).alias("start"), F.max(F.when(F.col("temperature") < cold, F.col("ts"))).alias("cooled_ts"))
    found = found.where("start is not null")
    during = (F.col("temperature") >= hot) & (key >= F.col("start")) & (F.col("ts") <= F.col("start.ts") + within_s)
    ends = F.when(F.col("cooled_ts") <= F.col("start.ts") + within_s, F.col("cooled_ts"))
    return (rows.join(found, ["sensor_id", "stretch"]).where(during).groupBy("sensor_id", "stretch", "start", "cooled_ts")
            .agg(F.count("*").alias("hot_readings"), F.max("temperature").alias("peak_temperature"))
            .select("sensor_id", F.col("start.ts").alias("start_ts"), F.when(ends.isNull(), "timed_out").otherwise("recovered").alias("outcome"),
                    ends.alias("end_ts"), "hot_readings", "peak_temperature"))


def sensor_heat_incidents(spark: SparkSession, root: str) -> DataFrame:
    return heat_incidents(read_table(spark, root, "sensor_readings"))


def running_state(readings: DataFrame) -> DataFrame:
    """What is known of a sensor after each reading that arrives: its last readable temperature, the
    latest event time, the coldest and the hottest temperature, and the number of unreadable readings."""
    temperature = F.col("temperature")
    fields = {"last_temperature": (temperature, "last"), "latest_ts": (F.col("ts"), "max"), "coldest": (temperature, "min"),
              "hottest": (temperature, "max"), "unreadable": (temperature.isNull().cast("bigint"), "sum")}
    rows = readings.select("sensor_id", "recv_ms", "ts", "temperature", *[c.alias(name) for name, (c, _) in fields.items()])
    merged = running_reduce(rows, KEYS, arrival_order(), {name: rule for name, (_, rule) in fields.items()},
                            bucket=F.floor(F.col("recv_ms") / SENSOR_BLOCK_MS))
    return merged.select("sensor_id", "recv_ms", "ts", "temperature", *[F.col(f"reduce_{name}").alias(name) for name in fields])


def sensor_running_state(spark: SparkSession, root: str) -> DataFrame:
    return running_state(read_table(spark, root, "sensor_readings"))


def revised_windows(readings: DataFrame, slices: int = 1) -> DataFrame:
    """Play readings back in the order of their arrival, in ``slices`` steps, and return every result of their windows."""
    spark = readings.sparkSession
    landing, target = work_path(spark, "arriving_readings"), work_path(spark, "revised_windows")
    windows = RevisedWindows(target)
    for _ in land_in_order(readings, "recv_ms", slices, landing):
        arrivals = spark.readStream.schema(readings.schema).parquet(landing)
        run_available_now(arrivals.writeStream.foreachBatch(windows), f"{target}-checkpoint")
    windows.finish(spark)
    return windows.results(spark)


def final_window_minima(spark: SparkSession, root: str) -> DataFrame:
    """The last result of each of the readings' five-second windows, as a stream closed and revised them."""
    results = revised_windows(read_table(spark, root, "sensor_readings"))
    last = F.max_by(F.struct("window_end", "min_temperature", "min_ts", "readings"), "emission")
    return results.groupBy("sensor_id", "window_start").agg(last.alias("r")).select("sensor_id", "window_start", "r.*")


def sensor_window_min_stream(spark: SparkSession, root: str, slices: int = 2) -> DataFrame:
    """Every result of the feed's five-second windows; late readings go to a folder of their own."""
    return revised_windows(read_table(spark, root, "sensor_feed"), slices)


# ---------------------------------------------------------------------------
# Independent SQL (DuckDB) used as test oracles

SENSOR_HEAT_INCIDENTS_SQL = """
WITH k AS (SELECT DISTINCT sensor_id, ts, recv_ms, temperature AS t FROM sensor_readings WHERE temperature IS NOT NULL),
r AS (
  SELECT *, lead(t) OVER w AS nxt, row_number() OVER w AS n,
         coalesce(sum((t < 20)::INT) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS part
  FROM k WINDOW w AS (PARTITION BY sensor_id ORDER BY ts, recv_ms, t)),
i AS (
  SELECT sensor_id, part, min(n) FILTER (t >= 30 AND nxt >= 30) AS first_n,
         min(ts) FILTER (t >= 30 AND nxt >= 30) AS start_ts, max(ts) FILTER (t < 20) AS cooled FROM r GROUP BY ALL)
SELECT sensor_id, start_ts, CASE WHEN cooled <= start_ts + 86400 THEN 'recovered' ELSE 'timed_out' END AS outcome,
       CASE WHEN cooled <= start_ts + 86400 THEN cooled END AS end_ts, count(*)::BIGINT AS hot_readings, max(t) AS peak_temperature
FROM i JOIN r USING (sensor_id, part) WHERE n >= first_n AND t >= 30 AND ts <= start_ts + 86400
GROUP BY sensor_id, part, start_ts, cooled
"""

SENSOR_RUNNING_STATE_SQL = """
SELECT sensor_id, recv_ms, ts, temperature, last_value(temperature IGNORE NULLS) OVER w AS last_temperature, max(ts) OVER w AS latest_ts,
       min(temperature) OVER w AS coldest, max(temperature) OVER w AS hottest, sum((temperature IS NULL)::BIGINT) OVER w AS unreadable
FROM sensor_readings
WINDOW w AS (PARTITION BY sensor_id ORDER BY recv_ms, ts, temperature NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

SENSOR_WINDOW_MIN_STREAM_SQL = """
WITH a AS (SELECT *, row_number() OVER (ORDER BY recv_ms, ts, temperature NULLS FIRST, sensor_id) AS n, ts - ts % 5 AS s FROM sensor_feed),
w AS (SELECT *, max(ts) OVER (ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2 AS wm FROM a),
k AS (SELECT *, coalesce(wm >= s + 5, false) AS revision FROM w WHERE NOT coalesce(wm >= s + 65, false)),
e AS (SELECT sensor_id, s, max(n) AS upto FROM k WHERE NOT revision GROUP BY ALL
      UNION ALL SELECT sensor_id, s, n FROM k WHERE revision),
r AS (
  SELECT e.sensor_id, e.s, upto, min(temperature) AS t, arg_min(ts, (temperature, n)) FILTER (temperature IS NOT NULL) AS min_ts, count(*)::BIGINT AS readings
  FROM e JOIN k ON k.sensor_id = e.sensor_id AND k.s = e.s AND n <= upto GROUP BY ALL)
SELECT sensor_id, s AS window_start, s + 5 AS window_end, row_number() OVER (PARTITION BY sensor_id, s ORDER BY upto) AS emission,
       t AS min_temperature, min_ts, readings FROM r WHERE t IS NOT NULL
"""

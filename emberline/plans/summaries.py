"""Figures over long spans from small summaries: temperature percentiles and visitors of the last hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberline.functions.time import epoch_day
from emberline.plans.shop import page_views
from emberline.session import work_path
from emberline.sources.tables import read_table

#: Size of a quantile summary: about 0.2 % error in rank, and some tens of kilobytes at most.
DETAIL = 2000
SHARES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def daily_temperature_summaries(readings: DataFrame) -> DataFrame:
    """One quantile summary of bounded size for each sensor and UTC day.

    Temperatures that are null or not a number are left out.
    """
    known = readings.where(F.col("temperature").isNotNull() & ~F.isnan("temperature"))
    return known.groupBy("sensor_id", epoch_day("ts").alias("day")).agg(
        F.count("*").alias("readings"), F.kll_sketch_agg_double("temperature", DETAIL).alias("summary"))


def write_daily_summaries(readings: DataFrame, path: str) -> None:
    """Write the summaries to ``path``, one folder for each day."""
    daily_temperature_summaries(readings).repartition("day").write.partitionBy("day").parquet(path)


def percentiles_of_days(summaries: DataFrame, from_day: str | None = None, to_day: str | None = None) -> DataFrame:
    """Each sensor's percentiles over a range of days, both ends included, from their summaries alone."""
    if from_day is not None:
        summaries = summaries.where(F.col("day") >= F.lit(from_day).cast("date"))
    if to_day is not None:
        summaries = summaries.where(F.col("day") <= F.lit(to_day).cast("date"))
    merged = summaries.groupBy("sensor_id").agg(F.sum("readings").alias("readings"), F.kll_merge_agg_double("summary", DETAIL).alias("all"))
    return merged.select("sensor_id", "readings", *[F.kll_sketch_get_quantile_double("all", F.lit(share)).alias(name) for name, share in SHARES.items()])


def visitors_in_windows(behavior: DataFrame, size_s: int = 3600, slide_s: int = 300) -> DataFrame:
    """Exact number of different visitors, and of views, in each sliding window that has any.

    Time is cut into panes of ``slide_s`` seconds, and a user counts once in a pane.
    A visit adds one visitor to the windows that hold its pane and not the user's
    previous one: a range of windows, of which only both ends are written.  The
    running sum of these changes gives the visitors of every window.
    """
    if size_s % slide_s:
        raise ValueError("size_s must be a multiple of slide_s")
    views = page_views(behavior).select("user_id", (F.col("ts") - F.pmod("ts", F.lit(slide_s))).alias("pane"))
    counts = views.groupBy("user_id", "pane").agg(F.count("*").alias("views"))
    before = F.lag("pane").over(Window.partitionBy("user_id").orderBy("pane"))
    first = F.greatest(F.col("pane") - (size_s - slide_s), before + slide_s)
    visits = counts.select("user_id", "pane", first.alias("first")).select(F.explode(F.array(
        F.struct(F.col("first").alias("start"), F.lit(1).alias("change")),
        F.struct((F.col("pane") + slide_s).alias("start"), F.lit(-1).alias("change")))).alias("e")).select("e.*", F.lit(0).alias("views"))
    panes = counts.groupBy("pane").agg(F.sum("views").alias("views"))
    starts = F.sequence(F.col("pane") - (size_s - slide_s), F.col("pane"), F.lit(slide_s))
    seen = panes.select(F.explode(starts).alias("start"), F.lit(0).alias("change"), "views")
    by_start = visits.unionByName(seen).groupBy("start").agg(F.sum("change").alias("change"), F.sum("views").alias("views"))
    # One row for each window start, however many visits there are.
    so_far = Window.orderBy("start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return by_start.withColumn("visitors", F.sum("change").over(so_far)).where("views > 0").select(
        F.timestamp_seconds("start").alias("window_start"), F.timestamp_seconds(F.col("start") + size_s).alias("window_end"), "visitors", "views")


# ---------------------------------------------------------------------------
# Reports over a folder of tables


def temperature_percentiles(spark: SparkSession, root: str, from_day: str | None = None, to_day: str | None = None) -> DataFrame:
    """Write the daily summaries and answer from them; by default over all days."""
    path = work_path(spark, "temperature_summaries")
    write_daily_summaries(read_table(spark, root, "sensor_readings"), path)
    stored = spark.read.schema("sensor_id string, readings bigint, summary binary, day date").parquet(path)
    return percentiles_of_days(stored, from_day, to_day)


def visitors_last_hour(spark: SparkSession, root: str) -> DataFrame:
    return visitors_in_windows(read_table(spark, root, "shop_behavior"))


VISITORS_LAST_HOUR_SQL = """
WITH w AS (
  SELECT user_id, unnest(generate_series(ts - ts % 300 - 3300, ts - ts % 300, 300)) AS s FROM shop_behavior WHERE behavior = 'pv')
SELECT make_timestamp(s * 1000000) AS window_start, make_timestamp((s + 3600) * 1000000) AS window_end,
       count(DISTINCT user_id) AS visitors, count(*) AS views FROM w GROUP BY s
"""

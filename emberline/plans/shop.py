"""Shop reports: shopper behaviour, ad clicks and sampling/layout jobs.

``shop_behavior`` holds one row per shopper action (pv, cart, fav, buy) with
epoch-second times; ``ad_click_log`` one row per ad click.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.functions.time import epoch_day
from emberline.streaming.event_time import with_event_time
from emberline.operators.relational import sample_rows
from emberline.operators.windows import top_n_per_group
from emberline.sinks.clustered import write_clustered
from emberline.sinks.files import write_json_lines
from emberline.session import work_path
from emberline.streaming.sinks import path_exists
from emberline.sources.tables import read_table

BEHAVIORS = [("pv", "page_views"), ("cart", "carts"), ("fav", "favs"), ("buy", "buys")]


def behavior_counts_by_category(behavior: DataFrame) -> DataFrame:
    counts = behavior.groupBy("category_id").agg(
        *[F.count_if(F.col("behavior") == b).alias(name) for b, name in BEHAVIORS])
    return counts.withColumn("buy_rate", F.try_divide(F.col("buys").cast("double"),
                                                      F.col("page_views")))


def daily_active_shoppers(behavior: DataFrame) -> DataFrame:
    return (behavior.groupBy(epoch_day("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("actions"),
                 F.count_distinct("user_id").alias("shoppers")))


def distinct_user_items(behavior: DataFrame) -> DataFrame:
    return behavior.select("user_id", "item_id").distinct()


def page_views(behavior: DataFrame) -> DataFrame:
    return behavior.where(F.col("behavior") == "pv")


def windowed_item_views(behavior: DataFrame, size_s: int = 3600, slide_s: int = 300) -> DataFrame:
    """Views per item and sliding window [start, end), starts at multiples of the slide.

    Views are first counted per (item, slide-long pane), then each pane's
    count is added to the size/slide windows that contain it, so the
    fan-out to overlapping windows happens on already-reduced rows.
    """
    if size_s % slide_s:
        w = F.window(F.timestamp_seconds("ts"), f"{size_s} seconds", f"{slide_s} seconds")
        counts = page_views(behavior).groupBy("item_id", w.alias("w")).agg(F.count(F.lit(1)).alias("views"))
        return counts.select("item_id", F.col("w.start").alias("window_start"),
                             F.col("w.end").alias("window_end"), "views")
    pane = F.col("ts") - F.pmod(F.col("ts"), F.lit(slide_s))
    per_pane = page_views(behavior).groupBy("item_id", pane.alias("pane")).agg(
        F.count(F.lit(1)).alias("n"))
    starts = F.sequence(F.col("pane") - F.lit(size_s - slide_s), F.col("pane"), F.lit(slide_s))
    per_window = (per_pane.select("item_id", F.explode(starts).alias("ws"), "n")
                  .groupBy("item_id", "ws").agg(F.sum("n").alias("views")))
    return per_window.select("item_id", F.timestamp_seconds("ws").alias("window_start"),
                             F.timestamp_seconds(F.col("ws") + size_s).alias("window_end"), "views")


def hot_items(behavior: DataFrame, n: int = 3, size_s: int = 3600, slide_s: int = 300) -> DataFrame:
    views = windowed_item_views(behavior, size_s, slide_s)
    ranked = top_n_per_group(views, ["window_end"],
                             [F.col("views").desc(), F.col("item_id").asc()], n)
    return ranked.select("window_end", "item_id", "views", F.col("rank").cast("int"))


def item_view_window_stream(behavior_stream: DataFrame, size_s: int = 3600, slide_s: int = 300,
                            delay_s: int = 3 * 3600) -> DataFrame:
    """Views per item and sliding window of a stream; with append output each
    window is emitted once, when the watermark (highest time seen minus
    ``delay_s``) has passed its end."""
    pv = with_event_time(page_views(behavior_stream), "ts", "s", f"{delay_s} seconds")
    w = F.window("event_time", f"{size_s} seconds", f"{slide_s} seconds")
    counts = pv.groupBy("item_id", w.alias("w")).agg(F.count(F.lit(1)).alias("views"))
    return counts.select("item_id", F.col("w.start").alias("window_start"),
                         F.col("w.end").alias("window_end"), "views")


class RankClosedWindows:
    """foreachBatch sink ranking the items of each closed window (top ``n``).

    A closed window arrives whole in one micro-batch, so ranking inside the
    batch is final; each batch writes ``<target>/batch_id=<id>`` (idempotent).
    """

    def __init__(self, target: str, n: int = 3):
        self.target, self.n = target, n

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        ranked = top_n_per_group(batch, ["window_end"], [F.col("views").desc(), F.col("item_id").asc()],
                                 self.n)
        (ranked.select("window_end", "item_id", "views", F.col("rank").cast("int"))
         .write.mode("overwrite").parquet(f"{self.target}/batch_id={batch_id}"))


def daily_page_views(behavior: DataFrame, start_day: str | None = None,
                     end_day: str | None = None) -> DataFrame:
    """page_views and distinct visitors per UTC day, optionally for [start_day, end_day]."""
    pv = page_views(behavior).withColumn("day", epoch_day("ts"))
    if start_day is not None:
        pv = pv.where(F.col("day") >= F.lit(start_day).cast("date"))
    if end_day is not None:
        pv = pv.where(F.col("day") <= F.lit(end_day).cast("date"))
    return pv.groupBy("day").agg(F.count(F.lit(1)).alias("page_views"),
                                 F.count_distinct("user_id").alias("visitors"))


def backfill_daily_page_views(behavior: DataFrame, target: str, start_day: str | None = None,
                              end_day: str | None = None) -> None:
    """Recompute the report for a day range and replace only those day partitions.

    Days of ``target`` outside the range keep their files.  A day in the range
    that no longer has page views loses its row.
    """
    report = daily_page_views(behavior, start_day, end_day)
    spark = behavior.sparkSession
    renewed = path_exists(spark, target)
    (report.repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(target))
    if not renewed:
        return
    in_range = spark.read.parquet(target).select("day").distinct().where(F.col("day").between(F.coalesce(F.lit(start_day).cast("date"), F.col("day")),
                                               F.coalesce(F.lit(end_day).cast("date"), F.col("day"))))
    for row in in_range.join(report, "day", "left_anti").collect():
        report.drop("day").limit(0).write.mode("overwrite").parquet(f"{target}/day={row.day}")


def unique_visitors_daily_approx(behavior: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct page-viewing users per day (bounded state)."""
    return (page_views(behavior).groupBy(epoch_day("ts").alias("day"))
            .agg(F.approx_count_distinct("user_id", rsd).alias("unique_visitors")))


def ad_clicks(clicks: DataFrame) -> DataFrame:
    """Clicks per (province, ad); province text is taken exactly as written."""
    return clicks.groupBy("province", "ad_id").agg(F.count(F.lit(1)).alias("clicks"))


def ad_top_per_province(clicks: DataFrame, n: int = 3) -> DataFrame:
    ranked = top_n_per_group(ad_clicks(clicks), ["province"],
                             [F.col("clicks").desc(), F.col("ad_id").asc()], n)
    return ranked.select("province", "ad_id", "clicks", F.col("rank").cast("int"))


def ad_click_documents(clicks: DataFrame) -> DataFrame:
    """One search document per click: JSON with every value as a string, no id."""
    fields = ["user_id", "ad_id", "province", "city", "ts"]
    doc = F.to_json(F.struct(*[F.col(c).cast("string").alias(c) for c in fields]))
    return clicks.select(doc.alias("doc"))


def rebalance(df: DataFrame, n: int, keys: list[str] | None = None) -> DataFrame:
    """Hash layout on ``keys`` (equal keys share a partition), else an even round-robin layout."""
    return df.repartition(n, *keys) if keys else df.repartition(n)


def partition_profile(df: DataFrame, mode: str = "summary", only: int | None = None) -> DataFrame:
    """Label rows with their partition, select one partition, or summarise each.

    ``label`` adds ``partition_id``; ``select`` keeps partition ``only``;
    ``summary`` gives rows and value ranges per partition.
    """
    labelled = df.withColumn("partition_id", F.spark_partition_id())
    if mode == "label":
        return labelled
    if mode == "select":
        return labelled.where(F.col("partition_id") == F.lit(only))
    return labelled.groupBy("partition_id").agg(
        F.count(F.lit(1)).alias("rows"), F.min("ts").alias("min_ts"), F.max("ts").alias("max_ts"),
        F.count_distinct("user_id").alias("users"))


# ---------------------------------------------------------------------------
# Reports over a folder of tables


def _behavior(spark, root):
    return read_table(spark, root, "shop_behavior")


def _clicks(spark, root):
    return read_table(spark, root, "ad_click_log")


def behavior_by_shopper_and_item(spark: SparkSession, root: str, rows_per_file: int = 250_000) -> DataFrame:
    """All actions, rewritten so that looking up a shopper or an item reads few files."""
    target, rows = work_path(spark, "behavior_by_shopper_and_item"), _behavior(spark, root)
    write_clustered(rows, ["user_id", "item_id"], target, rows.count() // rows_per_file + 1)
    return spark.read.parquet(target)


def behavior_counts_by_category_report(spark: SparkSession, root: str) -> DataFrame:
    return behavior_counts_by_category(_behavior(spark, root))


def daily_active_shoppers_report(spark: SparkSession, root: str) -> DataFrame:
    return daily_active_shoppers(_behavior(spark, root))


def distinct_user_items_report(spark: SparkSession, root: str) -> DataFrame:
    return distinct_user_items(_behavior(spark, root))


def windowed_item_views_report(spark: SparkSession, root: str) -> DataFrame:
    return windowed_item_views(_behavior(spark, root))


def hot_items_per_window(spark: SparkSession, root: str) -> DataFrame:
    return hot_items(_behavior(spark, root))


def daily_page_view_backfill(spark: SparkSession, root: str, start_day: str | None = None,
                             end_day: str | None = None) -> DataFrame:
    """Backfill the whole table (or a range) into a fresh target and read it back."""
    target = work_path(spark, "daily_page_views")
    backfill_daily_page_views(_behavior(spark, root), target, start_day, end_day)
    back = spark.read.parquet(target)
    return back.select(F.col("day").cast("date").alias("day"), "page_views", "visitors")


def unique_visitors_daily_approx_report(spark: SparkSession, root: str) -> DataFrame:
    return unique_visitors_daily_approx(_behavior(spark, root))


def ad_clicks_by_province(spark: SparkSession, root: str) -> DataFrame:
    return ad_clicks(_clicks(spark, root))


def ad_top3_per_province(spark: SparkSession, root: str) -> DataFrame:
    return ad_top_per_province(_clicks(spark, root), 3)


def ad_click_documents_report(spark: SparkSession, root: str) -> DataFrame:
    """Write the documents as bulk-load JSON-lines files and return them read back."""
    docs = ad_click_documents(_clicks(spark, root))
    target = work_path(spark, "ad_click_documents")
    write_json_lines(docs, "doc", target)
    return spark.read.text(target).select(F.col("value").alias("doc"))


def behavior_sample(spark: SparkSession, root: str, fraction: float = 0.01,
                    with_replacement: bool = False, seed: int = 42) -> DataFrame:
    return sample_rows(_behavior(spark, root), fraction, with_replacement, seed)


def behavior_rebalance(spark: SparkSession, root: str, n: int = 16,
                       keys: list[str] | None = None) -> DataFrame:
    return rebalance(_behavior(spark, root), n, keys if keys is not None else ["user_id"])


def partition_profile_report(spark: SparkSession, root: str) -> DataFrame:
    return partition_profile(_behavior(spark, root), "summary")


# ---------------------------------------------------------------------------
# Independent SQL (DuckDB) used as test oracles

BEHAVIOR_COUNTS_BY_CATEGORY_SQL = """
SELECT category_id,
       count(*) FILTER (WHERE behavior = 'pv')::BIGINT AS page_views,
       count(*) FILTER (WHERE behavior = 'cart')::BIGINT AS carts,
       count(*) FILTER (WHERE behavior = 'fav')::BIGINT AS favs,
       count(*) FILTER (WHERE behavior = 'buy')::BIGINT AS buys,
       CASE WHEN count(*) FILTER (WHERE behavior = 'pv') = 0 THEN NULL
            ELSE count(*) FILTER (WHERE behavior = 'buy') / count(*) FILTER (WHERE behavior = 'pv') END AS buy_rate
FROM shop_behavior GROUP BY category_id
"""

DAILY_ACTIVE_SHOPPERS_SQL = """
SELECT CAST(to_timestamp(ts) AS DATE) AS day, count(*)::BIGINT AS actions,
       count(DISTINCT user_id)::BIGINT AS shoppers
FROM shop_behavior GROUP BY ALL
"""

DISTINCT_USER_ITEMS_SQL = "SELECT DISTINCT user_id, item_id FROM shop_behavior"

WINDOWED_ITEM_VIEWS_SQL = """
WITH pv AS (SELECT item_id, ts FROM shop_behavior WHERE behavior = 'pv'),
w AS (
  SELECT item_id, s AS ws FROM pv,
    generate_series(ts - (ts % 300) - 3300, ts - (ts % 300), 300) AS g(s))
SELECT item_id, CAST(to_timestamp(ws) AS TIMESTAMP) AS window_start,
       CAST(to_timestamp(ws + 3600) AS TIMESTAMP) AS window_end, count(*)::BIGINT AS views
FROM w GROUP BY ALL
"""

HOT_ITEMS_PER_WINDOW_SQL = """
WITH pv AS (SELECT item_id, ts FROM shop_behavior WHERE behavior = 'pv'),
w AS (
  SELECT item_id, s + 3600 AS we FROM pv,
    generate_series(ts - (ts % 300) - 3300, ts - (ts % 300), 300) AS g(s)),
c AS (SELECT we, item_id, count(*)::BIGINT AS views FROM w GROUP BY ALL)
SELECT CAST(to_timestamp(we) AS TIMESTAMP) AS window_end, item_id, views,
       CAST(row_number() OVER (PARTITION BY we ORDER BY views DESC, item_id) AS INTEGER) AS rank
FROM c QUALIFY rank <= 3
"""

DAILY_PAGE_VIEW_BACKFILL_SQL = """
SELECT CAST(to_timestamp(ts) AS DATE) AS day, count(*)::BIGINT AS page_views,
       count(DISTINCT user_id)::BIGINT AS visitors
FROM shop_behavior WHERE behavior = 'pv' GROUP BY ALL
"""

AD_CLICKS_BY_PROVINCE_SQL = """
SELECT province, ad_id, count(*)::BIGINT AS clicks FROM ad_click_log GROUP BY ALL
"""

AD_TOP3_PER_PROVINCE_SQL = """
WITH c AS (SELECT province, ad_id, count(*)::BIGINT AS clicks FROM ad_click_log GROUP BY ALL)
SELECT province, ad_id, clicks,
       CAST(row_number() OVER (PARTITION BY province ORDER BY clicks DESC, ad_id) AS INTEGER) AS rank
FROM c QUALIFY rank <= 3
"""

BEHAVIOR_BY_SHOPPER_AND_ITEM_SQL = "SELECT * FROM shop_behavior"

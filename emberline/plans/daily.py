"""Daily reports that bring several sources together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.functions.time import ACCESS_LOG_TIME_FORMAT, epoch_day, parse_utc, utc_date
from emberline.plans.payments import reconcile_payments
from emberline.plans.weblogs import parse_access_lines
from emberline.sources.tables import read_table

SHOP_FIGURES = ["page_views", "visitors", "buyers", "ad_clicks", "orders_created", "orders_paid", "payments_settled"]


def shop_report(behavior: DataFrame, ad_clicks: DataFrame, orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """Traffic, buyers, ad clicks, orders and payments of each day with any of them."""
    day = epoch_day("ts").alias("day")

    def users(kind: str):
        return F.count_distinct(F.when(F.col("behavior") == kind, F.col("user_id")))

    def order_ids(kind: str):
        return F.count_distinct(F.when(F.col("event_type") == kind, F.col("order_id")))

    parts = [
        behavior.where(F.col("behavior").isin("pv", "buy")).groupBy(day).agg(
            F.count_if(F.col("behavior") == "pv").alias("page_views"), users("pv").alias("visitors"), users("buy").alias("buyers")),
        ad_clicks.groupBy(day).agg(F.count("*").alias("ad_clicks")),
        orders.groupBy(day).agg(order_ids("create").alias("orders_created"), order_ids("pay").alias("orders_paid")),
        reconcile_payments(orders, receipts).matched.groupBy(epoch_day("receipt_ts").alias("day")).agg(F.count("*").alias("payments_settled")),
    ]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    days = rows.where("day is not null").groupBy("day").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in SHOP_FIGURES])
    return days.where(F.greatest(*SHOP_FIGURES) > 0)


def site_traffic(lines: DataFrame) -> DataFrame:
    """Requests, failures, bytes and visitors per day and page; a line landed twice counts once."""
    once = lines.groupBy("path", "byte_offset").agg(F.min("line").alias("line"))
    size = F.when(F.col("body_bytes").rlike("^[0-9]+$"), F.col("body_bytes").try_cast("bigint"))
    hits = parse_access_lines(once).select(
        utc_date(parse_utc("time_local", ACCESS_LOG_TIME_FORMAT)).alias("day"), F.substring_index("request", "?", 1).alias("page"),
        "valid", size.alias("size"), "remote_addr")
    return hits.where("day is not null").groupBy("day", "page").agg(
        F.count("*").alias("requests"), F.count_if(~F.col("valid")).alias("failures"),
        F.coalesce(F.sum("size"), F.lit(0)).alias("bytes"), F.count_distinct("remote_addr").alias("visitors"))


def shop_daily_report(spark: SparkSession, root: str) -> DataFrame:
    return shop_report(*[read_table(spark, root, t) for t in ("shop_behavior", "ad_click_log", "order_log", "receipt_log")])


def site_traffic_daily(spark: SparkSession, root: str) -> DataFrame:
    return site_traffic(read_table(spark, root, "landed_lines"))


# ---------------------------------------------------------------------------
# Independent SQL (DuckDB) used as test oracles

SHOP_DAILY_REPORT_SQL = """
WITH b AS (SELECT CAST(to_timestamp(ts) AS DATE) AS day, * FROM shop_behavior),
o AS (SELECT CAST(to_timestamp(ts) AS DATE) AS day, * FROM order_log),
s AS (
  SELECT CAST(to_timestamp(min(ts)) AS DATE) AS day FROM receipt_log
  WHERE tx_id IN (SELECT tx_id FROM order_log WHERE event_type = 'pay' AND tx_id <> '') GROUP BY tx_id),
f AS (
  SELECT day, 'page_views' AS figure, count(*) AS n FROM b WHERE behavior = 'pv' GROUP BY day
  UNION ALL SELECT day, 'visitors', count(DISTINCT user_id) FROM b WHERE behavior = 'pv' GROUP BY day
  UNION ALL SELECT day, 'buyers', count(DISTINCT user_id) FROM b WHERE behavior = 'buy' GROUP BY day
  UNION ALL SELECT CAST(to_timestamp(ts) AS DATE), 'ad_clicks', count(*) FROM ad_click_log GROUP BY ALL
  UNION ALL SELECT day, 'orders_created', count(DISTINCT order_id) FROM o WHERE event_type = 'create' GROUP BY day
  UNION ALL SELECT day, 'orders_paid', count(DISTINCT order_id) FROM o WHERE event_type = 'pay' GROUP BY day
  UNION ALL SELECT day, 'payments_settled', count(*) FROM s GROUP BY day)
SELECT day, coalesce(sum(n) FILTER (figure = 'page_views'), 0)::BIGINT AS page_views,
       coalesce(sum(n) FILTER (figure = 'visitors'), 0)::BIGINT AS visitors,
       coalesce(sum(n) FILTER (figure = 'buyers'), 0)::BIGINT AS buyers,
       coalesce(sum(n) FILTER (figure = 'ad_clicks'), 0)::BIGINT AS ad_clicks,
       coalesce(sum(n) FILTER (figure = 'orders_created'), 0)::BIGINT AS orders_created,
       coalesce(sum(n) FILTER (figure = 'orders_paid'), 0)::BIGINT AS orders_paid,
       coalesce(sum(n) FILTER (figure = 'payments_settled'), 0)::BIGINT AS payments_settled
FROM f WHERE day IS NOT NULL GROUP BY day HAVING sum(n) > 0
"""

SITE_TRAFFIC_DAILY_SQL = r"""
WITH a AS (
  SELECT string_split(regexp_replace(min(line), ' +$', ''), ' ') AS f
  FROM landed_lines WHERE starts_with(path, '/landing/access/') GROUP BY path, byte_offset),
h AS (
  SELECT CAST(try_strptime(substr(f[4], 2), '%d/%m/%Y:%H:%M:%S') AS DATE) AS day, string_split(f[7], '?')[1] AS page, f
  FROM a WHERE len(f) > 11 AND regexp_full_match(substr(f[4], 2), '\d\d/\d\d/\d{4}:\d\d:\d\d:\d\d'))
SELECT day, page, count(*)::BIGINT AS requests,
       count(*) FILTER (NOT coalesce(TRY_CAST(f[9] AS INTEGER) < 400, false))::BIGINT AS failures,
       coalesce(sum(TRY_CAST(f[10] AS BIGINT)) FILTER (regexp_full_match(f[10], '[0-9]+')), 0)::BIGINT AS bytes,
       count(DISTINCT f[1])::BIGINT AS visitors
FROM h WHERE day IS NOT NULL GROUP BY ALL
"""

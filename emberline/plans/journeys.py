"""What people do over time: the way from search to payment, and who comes back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberline.functions.ids import MISSING_TEXT
from emberline.functions.time import epoch_day
from emberline.operators.sequences import Step, match_sequence
from emberline.plans.clickstream import action_kind
from emberline.sources.tables import read_table

# Steps of the funnel, and the names of their counts.
FUNNEL = {"search": "searched", "click": "clicked", "order": "ordered", "pay": "paid"}


def session_funnel(actions: DataFrame) -> DataFrame:
    """Per day, the sessions that reached each step after the one before it.

    A session's earliest action of a step opens the next step.  Actions are first
    reduced to one for each session, kind and second, so that a session never
    holds more rows than its seconds, however often it acts.
    """
    kind = F.coalesce(action_kind(), F.when(F.col("search_keyword") != MISSING_TEXT, F.lit("search")))
    events = actions.groupBy("session_id", kind.alias("kind"), "action_time").agg(F.min("date").alias("day"))
    session = Window.partitionBy("session_id")
    before = None
    for step, name in FUNNEL.items():
        counts = F.col("kind") == step
        if before is not None:
            counts &= F.col("action_time") > F.min(before).over(session)
        events = events.withColumn(name, F.when(counts, F.col("action_time")))
        before = name
    sessions = events.groupBy("session_id").agg(F.min("day").alias("day"), *[F.min(n).alias(n) for n in FUNNEL.values()])
    days = sessions.groupBy("day").agg(*[F.count(n).alias(n) for n in FUNNEL.values()])
    share = lambda part, whole: F.try_divide(F.col(part).cast("double"), F.col(whole))
    return days.select("day", *FUNNEL.values(), share("clicked", "searched").alias("search_to_click"),
                       share("ordered", "clicked").alias("click_to_order"), share("paid", "ordered").alias("order_to_pay"))


def retention_cohorts(behavior: DataFrame) -> DataFrame:
    """Of the shoppers first seen on a day, how many are active each number of days later."""
    active = behavior.select("user_id", epoch_day("ts").alias("day")).dropna().distinct()
    first = F.min("day").over(Window.partitionBy("user_id"))
    counts = (active.withColumn("cohort_day", first)
              .groupBy("cohort_day", F.date_diff("day", "cohort_day").alias("day_number"))
              .agg(F.count("*").alias("active_users")))
    # All shoppers of a cohort are active on its first day.
    everyone = F.max("active_users").over(Window.partitionBy("cohort_day"))
    return counts.withColumn("cohort_users", everyone).withColumn(
        "retention", F.col("active_users") / F.col("cohort_users"))


def purchases_after_views(behavior: DataFrame, within_s: int = 3_600) -> DataFrame:
    """Per day and category, the item views after which the shopper filled the cart and then bought.

    All three must happen within ``within_s`` seconds, in this order, whatever else
    the shopper does in between.  Repeated rows count once; rows without a shopper don't count.
    """
    actions = behavior.where("user_id is not null").select("user_id", "item_id", "category_id", "behavior", "ts").distinct()
    steps = [Step(name, F.col("behavior") == kind) for name, kind in (("view", "pv"), ("cart", "cart"), ("buy", "buy"))]
    # Within one second, actions follow each other as they would on the site.
    usual = F.array_position(F.array(*map(F.lit, ("pv", "fav", "cart", "buy"))), F.col("behavior"))
    views = match_sequence(actions, ["user_id"], "ts", steps, within_s, ["category_id", "ts"], [usual])
    return views.groupBy(epoch_day("view.ts").alias("day"), F.col("view.category_id").alias("category_id")).agg(
        F.count("*").alias("views"), F.count("ended").alias("led_to_purchase"),
        F.avg(F.col("ended") - F.col("view.ts")).alias("mean_seconds_to_purchase"))


def purchases_after_views_report(spark: SparkSession, root: str) -> DataFrame:
    return purchases_after_views(read_table(spark, root, "shop_behavior"))


def session_funnel_report(spark: SparkSession, root: str) -> DataFrame:
    return session_funnel(read_table(spark, root, "user_actions"))


def user_retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return retention_cohorts(read_table(spark, root, "shop_behavior"))


# ---------------------------------------------------------------------------
# Independent SQL (DuckDB) used as test oracles

SESSION_FUNNEL_SQL = """
WITH e AS (
  SELECT session_id, date, action_time AS t,
         CASE WHEN click_category_id <> -1 THEN 'click' WHEN order_category_ids <> 'null' THEN 'order'
              WHEN pay_category_ids <> 'null' THEN 'pay' WHEN search_keyword <> 'null' THEN 'search' END AS kind
  FROM user_actions),
s AS (SELECT session_id, min(date) AS day, min(t) FILTER (kind = 'search') AS s FROM e GROUP BY ALL),
c AS (SELECT session_id, min(t) AS c FROM e JOIN s USING (session_id) WHERE kind = 'click' AND t > s GROUP BY ALL),
o AS (SELECT session_id, min(t) AS o FROM e JOIN c USING (session_id) WHERE kind = 'order' AND t > c GROUP BY ALL),
p AS (SELECT session_id, min(t) AS p FROM e JOIN o USING (session_id) WHERE kind = 'pay' AND t > o GROUP BY ALL),
d AS (
  SELECT day, count(s)::BIGINT AS searched, count(c)::BIGINT AS clicked, count(o)::BIGINT AS ordered, count(p)::BIGINT AS paid
  FROM s LEFT JOIN c USING (session_id) LEFT JOIN o USING (session_id) LEFT JOIN p USING (session_id) GROUP BY day)
SELECT *, clicked / nullif(searched, 0) AS search_to_click, ordered / nullif(clicked, 0) AS click_to_order,
       paid / nullif(ordered, 0) AS order_to_pay FROM d
"""

USER_RETENTION_COHORTS_SQL = """
WITH a AS (SELECT DISTINCT user_id, CAST(to_timestamp(ts) AS DATE) AS day FROM shop_behavior WHERE user_id IS NOT NULL AND ts IS NOT NULL),
f AS (SELECT user_id, min(day) AS cohort_day FROM a GROUP BY ALL),
n AS (SELECT cohort_day, count(*)::BIGINT AS cohort_users FROM f GROUP BY ALL)
SELECT cohort_day, CAST(day - cohort_day AS INTEGER) AS day_number, count(*)::BIGINT AS active_users, cohort_users,
       count(*) / cohort_users AS retention
FROM a JOIN f USING (user_id) JOIN n USING (cohort_day) GROUP BY cohort_day, day, cohort_users
"""

PURCHASES_AFTER_VIEWS_SQL = """
WITH a AS (SELECT DISTINCT user_id, item_id, category_id, behavior, ts FROM shop_behavior WHERE user_id IS NOT NULL AND ts IS NOT NULL),
n AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts, list_position(['pv', 'fav', 'cart', 'buy'], behavior)) AS n FROM a),
c AS (SELECT *, min(CASE WHEN behavior = 'buy' THEN ts END) OVER (
        PARTITION BY user_id ORDER BY n ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS bought FROM n),
v AS (SELECT *, min(CASE WHEN behavior = 'cart' THEN bought END) OVER (
        PARTITION BY user_id ORDER BY n ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS ended FROM c)
SELECT CAST(make_timestamp(ts * 1000000) AS DATE) AS day, category_id, count(*) AS views,
       count(*) FILTER (ended <= ts + 3600) AS led_to_purchase,
       avg(ended - ts) FILTER (ended <= ts + 3600) AS mean_seconds_to_purchase
FROM v WHERE behavior = 'pv' GROUP BY ALL
"""

"""Clickstream reports over ``user_actions``.

Each action row is a search, a click, an order or a payment.  Precedence
decides what a row counts as: a click when it names a clicked category, else
an order when it has an order list, else a payment when it has a payment list.
Order and payment lists are comma-joined ids, and every element counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberline.functions.ids import MISSING_ID, MISSING_TEXT
from emberline.functions.text import normalize_keyword, tokens
from emberline.functions.time import ACTION_TIME_FORMAT, parse_utc
from emberline.operators.windows import (drop_context, neighbor_blocks, neighbor_window,
                                         sequence_positions, top_n_per_group)
from emberline.sources.tables import read_table

ACTION_COLUMNS = [
    "date", "user_id", "session_id", "page_id", "action_time", "search_keyword",
    "click_category_id", "click_product_id", "order_category_ids", "order_product_ids",
    "pay_category_ids", "pay_product_ids", "city_id",
]

# Order of actions inside a session: time, then the remaining columns in table order.
SESSION_ORDER = ["action_time"] + [c for c in ACTION_COLUMNS if c != "action_time"]

# The page path whose single hops are measured by page_flow_conversion.
PAGE_PATH = [1, 2, 3, 4, 5, 6, 7]


def action_kind() -> Column:
    """'click', 'order', 'pay' or NULL by precedence."""
    return (F.when(F.col("click_category_id") != F.lit(MISSING_ID), F.lit("click"))
             .when(F.col("order_category_ids") != F.lit(MISSING_TEXT), F.lit("order"))
             .when(F.col("pay_category_ids") != F.lit(MISSING_TEXT), F.lit("pay")))


def categorized_actions(actions: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per counted (action, category): columns ``keep`` + kind, category_id.

    The clicked id or the chosen list is exploded as text and each trimmed
    integer piece kept; plain expressions (no lambda functions) keep the whole
    projection in generated code.
    """
    kind = action_kind()
    text = (F.when(kind == "click", F.col("click_category_id").cast("string"))
             .when(kind == "order", F.col("order_category_ids"))
             .when(kind == "pay", F.col("pay_category_ids")))
    pieces = actions.select(*(keep or []), kind.alias("kind"), F.explode(F.split(text, ",")).alias("p"))
    piece = F.trim(F.col("p"))
    return (pieces.where(piece.rlike("^[+-]?[0-9]+$"))
            .select(*(keep or []), "kind", piece.try_cast("bigint").alias("category_id"))
            .where(F.col("category_id").isNotNull()))


def _kind_counts() -> list[Column]:
    return [F.count_if(F.col("kind") == k).alias(name)
            for k, name in (("click", "clicks"), ("order", "orders"), ("pay", "pays"))]


def category_counts(actions: DataFrame) -> DataFrame:
    """clicks, orders, pays per category (one partial-aggregated shuffle)."""
    return categorized_actions(actions).groupBy("category_id").agg(*_kind_counts())


def hot_order() -> list[Column]:
    return [F.col("clicks").desc(), F.col("orders").desc(), F.col("pays").desc(),
            F.col("category_id").asc()]


def hot_categories(actions: DataFrame, k: int = 10) -> DataFrame:
    """The k hottest categories by (clicks, orders, pays) descending, id ascending."""
    top = category_counts(actions).orderBy(*hot_order()).limit(k)
    rank = F.row_number().over(Window.orderBy(*hot_order())).cast("int")
    return top.select("category_id", "clicks", "orders", "pays", rank.alias("rank"))


def top_sessions(actions: DataFrame, k: int = 10, n: int = 10) -> DataFrame:
    """For each of the k hottest categories, the n sessions that clicked it most."""
    hot = hot_categories(actions, k).select("category_id")
    clicks = actions.where(F.col("click_category_id") != F.lit(MISSING_ID)).select(
        F.col("click_category_id").alias("category_id"), "session_id")
    # The hot set holds at most k rows, so broadcasting it is bounded by k.
    hot_clicks = clicks.join(F.broadcast(hot), "category_id", "left_semi")
    counts = hot_clicks.groupBy("category_id", "session_id").agg(F.count(F.lit(1)).alias("clicks"))
    ranked = top_n_per_group(counts, ["category_id"],
                             [F.col("clicks").desc(), F.col("session_id").asc()], n,
                             rank_col="session_rank")
    return ranked.select("category_id", "session_id", "clicks",
                         F.col("session_rank").cast("int").alias("session_rank"))


def session_hops(actions: DataFrame) -> DataFrame:
    """(session_id, from_page, to_page) for every action and its successor.

    Positions inside a session are computed in blocks of action minutes and
    the successor is read through a one-row neighbour frame, so even a session
    holding a large share of all actions is spread over many tasks.
    """
    order = [F.col(c).asc() for c in SESSION_ORDER]
    minute = F.substring("action_time", 1, 16)
    pos = sequence_positions(actions.select(*ACTION_COLUMNS), keys=["session_id"], order=order,
                             bucket=minute, out="__n")
    framed = neighbor_blocks(pos, pos="__n", after=1)
    nxt = F.lead("page_id").over(neighbor_window(["session_id"], "__n"))
    hops = drop_context(framed.withColumn("to_page", nxt))
    return hops.select("session_id", F.col("page_id").alias("from_page"), "to_page")


def page_transitions(actions: DataFrame) -> DataFrame:
    hops = session_hops(actions).where(F.col("to_page").isNotNull())
    return hops.groupBy("from_page", "to_page").agg(F.count(F.lit(1)).alias("hops"))


def page_conversion(actions: DataFrame, path: list[int] | None = None) -> DataFrame:
    """transitions / visits for each single hop along ``path``."""
    path = path or PAGE_PATH
    pairs = list(zip(path[:-1], path[1:]))
    wanted = F.lit(False)
    for a, b in pairs:
        wanted = wanted | ((F.col("from_page") == a) & (F.col("to_page") == b))
    transitions = (session_hops(actions).where(wanted)
                   .groupBy("from_page", "to_page").agg(F.count(F.lit(1)).alias("transitions")))
    visits = (actions.where(F.col("page_id").isin(path[:-1]))
              .groupBy(F.col("page_id").alias("from_page")).agg(F.count(F.lit(1)).alias("visits")))
    return (transitions.join(visits, "from_page")
            .select("from_page", "to_page", "transitions", "visits",
                    (F.col("transitions") / F.col("visits")).alias("rate")))


def city_top_categories(actions: DataFrame, n: int = 3) -> DataFrame:
    clicks = (actions.where(F.col("click_category_id") != F.lit(MISSING_ID))
              .groupBy("city_id", F.col("click_category_id").alias("category_id"))
              .agg(F.count(F.lit(1)).alias("clicks")))
    ranked = top_n_per_group(clicks, ["city_id"],
                             [F.col("clicks").desc(), F.col("category_id").asc()], n)
    return ranked.select("city_id", "category_id", "clicks", F.col("rank").cast("int"))


def session_summary(actions: DataFrame) -> DataFrame:
    t = parse_utc("action_time", ACTION_TIME_FORMAT)
    agg = actions.groupBy("session_id").agg(
        F.min("user_id").alias("user_id"), F.min(t).alias("start_time"),
        F.max(t).alias("end_time"), F.count(F.lit(1)).alias("actions"),
        F.count_distinct("page_id").alias("pages"))
    return agg.withColumn("duration_s", F.unix_seconds("end_time") - F.unix_seconds("start_time"))


def daily_category_funnel(actions: DataFrame) -> DataFrame:
    return categorized_actions(actions, ["date"]).groupBy("date", "category_id").agg(*_kind_counts())


def search_keyword_counts(actions: DataFrame) -> DataFrame:
    """Searches per normalised keyword.

    Raw keywords are counted first (map-side combine on the JVM), so the
    Unicode normalisation runs once per distinct raw keyword, not per row.
    """
    raw = (actions.where(F.col("search_keyword") != F.lit(MISSING_TEXT))
           .groupBy("search_keyword").agg(F.count(F.lit(1)).alias("n")))
    norm = raw.select(normalize_keyword(F.col("search_keyword")).alias("keyword"), "n")
    return (norm.where(F.length("keyword") > 0)
            .groupBy("keyword").agg(F.sum("n").alias("searches")))


def session_page_sequences(actions: DataFrame) -> DataFrame:
    entries = F.struct(*[F.col(c) for c in SESSION_ORDER])
    agg = actions.groupBy("session_id").agg(F.sort_array(F.collect_list(entries)).alias("s"))
    pages = F.transform("s", lambda e: e["page_id"])
    return agg.select("session_id", pages.alias("pages"), F.size(pages).alias("length"))


def category_action_cogroup(actions: DataFrame) -> DataFrame:
    cats = categorized_actions(actions, ["session_id"])

    def sessions(kind: str) -> Column:
        return F.sort_array(F.collect_list(F.when(F.col("kind") == kind, F.col("session_id"))))

    return cats.groupBy("category_id").agg(
        sessions("click").alias("click_sessions"), sessions("order").alias("order_sessions"),
        sessions("pay").alias("pay_sessions"))


def keyword_tokens(actions: DataFrame) -> DataFrame:
    """One row per whitespace token of each search keyword, with its position."""
    searches = actions.where(F.col("search_keyword") != F.lit(MISSING_TEXT))
    return searches.select("session_id", "action_time",
                           F.posexplode(tokens("search_keyword")).alias("pos", "token"))


# ---------------------------------------------------------------------------
# Reports over a folder of tables


def _actions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "user_actions")


def hot_categories_top10(spark: SparkSession, root: str) -> DataFrame:
    return hot_categories(_actions(spark, root), 10)


def hot_category_top_sessions(spark: SparkSession, root: str) -> DataFrame:
    return top_sessions(_actions(spark, root), 10, 10)


def page_flow_conversion(spark: SparkSession, root: str) -> DataFrame:
    return page_conversion(_actions(spark, root))


def page_transition_counts(spark: SparkSession, root: str) -> DataFrame:
    return page_transitions(_actions(spark, root))


def city_top_categories_report(spark: SparkSession, root: str) -> DataFrame:
    return city_top_categories(_actions(spark, root))


def session_summary_report(spark: SparkSession, root: str) -> DataFrame:
    return session_summary(_actions(spark, root))


def daily_category_funnel_report(spark: SparkSession, root: str) -> DataFrame:
    return daily_category_funnel(_actions(spark, root))


def search_keyword_counts_report(spark: SparkSession, root: str) -> DataFrame:
    return search_keyword_counts(_actions(spark, root))


def session_page_sequences_report(spark: SparkSession, root: str) -> DataFrame:
    return session_page_sequences(_actions(spark, root))


def category_action_cogroup_report(spark: SparkSession, root: str) -> DataFrame:
    return category_action_cogroup(_actions(spark, root))


def keyword_tokens_report(spark: SparkSession, root: str) -> DataFrame:
    return keyword_tokens(_actions(spark, root))


# ---------------------------------------------------------------------------
# Independent SQL statements of the same reports (DuckDB dialect), used as
# test oracles over the same tables.

_CATEGORIZED_SQL = """
WITH typed AS (
  SELECT *, CASE WHEN click_category_id <> -1 THEN 'click'
                 WHEN order_category_ids <> 'null' THEN 'order'
                 WHEN pay_category_ids <> 'null' THEN 'pay' END AS kind
  FROM user_actions),
pieces AS (
  SELECT date, session_id, kind, trim(unnest(string_split(order_category_ids, ','))) AS p
  FROM typed WHERE kind = 'order'
  UNION ALL
  SELECT date, session_id, kind, trim(unnest(string_split(pay_category_ids, ','))) AS p
  FROM typed WHERE kind = 'pay'),
cats AS (
  SELECT date, session_id, kind, click_category_id AS category_id FROM typed WHERE kind = 'click'
  UNION ALL
  SELECT date, session_id, kind, TRY_CAST(p AS BIGINT) FROM pieces
  WHERE regexp_full_match(p, '[+-]?[0-9]+') AND TRY_CAST(p AS BIGINT) IS NOT NULL)
"""

HOT_CATEGORIES_TOP10_SQL = _CATEGORIZED_SQL + """,
counts AS (
  SELECT category_id,
         count(*) FILTER (WHERE kind = 'click')::BIGINT AS clicks,
         count(*) FILTER (WHERE kind = 'order')::BIGINT AS orders,
         count(*) FILTER (WHERE kind = 'pay')::BIGINT AS pays
  FROM cats GROUP BY category_id)
SELECT category_id, clicks, orders, pays,
       CAST(row_number() OVER (ORDER BY clicks DESC, orders DESC, pays DESC, category_id) AS INTEGER) AS rank
FROM counts QUALIFY rank <= 10
"""

HOT_CATEGORY_TOP_SESSIONS_SQL = _CATEGORIZED_SQL + """,
counts AS (
  SELECT category_id,
         count(*) FILTER (WHERE kind = 'click') AS clicks,
         count(*) FILTER (WHERE kind = 'order') AS orders,
         count(*) FILTER (WHERE kind = 'pay') AS pays
  FROM cats GROUP BY category_id),
hot AS (
  SELECT category_id FROM counts
  ORDER BY clicks DESC, orders DESC, pays DESC, category_id LIMIT 10),
sess AS (
  SELECT click_category_id AS category_id, session_id, count(*)::BIGINT AS clicks
  FROM user_actions WHERE click_category_id <> -1
    AND click_category_id IN (SELECT category_id FROM hot)
  GROUP BY ALL)
SELECT category_id, session_id, clicks,
       CAST(row_number() OVER (PARTITION BY category_id ORDER BY clicks DESC, session_id) AS INTEGER) AS session_rank
FROM sess QUALIFY session_rank <= 10
"""

_HOPS_SQL = """
WITH hops AS (
  SELECT page_id AS from_page,
         lead(page_id) OVER (PARTITION BY session_id ORDER BY action_time, date, user_id, session_id,
           page_id, search_keyword, click_category_id, click_product_id, order_category_ids,
           order_product_ids, pay_category_ids, pay_product_ids, city_id) AS to_page
  FROM user_actions)
"""

PAGE_TRANSITION_COUNTS_SQL = _HOPS_SQL + """
SELECT from_page, to_page, count(*)::BIGINT AS hops FROM hops WHERE to_page IS NOT NULL GROUP BY ALL
"""

PAGE_FLOW_CONVERSION_SQL = _HOPS_SQL + """,
t AS (
  SELECT from_page, to_page, count(*)::BIGINT AS transitions FROM hops
  WHERE (from_page, to_page) IN ((1,2),(2,3),(3,4),(4,5),(5,6),(6,7)) GROUP BY ALL),
v AS (SELECT page_id AS from_page, count(*)::BIGINT AS visits FROM user_actions GROUP BY ALL)
SELECT from_page, to_page, transitions, visits, transitions / visits AS rate
FROM t JOIN v USING (from_page)
"""

CITY_TOP_CATEGORIES_SQL = """
WITH c AS (
  SELECT city_id, click_category_id AS category_id, count(*)::BIGINT AS clicks
  FROM user_actions WHERE click_category_id <> -1 GROUP BY ALL)
SELECT city_id, category_id, clicks,
       CAST(row_number() OVER (PARTITION BY city_id ORDER BY clicks DESC, category_id) AS INTEGER) AS rank
FROM c QUALIFY rank <= 3
"""

SESSION_SUMMARY_SQL = """
SELECT session_id, min(user_id) AS user_id,
       min(strptime(action_time, '%Y-%m-%d %H:%M:%S')) AS start_time,
       max(strptime(action_time, '%Y-%m-%d %H:%M:%S')) AS end_time,
       count(*)::BIGINT AS actions, count(DISTINCT page_id)::BIGINT AS pages,
       (epoch(max(strptime(action_time, '%Y-%m-%d %H:%M:%S')))
        - epoch(min(strptime(action_time, '%Y-%m-%d %H:%M:%S'))))::BIGINT AS duration_s
FROM user_actions GROUP BY session_id
"""

DAILY_CATEGORY_FUNNEL_SQL = _CATEGORIZED_SQL + """
SELECT date, category_id,
       count(*) FILTER (WHERE kind = 'click')::BIGINT AS clicks,
       count(*) FILTER (WHERE kind = 'order')::BIGINT AS orders,
       count(*) FILTER (WHERE kind = 'pay')::BIGINT AS pays
FROM cats GROUP BY date, category_id
"""

CATEGORY_ACTION_COGROUP_SQL = _CATEGORIZED_SQL + """
SELECT category_id,
       coalesce(list_sort(list(session_id) FILTER (WHERE kind = 'click')), []) AS click_sessions,
       coalesce(list_sort(list(session_id) FILTER (WHERE kind = 'order')), []) AS order_sessions,
       coalesce(list_sort(list(session_id) FILTER (WHERE kind = 'pay')), []) AS pay_sessions
FROM cats GROUP BY category_id
"""

SESSION_PAGE_SEQUENCES_SQL = """
SELECT session_id,
       list(page_id ORDER BY action_time, date, user_id, session_id, page_id, search_keyword,
            click_category_id, click_product_id, order_category_ids, order_product_ids,
            pay_category_ids, pay_product_ids, city_id) AS pages,
       CAST(count(*) AS INTEGER) AS length
FROM user_actions GROUP BY session_id
"""

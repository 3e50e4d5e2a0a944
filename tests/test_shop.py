import pytest
from pyspark.sql import functions as F

from emberline.plans import shop
from emberline.sources.tables import read_table
from tests.oracle import assert_matches_sql

ORACLES = {
    "behavior_counts_by_category": (shop.behavior_counts_by_category_report, shop.BEHAVIOR_COUNTS_BY_CATEGORY_SQL),
    "daily_active_shoppers": (shop.daily_active_shoppers_report, shop.DAILY_ACTIVE_SHOPPERS_SQL),
    "distinct_user_items": (shop.distinct_user_items_report, shop.DISTINCT_USER_ITEMS_SQL),
    "windowed_item_views": (shop.windowed_item_views_report, shop.WINDOWED_ITEM_VIEWS_SQL),
    "hot_items_per_window": (shop.hot_items_per_window, shop.HOT_ITEMS_PER_WINDOW_SQL),
    "daily_page_view_backfill": (shop.daily_page_view_backfill, shop.DAILY_PAGE_VIEW_BACKFILL_SQL),
    "ad_clicks_by_province": (shop.ad_clicks_by_province, shop.AD_CLICKS_BY_PROVINCE_SQL),
    "ad_top3_per_province": (shop.ad_top3_per_province, shop.AD_TOP3_PER_PROVINCE_SQL),
}


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_sql(spark, sf001, name):
    job, sql = ORACLES[name]
    assert_matches_sql(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name", ["behavior_counts_by_category", "hot_items_per_window",
                                  "ad_top3_per_province"])
def test_odd_rows_match_sql(spark, odd, name):
    job, sql = ORACLES[name]
    assert_matches_sql(job(spark, odd), odd, sql)


def test_unique_visitors_estimate_within_five_percent(spark, sf001):
    exact = {r.day: r.n for r in read_table(spark, sf001, "shop_behavior")
             .where("behavior = 'pv'").groupBy(F.to_date(F.timestamp_seconds("ts")).alias("day"))
             .agg(F.count_distinct("user_id").alias("n")).collect()}
    est = {r.day: r.unique_visitors for r in shop.unique_visitors_daily_approx_report(spark, sf001).collect()}
    assert est.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(est[day] - n) <= 0.05 * n


def test_backfill_replaces_only_days_in_range(spark, sf001, scratch):
    behavior = read_table(spark, sf001, "shop_behavior")
    target = scratch + "/pv"
    shop.backfill_daily_page_views(behavior, target)
    before = {str(r.day): r.page_views for r in spark.read.parquet(target).collect()}
    # rerun one day on an empty input: that day's partition is replaced, others stay
    shop.backfill_daily_page_views(behavior.where("behavior = 'pv'").limit(0), target,
                                   "2026-03-03", "2026-03-03")
    shop.backfill_daily_page_views(behavior.where("user_id % 2 = 0"), target,
                                   "2026-03-03", "2026-03-03")
    after = {str(r.day): r.page_views for r in spark.read.parquet(target).collect()}
    assert {d: v for d, v in after.items() if d != "2026-03-03"} == \
           {d: v for d, v in before.items() if d != "2026-03-03"}
    assert after["2026-03-03"] < before["2026-03-03"]


def test_backfill_clears_days_that_lost_their_page_views(spark, sf001, scratch):
    behavior = read_table(spark, sf001, "shop_behavior")
    target = scratch + "/pv"
    shop.backfill_daily_page_views(behavior, target)
    days = {str(r.day) for r in spark.read.parquet(target).select("day").collect()}
    shop.backfill_daily_page_views(behavior.where("false"), target, "2026-03-03", "2026-03-04")
    assert {str(r.day) for r in spark.read.parquet(target).select("day").collect()} == days - {"2026-03-03", "2026-03-04"}


def test_sample_does_not_depend_on_file_splits(spark, sf001):
    key, took = "spark.sql.files.maxPartitionBytes", []
    before = spark.conf.get(key)
    try:
        for size in (before, "20000"):
            spark.conf.set(key, size)
            for more in (False, True):
                took.append(sorted(shop.behavior_sample(spark, sf001, 0.1, more, seed=3).collect()))
    finally:
        spark.conf.set(key, before)
    assert took[0] == took[2] and took[1] == took[3] and took[0] != took[1]


def test_sample_is_repeatable_and_sized(spark, sf001):
    a = shop.behavior_sample(spark, sf001, fraction=0.5, seed=7)
    b = shop.behavior_sample(spark, sf001, fraction=0.5, seed=7)
    assert sorted(a.collect()) == sorted(b.collect())
    total = read_table(spark, sf001, "shop_behavior").count()
    assert abs(a.count() - 0.5 * total) <= 0.1 * 0.5 * total
    r = shop.behavior_sample(spark, sf001, fraction=1.5, with_replacement=True, seed=7).count()
    assert abs(r - 1.5 * total) <= 0.1 * 1.5 * total


def test_rebalance_keeps_rows_and_colocates_keys(spark, sf001):
    src = read_table(spark, sf001, "shop_behavior")
    out = shop.rebalance(src, 5, ["user_id"])
    assert out.rdd.getNumPartitions() == 5
    assert out.exceptAll(src).count() == 0 and src.exceptAll(out).count() == 0
    labelled = out.withColumn("pid", F.spark_partition_id())
    spread = labelled.groupBy("user_id").agg(F.count_distinct("pid").alias("p"))
    assert spread.where("p > 1").count() == 0


def test_ad_documents_are_string_valued(spark, sf001):
    import json
    docs = shop.ad_click_documents_report(spark, sf001)
    assert docs.count() == read_table(spark, sf001, "ad_click_log").count()
    d = json.loads(docs.first().doc)
    assert list(d) == ["user_id", "ad_id", "province", "city", "ts"]
    assert all(isinstance(v, str) for v in d.values())


def test_pane_windows_match_direct_windows(spark):
    rows = [(1, 7, 1, "pv", t) for t in (0, 299, 300, 3599, 3600, 7250)] + [(2, 8, 1, "cart", 10)]
    df = spark.createDataFrame(rows, "user_id bigint, item_id bigint, category_id int, behavior string, ts bigint")
    panes = sorted(tuple(r) for r in shop.windowed_item_views(df).collect())
    from pyspark.sql import functions as F
    w = F.window(F.timestamp_seconds("ts"), "3600 seconds", "300 seconds")
    ref = sorted(tuple(r) for r in df.where("behavior = 'pv'").groupBy("item_id", w.alias("w"))
                 .count().select("item_id", "w.start", "w.end", "count").collect())
    assert panes == ref

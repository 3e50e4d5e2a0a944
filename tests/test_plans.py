"""Physical-plan checks: pruning, pushdown, join strategy and no Python on hot paths."""

import contextlib
import io

from pyspark.sql import functions as F

from emberline.operators.joins import lookup_join
from emberline.plans import clickstream, ratings, sensors, shop
from emberline.sources.tables import read_table


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_hot_categories_reads_only_needed_columns(spark, sf001):
    text = plan(clickstream.hot_categories_top10(spark, sf001))
    schema_line = [l for l in text.splitlines() if "ReadSchema" in l][0]
    for col in ("click_category_id", "order_category_ids", "pay_category_ids"):
        assert col in schema_line
    for col in ("session_id", "search_keyword", "city_id", "action_time"):
        assert col not in schema_line
    assert "Python" not in text


def test_filters_reach_the_scan(spark, sf001):
    text = plan(shop.windowed_item_views_report(spark, sf001))
    assert "EqualTo(behavior,pv)" in [l for l in text.splitlines() if "PushedFilters" in l][0]
    assert "ReadSchema: struct<item_id:bigint,behavior:string,ts:bigint>" in text


def test_small_dimension_is_broadcast(spark, sf001):
    text = plan(ratings.ratings_with_title_names(spark, sf001))
    assert "BroadcastHashJoin" in text


def test_large_dimension_is_not_broadcast(spark, sf001):
    fact = read_table(spark, sf001, "lineitem")
    dim = read_table(spark, sf001, "orders").select(F.col("o_orderkey").alias("l_orderkey"), "o_custkey")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan(lookup_join(fact, dim, "l_orderkey"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" not in text


def test_top_n_per_group_limits_before_the_shuffle(spark, sf001):
    text = plan(shop.ad_top3_per_province(spark, sf001))
    assert "WindowGroupLimit" in text


def test_sequence_jobs_stay_on_the_jvm(spark, sf001):
    for df in (sensors.sensor_lateness_classes(spark, sf001), sensors.sensor_jump_alerts(spark, sf001),
               sensors.sensor_running_extremes(spark, sf001)):
        assert "Python" not in plan(df)


def test_keyed_sequence_jobs_never_gather_rows_in_one_partition(spark, sf001):
    from emberline.plans import clickstream as cs
    # (rising alerts also reads one scalar, the latest time overall, whose
    # partial maxima meet in one partition: one row per task)
    for df in (cs.page_transition_counts(spark, sf001), sensors.sensor_jump_alerts(spark, sf001),
               sensors.sensor_count_window_min(spark, sf001),
               sensors.sensor_sequence_match(spark, sf001)):
        assert "SinglePartition" not in plan(df)


def test_global_watermark_gathers_only_block_summaries(spark, sf001):
    text = plan(sensors.sensor_lateness_classes(spark, sf001))
    # the one single-partition exchange carries the per-minute block maxima
    lines = [l for l in text.splitlines() if "SinglePartition" in l]
    assert len(lines) >= 1
    assert "HashAggregate" in text

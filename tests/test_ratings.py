import pytest
from pyspark.sql import functions as F

from emberline.plans import lineitems as li
from emberline.plans import ratings as rt
from emberline.plans import text as tx
from emberline.sources.tables import read_table
from tests.oracle import assert_matches_sql

ORACLES = {
    "viewer_profile": (rt.viewer_profile_report, rt.VIEWER_PROFILE_SQL),
    "viewer_age_histogram": (rt.viewer_age_histogram, rt.VIEWER_AGE_HISTOGRAM_SQL),
    "release_year_counts": (rt.release_year_counts_report, rt.RELEASE_YEAR_COUNTS_SQL),
    "rating_profile": (rt.rating_profile_report, rt.RATING_PROFILE_SQL),
    "rating_value_counts": (rt.rating_value_counts_report, rt.RATING_VALUE_COUNTS_SQL),
    "ratings_per_viewer": (rt.ratings_per_viewer_report, rt.RATINGS_PER_VIEWER_SQL),
    "ratings_with_title_names": (rt.ratings_with_title_names, rt.RATINGS_WITH_TITLE_NAMES_SQL),
    "mean_rating_by_occupation": (rt.mean_rating_by_occupation_report, rt.MEAN_RATING_BY_OCCUPATION_SQL),
    "title_leaderboard": (rt.title_leaderboard_report, rt.TITLE_LEADERBOARD_SQL),
    "mean_age_by_occupation": (rt.mean_age_by_occupation_report, rt.MEAN_AGE_BY_OCCUPATION_SQL),
    "teen_viewers": (rt.teen_viewers_report, rt.TEEN_VIEWERS_SQL),
    "rating_fold_with_seed": (rt.rating_fold_with_seed, rt.RATING_FOLD_WITH_SEED_SQL),
    "purchase_summary": (li.purchase_summary_report, li.PURCHASE_SUMMARY_SQL),
    "top_two_lines_per_order": (li.top_two_lines_per_order, li.TOP_TWO_LINES_PER_ORDER_SQL),
    "word_count": (tx.word_count_report, tx.WORD_COUNT_SQL),
    "inverted_index": (tx.inverted_index_report, tx.INVERTED_INDEX_SQL),
}


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_sql(spark, sf001, name):
    job, sql = ORACLES[name]
    assert_matches_sql(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_odd_rows_match_sql(spark, odd, name):
    job, sql = ORACLES[name]
    assert_matches_sql(job(spark, odd), odd, sql)


def test_histogram_example_and_single_value(spark):
    df = spark.createDataFrame([(0,), (1,), (9,), (None,)], "v int")
    got = [(r.bin, r["count"]) for r in rt.histogram(df, "v", 3).orderBy("bin").collect()]
    assert got == [(0, 2), (1, 0), (2, 1)]
    one = spark.createDataFrame([(4,), (4,)], "v int")
    assert [(r.bin, r["count"]) for r in rt.histogram(one, "v", 3).collect()] == [(0, 2)]


def test_fold_with_seed_example(spark):
    df = spark.createDataFrame([(2,), (5,), (9,)], "rating int")
    assert rt.fold_with_seed(df, zero=100, shards=2).first().total == 316


def test_host_buckets_colocate_hosts(spark, sf001):
    out = tx.url_host_buckets(spark, sf001)
    assert out.count() == read_table(spark, sf001, "pages").count()
    per_host = out.where("host IS NOT NULL").groupBy("host").agg(F.count_distinct("bucket").alias("b"))
    assert per_host.where("b > 1").count() == 0
    assert out.where("host IS NULL AND bucket IS NOT NULL").count() == 0
    assert out.where("bucket < 0 OR bucket > 7").count() == 0


def test_terms_with_dashes_stay_intact(spark):
    docs = spark.createDataFrame([(1, "a--b a--b c"), (2, "c")], "doc_id bigint, text string")
    got = {r.term: [(p.doc_id, p.freq) for p in r.postings] for r in tx.inverted_index(docs).collect()}
    assert got == {"a--b": [(1, 2)], "c": [(1, 1), (2, 1)]}


def test_postings_of_repeated_and_missing_ids_and_texts(spark):
    docs = spark.createDataFrame([(2, "b a b"), (1, "b"), (2, " b c"), (None, "a"), (None, "a a"), (3, None), (4, ""), (5, "  ")],
                                 "doc_id bigint, text string").repartition(3)
    index = tx.inverted_index(docs)
    got = {r.term: ([(p.doc_id, p.freq) for p in r.postings], r.documents) for r in index.collect()}
    assert got == {"a": ([(None, 3), (2, 1)], 2), "b": ([(1, 1), (2, 3)], 2), "c": ([(2, 1)], 1)}


def test_terms_are_dealt_out_once_and_not_held_before(spark, sf001):
    plan = tx.inverted_index_report(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert "Aggregate" not in plan.split("Exchange")[1]


def test_recommendations_are_new_to_the_member(spark, sf001):
    ratings = read_table(spark, sf001, "ratings")
    titles = read_table(spark, sf001, "titles")
    recs = rt.recommend_titles(ratings, titles, k=5)
    rated = ratings.select("viewer_id", "title_id")
    assert recs.join(rated, ["viewer_id", "title_id"], "left_semi").count() == 0
    assert recs.groupBy("viewer_id").count().where("count > 5").count() == 0


def test_centred_als_beats_the_mean_on_held_out_tastes(spark):
    # made-up ratings with planted tastes: two member groups that like
    # opposite halves of the catalogue
    import random
    rnd = random.Random(5)
    rows = []
    for u in range(1, 61):
        for i in range(1, 31):
            if rnd.random() < 0.6:
                likes = (u % 2 == 0) == (i <= 15)
                rows.append((u, i, float(5 if likes else 1) + rnd.choice([-0.5, 0.0, 0.5])))
    data = spark.createDataFrame(rows, "u int, i int, r float")
    train, test = data.randomSplit([0.8, 0.2], seed=3)
    from pyspark.ml.evaluation import RegressionEvaluator
    model = rt.fit_centered_als(train, rank=4, max_iter=15, reg=0.05)
    ev = RegressionEvaluator(metricName="rmse", labelCol="r", predictionCol="prediction")
    rmse = ev.evaluate(model.transform(test))
    mean = train.select(F.avg("r")).first()[0]
    base = ev.evaluate(test.withColumn("prediction", F.lit(mean)))
    assert rmse < 0.5 * base


def test_int_ids_are_dense_for_any_range(spark):
    ids = spark.createDataFrame([(-(1 << 60),), (5,), (5,), (1 << 60,), (None,)], "v bigint")
    got = {r.v: r.x for r in rt.dense_ids(ids, "v", "x").collect()}
    assert got == {-(1 << 60): 1, 5: 2, 1 << 60: 3}


def test_every_member_gets_new_titles_beside_one_who_rated_nearly_all(spark):
    rows = [(1, t, 1 + t % 5, t) for t in range(1, 39)] + [(u, u + t, 1 + (u * t) % 5, t) for u in range(2, 12) for t in range(3)]
    ratings = spark.createDataFrame(rows + [(2, 39, 5, 1), (3, 40, 4, 1)], "viewer_id bigint, title_id bigint, rating int, ts bigint")
    titles = ratings.selectExpr("title_id", "'name' as name").distinct()
    recs = rt.recommend_titles(ratings, titles, k=5, max_iter=2)
    assert recs.join(ratings, ["viewer_id", "title_id"], "left_semi").isEmpty()
    assert {r.viewer_id: r["count"] for r in recs.groupBy("viewer_id").count().collect()} == {1: 2} | {u: 5 for u in range(2, 12)}

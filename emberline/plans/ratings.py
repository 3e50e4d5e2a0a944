"""Member, title and rating reports (``viewers``, ``titles``, ``ratings``).

``viewers`` and ``titles`` are dimensions with unique ids; ``ratings`` is the
fact table, where a member may rate a title again and exact repeats occur.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberline.operators.joins import lookup_join
from emberline.operators.windows import stored_ranks
from emberline.sources.tables import read_table

# Year given to titles whose release date does not end in four digits.
UNKNOWN_RELEASE_YEAR = 1900


def viewer_profile(viewers: DataFrame) -> DataFrame:
    """Row count and age range over all members, and counts per gender and occupation.

    One scan with grouping sets; grouping ids keep a NULL gender apart from
    the all-members row.
    """
    agg = viewers.groupingSets([[], ["gender"], ["occupation"]], "gender", "occupation").agg(
        F.count(F.lit(1)).alias("viewers"), F.min("age").alias("min_age"),
        F.max("age").alias("max_age"), F.grouping_id().alias("gid"))
    # grouping_id bits: gender is bit 1, occupation bit 0 (1 = aggregated away)
    measure = (F.when(F.col("gid") == 3, "all").when(F.col("gid") == 1, "gender")
                .otherwise("occupation"))
    value = F.when(F.col("gid") == 1, F.col("gender")).when(F.col("gid") == 2, F.col("occupation"))
    all_row = F.col("gid") == 3
    return agg.select(measure.alias("measure"), value.alias("value"), "viewers",
                      F.when(all_row, F.col("min_age")).alias("min_age"),
                      F.when(all_row, F.col("max_age")).alias("max_age"))


def histogram(df: DataFrame, col: str, bins: int = 20) -> DataFrame:
    """Equal-width histogram over non-null values, empty bins included.

    Bins are half-open, the last one closed at the maximum; with a single
    distinct value there is one bin holding everything.
    """
    values = df.where(F.col(col).isNotNull()).select(F.col(col).cast("double").alias("v"))
    lo = values.select(F.min("v")).scalar()
    hi = values.select(F.max("v")).scalar()
    span = hi - lo
    n_bins = F.when(span == 0, F.lit(1)).otherwise(F.lit(bins))
    b = F.when(span == 0, F.lit(0)).otherwise(
        F.least(F.floor((F.col("v") - lo) * bins / span), F.lit(bins - 1))).cast("int")
    counts = values.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    spark = df.sparkSession
    all_bins = spark.range(bins).select(F.col("id").cast("int").alias("bin")).where(F.col("bin") < n_bins)
    width = F.when(span == 0, F.lit(0.0)).otherwise(span / bins)
    lower = lo + F.col("bin") * width
    upper = F.when(F.col("bin") == n_bins - 1, hi).otherwise(lo + (F.col("bin") + 1) * width)
    return (all_bins.join(counts, "bin", "left")
            .select("bin", lower.alias("lower"), upper.alias("upper"),
                    F.coalesce(F.col("n"), F.lit(0)).alias("count")))


def release_year_counts(titles: DataFrame) -> DataFrame:
    tail = F.right(F.col("release_date"), F.lit(4))
    year = F.when((F.length("release_date") >= 4) & tail.rlike("^[0-9]{4}$"),
                  tail.cast("int")).otherwise(F.lit(UNKNOWN_RELEASE_YEAR))
    return titles.groupBy(year.alias("release_year")).agg(F.count(F.lit(1)).alias("titles"))


def rating_profile(ratings: DataFrame) -> DataFrame:
    return ratings.agg(F.count(F.lit(1)).alias("ratings"), F.min("rating").alias("min_rating"),
                       F.max("rating").alias("max_rating"),
                       F.avg("rating").alias("mean_rating"),
                       F.count_distinct("viewer_id").alias("viewers"),
                       F.count_distinct("title_id").alias("titles"))


def rating_value_counts(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("rating").agg(F.count(F.lit(1)).alias("ratings"))


def ratings_per_viewer(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("viewer_id").agg(F.count(F.lit(1)).alias("ratings"))


def ratings_with_titles(ratings: DataFrame, titles: DataFrame) -> DataFrame:
    """Every rating with its title name (NULL when the title is missing)."""
    return lookup_join(ratings, titles.select("title_id", "name"), "title_id", "left").select(
        "viewer_id", "title_id", "rating", "ts", "name")


def mean_rating_by_occupation(ratings: DataFrame, viewers: DataFrame) -> DataFrame:
    joined = lookup_join(ratings, viewers.select("viewer_id", "occupation"), "viewer_id", "inner")
    return joined.groupBy("occupation").agg(F.count(F.lit(1)).alias("ratings"),
                                            F.avg("rating").alias("mean_rating"),
                                            F.count_distinct("viewer_id").alias("viewers"))


def title_leaderboard(ratings: DataFrame, titles: DataFrame, k: int = 10,
                      min_ratings: int = 10) -> DataFrame:
    stats = ratings.groupBy("title_id").agg(F.count(F.lit(1)).alias("ratings"),
                                            F.avg("rating").alias("mean_rating"))
    order = [F.col("mean_rating").desc(), F.col("ratings").desc(), F.col("title_id").asc()]
    top = stats.where(F.col("ratings") >= min_ratings).orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    # the ranked side holds at most k rows, so it is the one broadcast
    named = titles.select("title_id", "name").join(F.broadcast(ranked), "title_id", "right")
    return named.select("title_id", "name", "ratings", "mean_rating", "rank")


def mean_age_by_occupation(viewers: DataFrame) -> DataFrame:
    return viewers.groupBy("occupation").agg(F.count(F.lit(1)).alias("members"),
                                             F.avg("age").alias("mean_age"))


def teen_viewers(viewers: DataFrame) -> DataFrame:
    """Members aged 13 to 19, selected by SQL over the table as a named view."""
    spark = viewers.sparkSession
    return spark.sql("SELECT viewer_id, age, gender, occupation, zip FROM {v} "
                     "WHERE age BETWEEN 13 AND 19", v=viewers)


def fold_with_seed(ratings: DataFrame, zero: int = 0, shards: int = 1) -> DataFrame:
    """Sum of ratings folded with a seed used once per shard and once at the merge."""
    total = F.coalesce(F.sum("rating").cast("bigint"), F.lit(0)) + F.lit(zero * (shards + 1))
    return ratings.agg(total.cast("bigint").alias("total"))


def dense_ids(df: DataFrame, col: str, out: str) -> DataFrame:
    """Map distinct values of an integer id column to dense 1-based ints, in id order."""
    ids = df.select(col).where(F.col(col).isNotNull()).distinct()
    return stored_ranks(ids, order=[F.col(col).asc()], out=out).select(col, F.col(out).cast("int").alias(out))


def fit_centered_als(train: DataFrame, rank: int = 10, max_iter: int = 10, reg: float = 0.1,
                     seed: int = 7):
    """ALS on ratings centred on their global mean (columns u, i, r).

    Centring lets regularisation shrink predictions towards the mean rating
    rather than towards zero; ``transform`` of the returned model adds the
    mean back.
    """
    from pyspark.ml.recommendation import ALS

    mu = train.select(F.avg("r")).first()[0] or 0.0
    centred = train.select("u", "i", (F.col("r") - F.lit(mu)).cast("float").alias("r"))
    model = ALS(userCol="u", itemCol="i", ratingCol="r", rank=rank, maxIter=max_iter,
                regParam=reg, coldStartStrategy="drop", seed=seed).fit(centred)
    return _Centred(model, mu)


class _Centred:
    def __init__(self, model, mu: float):
        self.model = model
        self.mu = mu

    def transform(self, df: DataFrame) -> DataFrame:
        return self.model.transform(df).withColumn("prediction", F.col("prediction") + F.lit(self.mu))

    def recommend(self, users: DataFrame, n: int) -> DataFrame:
        return self.model.recommendForUserSubset(users, n)


def recommend_titles(ratings: DataFrame, titles: DataFrame, k: int = 10, rank: int = 10,
                     max_iter: int = 10, reg: float = 0.1, seed: int = 7) -> DataFrame:
    """Top-k unrated titles per member from an ALS matrix-factorisation model.

    A member needs k titles beyond those rated.  Members are asked for in groups,
    by the power of two above their number of rated titles, so that one who rated
    nearly everything doesn't lengthen the lists of all others.
    """
    users, items = dense_ids(ratings, "viewer_id", "u"), dense_ids(ratings, "title_id", "i")
    latest = ratings.groupBy("viewer_id", "title_id").agg(
        F.max_by("rating", F.col("ts")).cast("float").alias("r"))
    train = latest.join(users, "viewer_id").join(items, "title_id")
    model = fit_centered_als(train, rank=rank, max_iter=max_iter, reg=reg, seed=seed)
    rated = train.groupBy("u").agg(F.ceil(F.log2(F.count(F.lit(1)).cast("double"))).cast("int").alias("power"))
    lists = [model.recommend(rated.where(F.col("power") == p).select("u"), k + (1 << p))
             for (p,) in rated.select("power").distinct().orderBy("power").collect()]
    if not lists:
        lists = [model.recommend(rated.select("u"), k)]
    flat = reduce(DataFrame.union, lists).select("u", F.explode("recommendations").alias("rec")).select(
        "u", F.col("rec.i").alias("i"), F.col("rec.rating").cast("double").alias("score"))
    flat = flat.join(users, "u").join(items, "i")
    unrated = flat.join(latest.select("viewer_id", "title_id"), ["viewer_id", "title_id"], "left_anti")
    w = Window.partitionBy("viewer_id").orderBy(F.col("score").desc(), F.col("title_id").asc())
    top = unrated.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return lookup_join(top, titles.select("title_id", "name"), "title_id", "left").select(
        "viewer_id", "title_id", "name", "score", "rank")


# ---------------------------------------------------------------------------
# Reports over a folder of tables


def _t(spark, root, name):
    return read_table(spark, root, name)


def viewer_profile_report(spark: SparkSession, root: str) -> DataFrame:
    return viewer_profile(_t(spark, root, "viewers"))


def viewer_age_histogram(spark: SparkSession, root: str) -> DataFrame:
    return histogram(_t(spark, root, "viewers"), "age", 20).withColumnRenamed("count", "viewers")


def release_year_counts_report(spark: SparkSession, root: str) -> DataFrame:
    return release_year_counts(_t(spark, root, "titles"))


def rating_profile_report(spark: SparkSession, root: str) -> DataFrame:
    return rating_profile(_t(spark, root, "ratings"))


def rating_value_counts_report(spark: SparkSession, root: str) -> DataFrame:
    return rating_value_counts(_t(spark, root, "ratings"))


def ratings_per_viewer_report(spark: SparkSession, root: str) -> DataFrame:
    return ratings_per_viewer(_t(spark, root, "ratings"))


def ratings_with_title_names(spark: SparkSession, root: str) -> DataFrame:
    return ratings_with_titles(_t(spark, root, "ratings"), _t(spark, root, "titles"))


def mean_rating_by_occupation_report(spark: SparkSession, root: str) -> DataFrame:
    return mean_rating_by_occupation(_t(spark, root, "ratings"), _t(spark, root, "viewers"))


def title_leaderboard_report(spark: SparkSession, root: str) -> DataFrame:
    return title_leaderboard(_t(spark, root, "ratings"), _t(spark, root, "titles"))


def mean_age_by_occupation_report(spark: SparkSession, root: str) -> DataFrame:
    return mean_age_by_occupation(_t(spark, root, "viewers"))


def teen_viewers_report(spark: SparkSession, root: str) -> DataFrame:
    return teen_viewers(_t(spark, root, "viewers"))


def rating_fold_with_seed(spark: SparkSession, root: str, zero: int = 0, shards: int = 1) -> DataFrame:
    return fold_with_seed(_t(spark, root, "ratings"), zero, shards)


def title_recommendations(spark: SparkSession, root: str) -> DataFrame:
    return recommend_titles(_t(spark, root, "ratings"), _t(spark, root, "titles"))


# ---------------------------------------------------------------------------
# Independent SQL (DuckDB) used as test oracles

VIEWER_PROFILE_SQL = """
SELECT 'all' AS measure, CAST(NULL AS VARCHAR) AS value, count(*)::BIGINT AS viewers,
       min(age) AS min_age, max(age) AS max_age FROM viewers
UNION ALL
SELECT 'gender', gender, count(*)::BIGINT, CAST(NULL AS INTEGER), CAST(NULL AS INTEGER)
FROM viewers GROUP BY gender
UNION ALL
SELECT 'occupation', occupation, count(*)::BIGINT, NULL, NULL FROM viewers GROUP BY occupation
"""

VIEWER_AGE_HISTOGRAM_SQL = """
WITH s AS (SELECT min(age)::DOUBLE AS lo, max(age)::DOUBLE AS hi FROM viewers WHERE age IS NOT NULL),
b AS (SELECT CAST(range AS INTEGER) AS bin FROM range(20), s WHERE range < CASE WHEN hi = lo THEN 1 ELSE 20 END),
c AS (
  SELECT CAST(CASE WHEN hi = lo THEN 0 ELSE least(floor((age - lo) * 20 / (hi - lo)), 19) END AS INTEGER) AS bin,
         count(*) AS n
  FROM viewers, s WHERE age IS NOT NULL GROUP BY ALL)
SELECT b.bin, lo + b.bin * CASE WHEN hi = lo THEN 0 ELSE (hi - lo) / 20 END AS lower,
       CASE WHEN b.bin = CASE WHEN hi = lo THEN 0 ELSE 19 END THEN hi
            ELSE lo + (b.bin + 1) * (hi - lo) / 20 END AS upper,
       coalesce(n, 0)::BIGINT AS viewers
FROM b CROSS JOIN s LEFT JOIN c USING (bin)
"""

RELEASE_YEAR_COUNTS_SQL = """
SELECT CASE WHEN length(release_date) >= 4 AND regexp_full_match(right(release_date, 4), '[0-9]{4}')
            THEN CAST(right(release_date, 4) AS INTEGER) ELSE 1900 END AS release_year,
       count(*)::BIGINT AS titles
FROM titles GROUP BY ALL
"""

RATING_PROFILE_SQL = """
SELECT count(*)::BIGINT AS ratings, min(rating) AS min_rating, max(rating) AS max_rating,
       avg(rating) AS mean_rating, count(DISTINCT viewer_id)::BIGINT AS viewers,
       count(DISTINCT title_id)::BIGINT AS titles
FROM ratings
"""

RATING_VALUE_COUNTS_SQL = "SELECT rating, count(*)::BIGINT AS ratings FROM ratings GROUP BY ALL"

RATINGS_PER_VIEWER_SQL = "SELECT viewer_id, count(*)::BIGINT AS ratings FROM ratings GROUP BY ALL"

RATINGS_WITH_TITLE_NAMES_SQL = """
SELECT r.viewer_id, r.title_id, r.rating, r.ts, t.name FROM ratings r LEFT JOIN titles t USING (title_id)
"""

MEAN_RATING_BY_OCCUPATION_SQL = """
SELECT occupation, count(*)::BIGINT AS ratings, avg(rating) AS mean_rating,
       count(DISTINCT viewer_id)::BIGINT AS viewers
FROM ratings JOIN viewers USING (viewer_id) GROUP BY occupation
"""

TITLE_LEADERBOARD_SQL = """
WITH s AS (SELECT title_id, count(*)::BIGINT AS ratings, avg(rating) AS mean_rating
           FROM ratings GROUP BY title_id HAVING count(*) >= 10),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY mean_rating DESC, ratings DESC, title_id) AS INTEGER) AS rank
      FROM s QUALIFY rank <= 10)
SELECT r.title_id, t.name, r.ratings, r.mean_rating, r.rank FROM r LEFT JOIN titles t USING (title_id)
"""

MEAN_AGE_BY_OCCUPATION_SQL = """
SELECT occupation, count(*)::BIGINT AS members, avg(age) AS mean_age FROM viewers GROUP BY ALL
"""

TEEN_VIEWERS_SQL = "SELECT viewer_id, age, gender, occupation, zip FROM viewers WHERE age BETWEEN 13 AND 19"

RATING_FOLD_WITH_SEED_SQL = "SELECT coalesce(sum(rating), 0)::BIGINT AS total FROM ratings"

"""What goes together: products of one basket, titles liked by the same members."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.operators.windows import top_n_per_group
from emberline.plans.clickstream import action_kind
from emberline.session import cut_lineage
from emberline.sources.tables import read_table


def products_together(actions: DataFrame) -> DataFrame:
    """Pairs of products ordered together, with their lift over chance.

    Equal baskets are counted first, so each is taken apart once.
    """
    pieces = F.transform(F.split("order_product_ids", ","), lambda p: F.trim(p))
    whole = F.filter(pieces, lambda p: p.rlike("^[+-]?[0-9]+$"))
    ids = F.array_sort(F.array_distinct(F.array_compact(F.transform(whole, lambda p: p.try_cast("bigint")))))
    baskets = (actions.where(action_kind() == "order").select(ids.alias("products")).where(F.size("products") > 0)
               .groupBy("products").agg(F.count("*").alias("n")))
    everything = baskets.select(F.sum("n")).scalar()
    held = baskets.select(F.explode("products").alias("product"), "n").groupBy("product").agg(F.sum("n").alias("baskets"))
    pairs = (baskets.select("products", "n", F.posexplode("products").alias("at", "product_a"))
             .select("n", "product_a", F.explode(F.slice("products", F.col("at") + 2, F.size("products"))).alias("product_b"))
             .groupBy("product_a", "product_b").agg(F.sum("n").alias("baskets_together")))
    lift = F.col("baskets_together").cast("double") * everything / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
    return (pairs.join(held.select(F.col("product").alias("product_a"), F.col("baskets").alias("baskets_a")), "product_a")
            .join(held.select(F.col("product").alias("product_b"), F.col("baskets").alias("baskets_b")), "product_b")
            .select("product_a", "product_b", "baskets_together", "baskets_a", "baskets_b", lift.alias("lift")))


def _common_members(n: int | None, step: int = 4_000_000) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """Counts the members who like both, for each title of a block with all others; with ``n``, only the most similar stay."""
    def common(lists: pd.DataFrame, titles: pd.DataFrame) -> pd.DataFrame:
        titles = titles.sort_values("title_id", ignore_index=True)
        ids, members, own = (titles[c].to_numpy() for c in ("title_id", "members", "own"))
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = [(ids[:0], ids[:0], np.zeros(0, np.int64))]
        sizes = np.fromiter(map(len, lists["liked"]), np.int64, len(lists))
        liked = np.searchsorted(ids, np.concatenate([ids[:0], *lists["liked"]])).astype(np.int32)
        starts = np.cumsum(sizes) - sizes
        at = np.flatnonzero(own[liked])
        at = at[np.argsort(liked[at], kind="stable")]
        fans = np.searchsorted(starts, at, side="right") - 1
        ends = np.flatnonzero(np.diff(liked[at], append=-1)) + 1
        for first, end in zip([0, *ends[:-1]], ends):
            title, together = liked[at[first]], np.zeros(len(ids), np.int64)
            read = np.cumsum(sizes[fans[first:end]])
            for some in np.split(fans[first:end], np.flatnonzero(np.diff(read // step)) + 1):
                length = sizes[some]
                places = np.repeat(starts[some] - np.cumsum(length) + length, length) + np.arange(length.sum())
                together += np.bincount(liked[places], minlength=len(ids))
            together[title] = 0
            others = np.flatnonzero(together)
            if n is not None and len(others) > n:
                similarity = together[others] / (members[title] + members[others] - together[others])
                near = np.flatnonzero(similarity >= np.partition(similarity, -n)[-n])
                others = others[near[np.argsort(-similarity[near], kind="stable")[:n]]]
            found.append((np.repeat(ids[title], len(others)), ids[others], together[others]))
        return pd.DataFrame(dict(zip(("title_id", "related_title_id", "common_members"), map(np.concatenate, zip(*found)))))
    return common


def titles_liked_together(ratings: DataFrame, titles: DataFrame, n: int = 10, least: int = 4,
                          block_pairs: int = 50_000_000, share_likes: int = 50_000_000) -> DataFrame:
    """For each title, the ``n`` most similar by the members who like both.

    A member's latest rating counts; ``least`` and above is a like.

    Titles are dealt to blocks of about ``block_pairs`` pairs of likes.  A block gets
    the whole list of every member who likes one of its titles and counts title by
    title, so the pairs never become rows.  Beyond ``share_likes`` likes, members are
    dealt to shares, whose counts are added up.
    """
    latest = ratings.groupBy("viewer_id", "title_id").agg(F.max(F.struct("ts", "rating"))["rating"].alias("rating"))
    likes = latest.where(F.col("rating") >= least).select("viewer_id", "title_id")
    members = cut_lineage(likes.where("title_id is not null").groupBy("title_id").agg(F.count("*").alias("members")))
    lists = cut_lineage(likes.where("viewer_id is not null").groupBy("viewer_id").agg(F.collect_list("title_id").alias("liked")))
    size = F.size("liked").cast("long")
    n_pairs, n_likes = lists.agg(F.coalesce(F.sum(size * size), F.lit(0)), F.coalesce(F.sum(size), F.lit(0))).first()
    blocks, shares = n_pairs // block_pairs + 1, n_likes // share_likes + 1

    def block(title):
        return F.pmod(F.xxhash64(title), F.lit(blocks))

    dealt = lists.select("liked", F.pmod(F.xxhash64("viewer_id"), F.lit(shares)).alias("share"),
                         F.explode(F.array_distinct(F.transform("liked", block))).alias("block"))
    everywhere = (members.withColumn("share", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shares - 1).cast("long"))))
                  .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
                  .withColumn("own", F.col("block") == block("title_id")))
    kind = likes.schema["title_id"].dataType.simpleString()
    common = (dealt.groupBy("block", "share").cogroup(everywhere.groupBy("block", "share"))
              .applyInPandas(_common_members(n if shares == 1 else None), f"title_id {kind}, related_title_id {kind}, common_members long")
              .groupBy("title_id", "related_title_id").agg(F.sum("common_members").alias("common_members")))
    either = F.col("members") + F.col("related_members") - F.col("common_members")
    scored = (common.join(members, "title_id")
              .join(members.select(F.col("title_id").alias("related_title_id"), F.col("members").alias("related_members")), "related_title_id")
              .withColumn("similarity", F.col("common_members") / either))
    best = top_n_per_group(scored, ["title_id"], [F.col("similarity").desc(), F.col("related_title_id").asc()], n)
    names = titles.groupBy(F.col("title_id").alias("related_title_id")).agg(F.min("name").alias("related_name"))
    return best.join(names, "related_title_id", "left").select(
        "title_id", F.col("rank").cast("int").alias("rank"), "related_title_id", "related_name", "common_members", "similarity")


def products_ordered_together(spark: SparkSession, root: str) -> DataFrame:
    return products_together(read_table(spark, root, "user_actions"))


def related_titles(spark: SparkSession, root: str) -> DataFrame:
    return titles_liked_together(read_table(spark, root, "ratings"), read_table(spark, root, "titles"))


# ---------------------------------------------------------------------------
# Independent SQL (DuckDB) used as test oracles

PRODUCTS_ORDERED_TOGETHER_SQL = """
WITH o AS (
  SELECT row_number() OVER () AS basket, order_product_ids AS ids FROM user_actions
  WHERE NOT coalesce(click_category_id <> -1, false) AND order_category_ids <> 'null'),
p AS (
  SELECT DISTINCT basket, TRY_CAST(piece AS BIGINT) AS product
  FROM (SELECT basket, trim(unnest(string_split(ids, ','))) AS piece FROM o)
  WHERE regexp_full_match(piece, '[+-]?[0-9]+') AND TRY_CAST(piece AS BIGINT) IS NOT NULL),
n AS (SELECT product, count(*)::BIGINT AS baskets FROM p GROUP BY ALL),
t AS (
  SELECT a.product AS product_a, b.product AS product_b, count(*)::BIGINT AS baskets_together
  FROM p a JOIN p b ON a.basket = b.basket AND a.product < b.product GROUP BY ALL)
SELECT product_a, product_b, baskets_together, a.baskets AS baskets_a, b.baskets AS baskets_b,
       baskets_together * (SELECT count(DISTINCT basket) FROM p) / (a.baskets * b.baskets) AS lift
FROM t JOIN n a ON a.product = product_a JOIN n b ON b.product = product_b
"""

RELATED_TITLES_SQL = """
WITH l AS (
  SELECT viewer_id, title_id FROM (SELECT viewer_id, title_id, arg_max(rating, (ts, rating)) AS r FROM ratings GROUP BY ALL) WHERE r >= 4),
m AS (SELECT title_id, count(*) AS members FROM l GROUP BY ALL),
c AS (
  SELECT a.title_id, b.title_id AS related_title_id, count(*)::BIGINT AS common_members
  FROM l a JOIN l b ON a.viewer_id = b.viewer_id AND a.title_id <> b.title_id GROUP BY ALL),
s AS (
  SELECT c.*, common_members / (x.members + y.members - common_members) AS similarity
  FROM c JOIN m x ON x.title_id = c.title_id JOIN m y ON y.title_id = related_title_id)
SELECT s.title_id, CAST(row_number() OVER (PARTITION BY s.title_id ORDER BY similarity DESC, related_title_id) AS INTEGER) AS rank,
       related_title_id, name AS related_name, common_members, similarity
FROM s LEFT JOIN (SELECT title_id, min(name) AS name FROM titles GROUP BY ALL) t ON t.title_id = related_title_id QUALIFY rank <= 10
"""

"""Commerce reports over the order, line-item and part tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.operators.joins import lookup_join
from emberline.operators.windows import stored_ranks, top_n_per_group
from emberline.sources.tables import read_table


def purchases(lineitem: DataFrame, orders: DataFrame, part: DataFrame) -> DataFrame:
    """Line items with their buyer and product; items missing either drop out.

    Orders and line items are both large, so they meet in a shuffle join; how
    the part table is joined is decided by its measured size.
    """
    items = lineitem.select("l_orderkey", "l_partkey", "l_extendedprice")
    buyers = orders.select(F.col("o_orderkey").alias("l_orderkey"), F.col("o_custkey").alias("buyer"))
    products = part.select(F.col("p_partkey").alias("l_partkey"), F.col("p_name").alias("product"))
    return lookup_join(items.join(buyers, "l_orderkey"), products, "l_partkey", "inner")


def purchase_summary(lineitem: DataFrame, orders: DataFrame, part: DataFrame) -> DataFrame:
    """Distinct buyers, purchases and revenue per product, ranked by purchases,
    plus a grand-total row (product and rank NULL)."""
    p = purchases(lineitem, orders, part)
    revenue = F.sum("l_extendedprice").cast("double")
    agg = p.rollup("product").agg(F.count_distinct("buyer").alias("buyers"),
                                  F.count(F.lit(1)).alias("purchases"),
                                  revenue.alias("revenue"), F.grouping_id().alias("gid"))
    ranked = stored_ranks(agg, keys=["gid"], order=[F.col("purchases").desc(), F.col("product").asc()])
    return ranked.select("product", "buyers", "purchases", "revenue",
                         F.when(F.col("gid") == 0, F.col("rank")).cast("int").alias("rank"))


def top_lines_per_order(lineitem: DataFrame, n: int = 2) -> DataFrame:
    """The n most expensive lines of each order; remaining ties go by every column."""
    order = [F.col("l_extendedprice").desc(), F.col("l_linenumber").asc(),
             F.col("l_partkey").asc()]
    top = top_n_per_group(lineitem.select("l_orderkey", "l_linenumber", "l_partkey", "l_extendedprice"),
                          ["l_orderkey"], order, n, rank_col="pos")
    return top.select("l_orderkey", F.col("pos").cast("int"), "l_linenumber", "l_partkey",
                      "l_extendedprice")


def purchase_summary_report(spark: SparkSession, root: str) -> DataFrame:
    return purchase_summary(read_table(spark, root, "lineitem"), read_table(spark, root, "orders"),
                            read_table(spark, root, "part"))


def top_two_lines_per_order(spark: SparkSession, root: str) -> DataFrame:
    return top_lines_per_order(read_table(spark, root, "lineitem"), 2)


PURCHASE_SUMMARY_SQL = """
WITH p AS (
  SELECT o.o_custkey AS buyer, pt.p_name AS product, l.l_extendedprice
  FROM lineitem l JOIN orders o ON l.l_orderkey = o.o_orderkey JOIN part pt ON l.l_partkey = pt.p_partkey),
g AS (
  SELECT product, count(DISTINCT buyer)::BIGINT AS buyers, count(*)::BIGINT AS purchases,
         sum(l_extendedprice) AS revenue FROM p GROUP BY product)
SELECT product, buyers, purchases, revenue,
       CAST(row_number() OVER (ORDER BY purchases DESC, product) AS INTEGER) AS rank FROM g
UNION ALL
SELECT NULL, count(DISTINCT buyer)::BIGINT, count(*)::BIGINT, sum(l_extendedprice), NULL FROM p
"""

TOP_TWO_LINES_PER_ORDER_SQL = """
SELECT l_orderkey,
       CAST(row_number() OVER (PARTITION BY l_orderkey
            ORDER BY l_extendedprice DESC, l_linenumber, l_partkey) AS INTEGER) AS pos,
       l_linenumber, l_partkey, l_extendedprice
FROM lineitem QUALIFY pos <= 2
"""

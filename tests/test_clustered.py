"""Tables laid out for filters on several columns."""

import glob

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from emberline.plans import shop
from emberline.sinks.clustered import curve_position, write_clustered
from tests.oracle import assert_matches_sql


def share_of_files(folder, column, value):
    """Share of the files whose smallest and largest value don't rule out ``value``."""
    held = []
    for path in glob.glob(f"{folder}/*.parquet"):
        meta = pq.ParquetFile(path).metadata
        at = meta.schema.names.index(column)
        stats = [meta.row_group(g).column(at).statistics for g in range(meta.num_row_groups)]
        held.append(any(s.min <= value <= s.max for s in stats))
    return sum(held) / len(held)


def test_either_filter_reads_few_files(spark, scratch):
    rows = spark.range(40_000).select(F.pmod(F.xxhash64("id"), F.lit(5000)).alias("who"), F.pmod(F.xxhash64("id", F.lit(1)), F.lit(900)).alias("n"))
    rows = rows.withColumn("what", F.format_string("item-%04d", "n")).withColumn("code", F.format_string("%04d", "n"))
    write_clustered(rows, ["who", "code"], scratch + "/t", 64)
    assert spark.read.parquet(scratch + "/t").exceptAll(rows).isEmpty() and spark.read.parquet(scratch + "/t").count() == 40_000
    for column, values in (("who", range(0, 5000, 97)), ("code", [f"{n:04d}" for n in range(0, 900, 19)])):
        shares = [share_of_files(scratch + "/t", column, v) for v in values]
        assert sum(shares) / len(shares) < 0.25, column


def test_frequent_values_are_spread_over_files(spark, scratch):
    rows = spark.range(20_000).select(F.when(F.col("id") % 3 > 0, F.lit(7)).otherwise(F.col("id")).alias("who"), F.lit(1).alias("what"), "id")
    write_clustered(rows, ["who", "what"], scratch + "/t", 10)
    sizes = [pq.ParquetFile(p).metadata.num_rows for p in glob.glob(scratch + "/t/*.parquet")]
    assert len(sizes) == 10 and max(sizes) < 4000


def test_bits_are_mixed_and_nulls_come_first(spark):
    rows = spark.createDataFrame([(x, y) for x in range(4) for y in range(4)], "x int, y int")
    got = {(r.x, r.y): r.position for r in curve_position(rows, ["x", "y"], bits=1).collect()}
    assert got[0, 0] == 0 and got[0, 3] == 1 and got[3, 0] == 2 and got[3, 3] == 3
    odd = spark.createDataFrame([(None, None), (1, None)], "x int, y string")
    assert {r.x: r.position for r in curve_position(odd, ["x", "y"], bits=1).collect()}[None] == 0
    assert curve_position(odd.limit(0), ["x", "y"]).count() == 0


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_report_keeps_every_action(spark, request, tables):
    root = request.getfixturevalue(tables)
    assert_matches_sql(shop.behavior_by_shopper_and_item(spark, root), root, shop.BEHAVIOR_BY_SHOPPER_AND_ITEM_SQL)

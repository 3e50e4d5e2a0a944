"""Randomly ordered shards by a shuffle in two passes.

The first pass scatters records by a seeded hash into buckets that fit in
memory.  The second puts each bucket into random order and writes it.  Records
then have a place in one random order of the whole table, which is cut into
shards whose row counts differ by one at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberline.llm.components import stored
from emberline.session import work_path
from emberline.sources.tables import read_table


def shuffle_into_shards(docs: DataFrame, path: str, shards: int = 8, seed: int = 7, bucket_bytes: int = 16_000_000) -> DataFrame:
    """Write ``docs`` to ``path/shard=N`` in random order and return the table written.

    It has the columns of ``docs``, ``slot`` (the row's place in its shard, from
    0 without gaps) and ``shard``; columns of ``docs`` with these names are
    replaced.  Null and empty texts, null ids and repeated rows are records like
    any other.  ``seed`` decides which bucket a row falls into; the order within
    buckets also depends on how Spark deals them out, so another run may give another
    order.  A bucket holds about ``bucket_bytes`` of text; rows alike in id and text
    share a bucket.
    """
    spark = docs.sparkSession
    rows = docs.drop("slot", "shard")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_buckets = max(1, -(-size // bucket_bytes))
    bucket = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(n_buckets))
    order = F.xxhash64(F.lit(seed + 1), "doc_id", "text")
    scattered = rows.select(bucket.alias("bucket"), F.struct(order.alias("order"), F.struct(*rows.columns).alias("row")).alias("record"))

    counts = stored(scattered.groupBy("bucket").agg(F.count("*").alias("n")), "bucket-sizes")
    everything = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = counts.select("bucket", (F.sum("n").over(Window.orderBy("bucket")) - F.col("n")).alias("before"),
                            F.sum("n").over(everything).alias("total"))

    mixed = (scattered.groupBy("bucket").agg(F.array_sort(F.collect_list("record")).alias("records"))
             .join(offsets, "bucket")
             .select("before", "total", F.posexplode(F.shuffle("records", seed)).alias("i", "record"))
             .select("record.row", (F.col("before") + F.col("i")).alias("place"), "total"))
    placed = (mixed.withColumn("shard", F.expr(f"place * {shards} div total"))
              .withColumn("slot", F.expr(f"place - (shard * total + {shards - 1}) div {shards}"))
              .withColumn("shard", F.col("shard").cast("int")))
    placed = placed.select("row.*", "slot", "shard")
    (placed.sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
    return spark.read.schema(placed.schema).parquet(path)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to eight shards with equal row counts; return where each one went."""
    written = shuffle_into_shards(read_table(spark, folder, "documents"), work_path(spark, "shards"))
    return written.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))

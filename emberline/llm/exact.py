"""Exact duplicates by a keyed stream state that never expires.

Texts are reduced to a digest of their characters without white space.  A
structured stream takes in the digests and keeps, for each one seen, how often
it came and the row that stays: its id and where its content lies.  The state
lives on disk in RocksDB, so later arrivals meet everything seen before.  Rows
that hit a digest are then compared with the content of the row that stays, byte
by byte, and rows that only share the digest form groups of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.llm.components import free_names, stored
from emberline.llm.words import WORD_SEPARATORS
from emberline.session import work_path
from emberline.sources.tables import read_table
from emberline.streaming.sinks import BatchFolders, run_available_now

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def squeezed(text: str = "text") -> Column:
    """The text without white space; a null text is empty."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), WORD_SEPARATORS + "+", "")


def _preferred() -> Column:
    """Orders rows so that the least one stays: most characters, then the smallest id (null last)."""
    return F.struct((-F.col("n_points")).alias("less"), F.col("doc_id").isNull().alias("no_id"), "doc_id", "place")


def seen_digests(spark: SparkSession, arrivals: str, state: str, max_files: int | None = None) -> DataFrame:
    """Take new files of digests in ``arrivals`` into the state and return what it holds.

    ``state`` is a folder that a later call may name again to go on where this
    one ended.  Returns ``(digest, place, group_size)``, the place being that of
    the row that stays.
    """
    own = spark.newSession()
    own.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    own.conf.set("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "false")
    own.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    reader = own.readStream.schema(own.read.parquet(arrivals).schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    groups = (reader.parquet(arrivals).groupBy("digest")
              .agg(F.min(_preferred()).alias("stays"), F.count("*").alias("group_size")))
    run_available_now(groups.writeStream.outputMode("update").foreachBatch(BatchFolders(f"{state}/groups")), f"{state}/log")
    updates = spark.read.parquet(f"{state}/groups")
    return (updates.groupBy("digest").agg(F.max_by("stays", "group_size").alias("stays"), F.max("group_size").alias("group_size"))
            .select("digest", "stays.place", "stays.doc_id", "group_size"))


def _contents_differ(arrivals: DataFrame, seen: DataFrame) -> DataFrame:
    """Digests of which two rows differ in their full content.

    Only rows that hit a digest are read again.  The least and the greatest
    content are equal exactly if all are, and are found before the last shuffle.
    """
    hits = arrivals.join(seen.where("group_size > 1").select("digest"), "digest")
    ends = hits.select("digest", squeezed().alias("content")).groupBy("digest").agg(
        F.min("content").alias("least"), F.max("content").alias("most"))
    return ends.where("least != most").select("digest")


def exact_duplicates(docs: DataFrame, digest_bits: int = 256) -> DataFrame:
    """``docs`` with ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row.

    Texts are equal if they are identical without white space; null counts as
    empty.  Of equal texts, the row with the most characters stays, then the one
    with the smallest ``doc_id`` (null last); of rows alike in both, one stays.
    Columns of ``docs`` with names of the result's own columns are replaced.
    ``digest_bits`` shortens the digest that the state keeps; as full contents
    are compared, the result is the same for any length.
    """
    if names := free_names(docs, ("digest", "place", "n_points", "content", "keep_place")):
        return exact_duplicates(docs.withColumnsRenamed(names), digest_bits).withColumnsRenamed({new: c for c, new in names.items()})
    spark = docs.sparkSession
    path = work_path(spark, "arrivals")
    full = F.sha2(squeezed(), 256)
    (docs.drop("keep_id", "group_size", "text_sha256", "kept")
     .withColumn("text_sha256", full)
     .withColumns({"digest": F.substring("text_sha256", 1, digest_bits // 4), "place": F.monotonically_increasing_id(),
                   "n_points": F.char_length(F.coalesce("text", F.lit("")))}).write.parquet(path))
    arrivals = spark.read.parquet(path)
    seen = stored(seen_digests(spark, path, work_path(spark, "seen")), "seen")
    differ = stored(_contents_differ(arrivals, seen), "differ")

    def with_group(rows: DataFrame, groups: DataFrame, key: str) -> DataFrame:
        return (rows.join(groups, key).withColumn("kept", F.col("place") == F.col("keep_place"))
                .select(*[c for c in docs.columns if c in rows.columns and c != "text_sha256"],
                        "keep_id", "group_size", "kept", "text_sha256"))

    same = seen.select("digest", F.col("place").alias("keep_place"), F.col("doc_id").alias("keep_id"), "group_size")
    if differ.isEmpty():
        return with_group(arrivals, same, "digest")
    apart = arrivals.join(differ, "digest", "left_semi").withColumn("content", squeezed())
    own = apart.groupBy("content").agg(F.min(_preferred()).alias("stays"), F.count("*").alias("group_size"))
    own = own.select("content", F.col("stays.place").alias("keep_place"), F.col("stays.doc_id").alias("keep_id"), "group_size")
    return with_group(arrivals, same.join(differ, "digest", "left_anti"), "digest").unionByName(with_group(apart, own, "content"))


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the document that stays of those with the same text."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return exact_duplicates(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")

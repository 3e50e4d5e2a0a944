"""File sinks: text, delimited, JSON, columnar, routed and packed layouts.

All writers take the target folder as an argument and write through the
DataFrame writer, so output is produced in parallel, one part file per task.
By default they refuse an existing target rather than replace it; pass
``mode="overwrite"`` (or ``"append"``) to opt in.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Text codecs the writers accept (Hadoop short names).
TEXT_CODECS = ("gzip", "bzip2", "deflate", "snappy", "lz4")


def write_text(df: DataFrame, col: str, path: str, codec: str | None = None,
               mode: str = "errorifexists") -> None:
    """One line per row from a string column."""
    w = df.select(F.col(col).alias("value")).write.mode(mode)
    if codec:
        w = w.option("compression", codec)
    w.text(path)


def write_json_lines(df: DataFrame, col: str, path: str, mode: str = "errorifexists") -> None:
    """Bulk-load files of ready-made JSON documents, one per line."""
    write_text(df, col, path, mode=mode)


def write_json(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """One JSON object per row."""
    df.write.mode(mode).json(path)


def write_delimited(df: DataFrame, path: str, sep: str = ",", header: bool = False,
                    mode: str = "errorifexists") -> None:
    df.write.mode(mode).option("sep", sep).option("header", header).csv(path)


def write_columnar(df: DataFrame, path: str, fmt: str = "parquet",
                   options: dict[str, str] | None = None, partition_by: Sequence[str] = (),
                   mode: str = "errorifexists") -> None:
    """Parquet or ORC; ORC accepts bloom-filter options such as
    ``orc.bloom.filter.columns``."""
    w = df.write.mode(mode).format(fmt).options(**(options or {}))
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)


def write_routed(df: DataFrame, route: Column | str, path: str, fmt: str = "parquet",
                 mode: str = "errorifexists") -> None:
    """Each row goes to the sub-folder ``route=<value>`` named by its route.

    Rows are clustered on the route first so each task writes few files; a route
    with very many rows is split over several tasks.
    """
    r = F.col(route) if isinstance(route, str) else route
    routed = df.withColumn("route", r).hint("rebalance", "route")
    routed.write.mode(mode).format(fmt).partitionBy("route").save(path)


def write_sorted_buckets(df: DataFrame, bucket: str, order: Sequence[Column], path: str,
                         fmt: str = "parquet", mode: str = "errorifexists") -> None:
    """One folder per bucket value; rows inside each folder sorted by ``order``.

    Range-partitioning on (bucket, order) spreads even a heavy bucket over
    several tasks; each task's part file is sorted, and part files of one
    bucket follow each other in order.
    """
    laid = df.repartitionByRange(F.col(bucket), *order).sortWithinPartitions(F.col(bucket), *order)
    laid.write.mode(mode).format(fmt).partitionBy(bucket).save(path)


def pack_small_files(spark, src: str, dst: str, root: str | None = None) -> None:
    """Pack every file under ``src`` into one columnar dataset of (path, content).

    Many small files become a few large Parquet files; paths are kept
    relative to ``root`` (default ``src``).
    """
    from emberline.sources.files import scan_whole_files

    packed = scan_whole_files(spark, src, binary=True, root=root or src)
    packed.write.parquet(dst)


def recompress(spark, src: str, dst: str, codec: str = "bzip2") -> None:
    """Rewrite the text files under ``src`` with another codec, lines unchanged.

    The input codec follows each file's extension.  The source path of every
    line is kept as the output folder ``source=<path>``.
    """
    from emberline.sources.files import scan_text

    if codec not in TEXT_CODECS:
        raise ValueError(f"codec must be one of {TEXT_CODECS}")
    lines = scan_text(spark, src, root=src).withColumn(
        "source", F.regexp_replace("path", r"\.(gz|bz2|deflate|snappy|lz4)$", ""))
    (lines.hint("rebalance", "source").select("source", F.col("line").alias("value"))
     .write.option("compression", codec).partitionBy("source").text(dst))


def read_recompressed(spark, dst: str):
    """(path, line) rows of a dataset written by ``recompress``."""
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("value", T.StringType()), T.StructField("source", T.StringType())])
    return spark.read.schema(schema).text(dst).select(F.col("source").alias("path"),
                                                      F.col("value").alias("line"))


def bucket_by_mapping(key: Column | str, mapping: dict[str, int], default: int,
                      prefix: bool = True) -> Column:
    """Fixed bucket numbers by key value (or key prefix); other keys get ``default``."""
    k = F.col(key) if isinstance(key, str) else key
    expr = F.lit(default)
    for value, bucket in reversed(list(mapping.items())):
        cond = k.startswith(value) if prefix else (k == value)
        expr = F.when(cond, F.lit(bucket)).otherwise(expr)
    return expr.cast("int")


def preview(df: DataFrame, cols: list[str], prefix: str = "", suffix: str = "") -> DataFrame:
    """Labelled one-line text per row, for console or log previews."""
    body = F.concat_ws(",", *[F.col(c).cast("string") for c in cols])
    return df.select(F.concat(F.lit(prefix), body, F.lit(suffix)).alias("line"))

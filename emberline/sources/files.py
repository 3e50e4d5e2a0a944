"""File sources: text, whole files, delimited, key/value, JSON, columnar,
sequence files, JDBC snapshots and file inventories.

Every reader takes its path as an argument and declares its schema where the
format allows, so no job infers types from data at run time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _relative(path_col: str, root: str):
    """Path of a file relative to ``root``, with a leading '/'."""
    prefix = root.rstrip("/")
    stripped = F.regexp_replace(F.col(path_col), r"^file:(//)?", "")
    return F.concat(F.lit("/"), F.regexp_replace(
        stripped, "^" + _regex_quote(prefix.replace("file://", "").replace("file:", "")) + "/?", ""))


def _regex_quote(text: str) -> str:
    special = set(r".^$*+?{}[]\|()")
    return "".join("\\" + ch if ch in special else ch for ch in text)


def scan_columnar(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Parquet or ORC (column pruning and filter pushdown reach the scan)."""
    return spark.read.format(fmt).load(path)


def scan_text(spark: SparkSession, paths: str | Sequence[str], root: str | None = None,
              recursive: bool = True) -> DataFrame:
    """One row per line with the file it came from (``path``, ``line``).

    Compressed files are decoded by their extension.  With ``root`` the path
    is given relative to it.
    """
    reader = spark.read.option("recursiveFileLookup", str(recursive).lower())
    df = reader.text(paths if isinstance(paths, str) else list(paths))
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    out = df.select(path.alias("path"), F.col("value").alias("line"))
    if root is not None:
        out = out.withColumn("path", _relative("path", root))
    return out


def scan_whole_files(spark: SparkSession, path: str, binary: bool = True,
                     root: str | None = None) -> DataFrame:
    """One (path, content) row per file; bytes with ``binary``, else text."""
    if binary:
        df = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
              .select("path", "content"))
    else:
        df = (spark.read.option("wholetext", "true").option("recursiveFileLookup", "true").text(path)
              .select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("content")))
    if root is not None:
        df = df.withColumn("path", _relative("path", root))
    return df


def file_inventory(spark: SparkSession, root: str, exclude: str | None = None) -> DataFrame:
    """Path (relative to ``root``), size and modification time of every file under
    ``root``, without paths that wholly match ``exclude``.

    File contents are never read: the listing comes from the binary-file
    source with its ``content`` column pruned.
    """
    listing = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
               .select(_relative("path", root).alias("path"), F.col("length").alias("size"),
                       F.col("modificationTime").alias("modified")))
    if exclude:
        listing = listing.where(~F.col("path").rlike("^(?:" + exclude + ")$"))
    return listing


def scan_delimited(spark: SparkSession, path: str, schema: T.StructType | str, sep: str = ",",
                   header: bool = False, nulls: str | None = None,
                   bad_rows: str = "DROPMALFORMED") -> DataFrame:
    """Typed rows from delimited text with a declared schema; ``nulls`` is the
    text that stands for NULL."""
    reader = spark.read.schema(schema).option("sep", sep).option("header", header).option("mode", bad_rows)
    if nulls is not None:
        reader = reader.option("nullValue", nulls)
    return reader.csv(path)


def split_key_value(lines: DataFrame, sep: str = "\t", col: str = "line") -> DataFrame:
    """Split each line at its first separator into ``key`` and ``value``
    (value NULL when there is no separator)."""
    parts = F.split(F.col(col), _regex_quote(sep), 2)
    return lines.select(F.get(parts, 0).alias("key"), F.get(parts, 1).alias("value"))


def scan_key_value(spark: SparkSession, path: str, sep: str = "\t") -> DataFrame:
    return split_key_value(scan_text(spark, path), sep)


def scan_json(spark: SparkSession, path: str, schema: T.StructType | str | None = None,
              on_error: str = "DROPMALFORMED") -> DataFrame:
    """JSON lines; unparsable lines are skipped by default.  A schema should be
    given for production jobs (inference reads the data twice)."""
    reader = spark.read.option("mode", on_error)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def scan_sequence_file(spark: SparkSession, path: str) -> DataFrame:
    """Binary key/value container files as a (key, value) table."""
    rdd = spark.sparkContext.sequenceFile(path)
    return rdd.toDF(["key", "value"])


def scan_jdbc(spark: SparkSession, url: str, table: str, column: str | None = None,
              lower: int | None = None, upper: int | None = None, partitions: int = 8,
              properties: dict[str, str] | None = None) -> DataFrame:
    """Snapshot of a database table, read in ``partitions`` ranges of ``column``."""
    if column is None:
        return spark.read.jdbc(url, table, properties=properties or {})
    return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=properties or {})


def stream_files(spark: SparkSession, path: str, schema: T.StructType | str, fmt: str = "parquet",
                 pattern: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Resumable ingest of files as they land in ``path``.

    Only names matching ``pattern`` (default ``*.<fmt>``) are read, so files
    still being written under another name (for example ``*.tmp``) are
    skipped.  Files must not change once they match.
    """
    reader = (spark.readStream.schema(schema).format(fmt)
              .option("pathGlobFilter", pattern or f"*.{fmt}")
              .option("recursiveFileLookup", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)

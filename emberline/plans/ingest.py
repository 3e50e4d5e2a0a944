"""Ingest and file-maintenance jobs over landed files.

* clickstream text lines into a typed table with a quarantine for bad lines;
* a resumable stream of landed sensor files into a table;
* an inventory of landed files, packing of small files and re-compression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emberline.functions.ids import MISSING_ID, MISSING_TEXT
from emberline.functions.time import ACTION_TIME_FORMAT, parse_utc
from emberline.sinks.files import pack_small_files, read_recompressed, recompress, write_text
from emberline.sources.files import file_inventory, stream_files
from emberline.streaming.sinks import run_available_now

# Field separator of clickstream log lines and the number of fields per line.
ACTION_SEPARATOR = "_"
ACTION_FIELDS = 13

ID_FIELDS = {1: "user_id", 3: "page_id", 6: "click_category_id", 7: "click_product_id", 12: "city_id"}
LIST_FIELDS = {8: "order_category_ids", 9: "order_product_ids", 10: "pay_category_ids",
               11: "pay_product_ids"}

SENSOR_SCHEMA = T.StructType([
    T.StructField("sensor_id", T.StringType()), T.StructField("ts", T.LongType()),
    T.StructField("temperature", T.DoubleType()), T.StructField("recv_ms", T.LongType())])


def _strict_list(text: Column) -> tuple[Column, Column]:
    """(array, ok): a comma-joined id list parsed strictly; 'null' gives NULL."""
    pieces = F.split(text, ",", -1)
    ints = F.transform(pieces, lambda p: F.when(F.trim(p).rlike("^[+-]?[0-9]+$"),
                                                F.trim(p).try_cast("bigint")))
    is_null = text == F.lit(MISSING_TEXT)
    ok = is_null | F.forall(ints, lambda x: x.isNotNull())
    return F.when(~is_null, ints), ok


def parse_action_lines(lines: DataFrame, col: str = "value") -> DataFrame:
    """Typed clickstream rows plus ``ok``; a line is ok with exactly 13 fields,
    integer ids and lists, and parsable date and time."""
    f = F.split(F.col(col), ACTION_SEPARATOR, -1)
    checks = [F.size(f) == ACTION_FIELDS]
    out: dict[str, Column] = {}
    day = F.try_to_date(F.get(f, 0), "yyyy-MM-dd")
    out["date"] = day
    checks.append(day.isNotNull())
    out["session_id"] = F.get(f, 2)
    t = parse_utc(F.get(f, 4), ACTION_TIME_FORMAT)
    out["action_time"] = t
    checks.append(t.isNotNull())
    kw = F.get(f, 5)
    out["search_keyword"] = F.when(kw != F.lit(MISSING_TEXT), kw)
    for i, name in ID_FIELDS.items():
        raw = F.get(f, i)
        v = F.when(raw.rlike("^[+-]?[0-9]+$"), raw.try_cast("bigint"))
        checks.append(v.isNotNull())
        out[name] = F.when(v != F.lit(MISSING_ID), v)
    for i, name in LIST_FIELDS.items():
        arr, ok = _strict_list(F.get(f, i))
        out[name] = arr
        checks.append(ok)
    good = checks[0]
    for c in checks[1:]:
        good = good & F.coalesce(c, F.lit(False))
    order = ["date", "user_id", "session_id", "page_id", "action_time", "search_keyword",
             "click_category_id", "click_product_id", "order_category_ids", "order_product_ids",
             "pay_category_ids", "pay_product_ids", "city_id"]
    return lines.select(F.col(col).alias("line"), *[out[n].alias(n) for n in order],
                        F.coalesce(good, F.lit(False)).alias("ok"))


def ingest_action_text(spark: SparkSession, src: str, out: str, quarantine: str) -> None:
    """Read clickstream text files (declared schema: one string per line), write
    the typed rows as Parquet and the bad lines as text to ``quarantine``."""
    lines = spark.read.schema("value string").text(src)
    parsed = parse_action_lines(lines)
    parsed.where(F.col("ok")).drop("line", "ok").write.parquet(out)
    write_text(parsed.where(~F.col("ok")), "line", quarantine)


def ingest_sensor_files(spark: SparkSession, src: str, target: str, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> None:
    """Stream landed sensor files (Parquet, declared schema) into a Parquet table.

    Progress lives in ``checkpoint`` and the file sink commits each batch in
    its log, so a stopped job restarts where it left off with nothing lost or
    doubled.  Files not named ``*.parquet`` (such as ``*.tmp``) are ignored.
    """
    stream = stream_files(spark, src, SENSOR_SCHEMA, "parquet",
                          max_files_per_trigger=max_files_per_trigger)
    writer = stream.writeStream.format("parquet").option("path", target)
    run_available_now(writer, checkpoint)


def read_ingested_sensors(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(SENSOR_SCHEMA).parquet(target)


__all__ = ["parse_action_lines", "ingest_action_text", "ingest_sensor_files", "read_ingested_sensors",
           "file_inventory", "pack_small_files", "recompress", "read_recompressed"]

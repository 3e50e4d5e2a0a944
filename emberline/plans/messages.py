"""Message-log jobs over ``message_log`` (topic, partition, offset, key, value, timestamp).

Offline, a topic is a table in the broker's record schema; the same
functions apply to a Kafka source DataFrame once its value is cast to text.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.functions.json_fields import MARKETING_SCHEMA, parse_json
from emberline.operators.joins import lookup_join
from emberline.operators.windows import sequence_positions
from emberline.sources.tables import read_table

MARKETING_TOPIC = "mkt_behavior"
APP_LOG_TOPIC = "app_log"
# Marker that application log lines carry and the cleaning job removes.
LOG_MARKER = ">>>"
# Channels chosen by the class of a log event body.
EVENT_CHANNELS = {"letter": "c1", "number": "c2"}
OTHER_EVENT_CHANNEL = "c3"


def topic(records: DataFrame, name: str) -> DataFrame:
    return records.where(F.col("topic") == name)


def marketing_events(records: DataFrame) -> DataFrame:
    """Marketing records with parsed fields; values that aren't one JSON object give NULL."""
    alone = F.size(F.from_json(F.concat(F.lit("["), "value", F.lit("]")), f"array<struct<{MARKETING_SCHEMA}>>")) == 1
    parsed = F.when(alone, parse_json("value", MARKETING_SCHEMA))
    return topic(records, MARKETING_TOPIC).select("partition", "offset", "key", "value",
                                                  parsed.alias("e"))


def _valid_marketing(records: DataFrame) -> DataFrame:
    ev = marketing_events(records)
    fields = F.try_parse_json("value")

    def is_text(field: str) -> Column:
        return F.schema_of_variant(F.try_variant_get(fields, f"$.{field}", "variant")) == "STRING"

    return ev.where(F.col("e").isNotNull() & is_text("behavior") & is_text("channel")).select(
        F.col("e.channel").alias("channel"), F.col("e.behavior").alias("behavior"))


def marketing_counts(records: DataFrame) -> DataFrame:
    """Events per (channel, behaviour) and per behaviour (channel NULL), in one pass."""
    agg = _valid_marketing(records).rollup("behavior", "channel").agg(
        F.count(F.lit(1)).alias("events"), F.grouping_id().alias("gid"))
    return agg.where(F.col("gid") < 3).select("channel", "behavior", "events")


def channel_behavior_grid(records: DataFrame) -> DataFrame:
    """Every seen channel with every seen behaviour, zero where a pair never occurs.

    The distinct channels and behaviours are few; their product is what is asked.
    """
    counts = _valid_marketing(records).groupBy("channel", "behavior").agg(F.count(F.lit(1)).alias("events"))
    grid = counts.select("channel").distinct().crossJoin(counts.select("behavior").distinct())
    return grid.join(counts, ["channel", "behavior"], "left").select(
        "channel", "behavior", F.coalesce("events", F.lit(0)).alias("events"))


def marketing_json_filter(records: DataFrame, behavior: str = "install") -> DataFrame:
    """Decode marketing events, keep one behaviour, and encode them as JSON again."""
    ev = marketing_events(records).where(F.col("e.behavior") == behavior)
    return ev.select("partition", "offset", F.to_json("e", {"ignoreNullFields": "false"}).alias("value"))


def publish(records: DataFrame, partitions: int = 4, key: Column | None = None,
            partition: Column | None = None, block: int = 1 << 16) -> DataFrame:
    """Lay records out as a new topic: explicit partition, else key hash, else round robin.

    Offsets are 0-based and consecutive per partition, in source order
    (topic, partition, offset); positions are computed in blocks of the
    source offsets, so no task numbers a whole partition.
    """
    src_order = [F.col("topic").asc(), F.col("partition").asc(), F.col("offset").asc()]
    src_block = F.struct("topic", "partition", F.floor(F.col("offset") / block))
    df = records.withColumn("__key", key if key is not None else F.col("key"))
    if partition is not None:
        df = df.withColumn("__explicit", partition)
    else:
        df = df.withColumn("__explicit", F.lit(None).cast("int"))
    keyless = df.where(F.col("__explicit").isNull() & F.col("__key").isNull())
    keyless = sequence_positions(keyless, keys=[], order=src_order, bucket=src_block, out="__rr")
    keyed = df.where(F.col("__explicit").isNotNull() | F.col("__key").isNotNull()).withColumn(
        "__rr", F.lit(None).cast("bigint"))
    laid = keyed.unionByName(keyless).withColumn(
        "__out",
        F.coalesce(F.col("__explicit"),
                   F.when(F.col("__key").isNotNull(), F.pmod(F.xxhash64("__key"), F.lit(partitions))),
                   F.pmod(F.col("__rr") - 1, F.lit(partitions))).cast("int"))
    numbered = sequence_positions(laid, keys=["__out"], order=src_order, bucket=src_block, out="__n")
    return numbered.select(F.col("__out").alias("partition"), (F.col("__n") - 1).alias("offset"),
                           F.col("__key").alias("key"), "value")


def replay(records: DataFrame, topics: Sequence[str] | None = None,
           start: str | Mapping[tuple[str, int], int] = "earliest") -> DataFrame:
    """Records of the chosen topics from a start position per partition.

    ``earliest`` reads everything, ``latest`` only what comes after the
    current end (nothing of the existing data), and a mapping gives a first
    offset per (topic, partition); partitions missing from it start at the
    earliest record.
    """
    df = records if topics is None else records.where(F.col("topic").isin(list(topics)))
    cols = ["topic", "partition", "offset", "key", "value", "timestamp"]
    if start == "earliest":
        return df.select(*cols)
    if start == "latest":
        ends = df.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("__start"))
    elif isinstance(start, Mapping):
        spark = records.sparkSession
        ends = spark.createDataFrame([(t, int(p), int(o)) for (t, p), o in start.items()],
                                     "topic string, partition int, __start bigint")
    else:
        raise ValueError("start must be 'earliest', 'latest' or a mapping")
    joined = lookup_join(df, ends, ["topic", "partition"], "left")
    return joined.where(F.col("__start").isNull() | (F.col("offset") >= F.col("__start"))).select(*cols)


def clean_marker(records: DataFrame, marker: str = LOG_MARKER) -> DataFrame:
    """Delete every occurrence of ``marker`` from app-log values, keeping the key."""
    return topic(records, APP_LOG_TOPIC).select(
        "partition", "offset", "key", F.replace(F.col("value"), F.lit(marker), F.lit("")).alias("value"))


def stamp(records: DataFrame) -> DataFrame:
    """Prefix each value with its epoch-millisecond timestamp and a hyphen."""
    return records.select("topic", "partition", "offset", "key",
                          F.concat(F.unix_millis("timestamp").cast("string"), F.lit("-"),
                                   F.col("value")).alias("value"))


def tag_events(records: DataFrame, static_headers: Mapping[str, str] | None = None) -> DataFrame:
    """App-log events as (body, headers): static headers, the key as 'host', and a
    'type' of 'letter' or 'number' from the body's first character (bounds included)."""
    statics = static_headers if static_headers is not None else {"source": APP_LOG_TOPIC}
    first = F.substring(F.col("value"), 1, 1)
    kind = F.when(first.rlike("^[A-Za-z]$"), "letter").when(first.rlike("^[0-9]$"), "number")
    entries = [F.struct(F.lit(k).alias("key"), F.lit(v).alias("value")) for k, v in statics.items()]
    entries.append(F.when(F.col("key").isNotNull(),
                          F.struct(F.lit("host").alias("key"), F.col("key").alias("value"))))
    entries.append(F.when(kind.isNotNull(), F.struct(F.lit("type").alias("key"), kind.alias("value"))))
    headers = F.map_from_entries(F.filter(F.array(*entries), lambda e: e.isNotNull()))
    return topic(records, APP_LOG_TOPIC).select("partition", "offset",
                                                F.col("value").alias("body"),
                                                headers.alias("headers"))


def multiplex(events: DataFrame, header: str = "type", mapping: Mapping[str, str] | None = None,
              default: str = OTHER_EVENT_CHANNEL) -> DataFrame:
    """Choose one channel per event by a header value."""
    mapping = mapping if mapping is not None else EVENT_CHANNELS
    chooser = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    value = F.try_element_at(F.col("headers"), F.lit(header))
    channel = F.coalesce(F.try_element_at(chooser, value), F.lit(default))
    return events.withColumn("channel", channel)


def fan_out(events: DataFrame, channels: Sequence[str], mode: str = "replicate") -> DataFrame:
    """Copy each event to every channel, or spread events over the channels."""
    if mode == "replicate":
        return events.withColumn("channel", F.explode(F.array(*[F.lit(c) for c in channels])))
    if mode == "balance":
        pick = F.pmod(F.xxhash64("partition", "offset"), F.lit(len(channels)))
        return events.withColumn("channel", F.array(*[F.lit(c) for c in channels])[pick])
    raise ValueError("mode must be 'replicate' or 'balance'")


# ---------------------------------------------------------------------------
# Reports over a folder of tables


def _records(spark, root):
    return read_table(spark, root, "message_log")


def marketing_channel_counts(spark: SparkSession, root: str) -> DataFrame:
    return marketing_counts(_records(spark, root))


def channel_behavior_grid_report(spark: SparkSession, root: str) -> DataFrame:
    return channel_behavior_grid(_records(spark, root))


def marketing_json_filter_report(spark: SparkSession, root: str) -> DataFrame:
    return marketing_json_filter(_records(spark, root))


def message_publish(spark: SparkSession, root: str) -> DataFrame:
    records = topic(_records(spark, root), MARKETING_TOPIC)
    user = F.get_json_object("value", "$.userId")
    return publish(records, 4, key=user)


def message_replay(spark: SparkSession, root: str, topics: Sequence[str] | None = None,
                   start: str | Mapping[tuple[str, int], int] = "earliest") -> DataFrame:
    return replay(_records(spark, root), topics, start)


def clean_marker_messages(spark: SparkSession, root: str) -> DataFrame:
    return clean_marker(_records(spark, root))


def stamp_messages(spark: SparkSession, root: str) -> DataFrame:
    return stamp(_records(spark, root))


def log_event_routing(spark: SparkSession, root: str) -> DataFrame:
    return multiplex(tag_events(_records(spark, root)))


# ---------------------------------------------------------------------------
# Independent SQL (DuckDB) used as test oracles

_MKT_SQL = """
WITH m AS (
  SELECT partition, "offset", value,
         CASE WHEN json_valid(value) THEN json_extract_string(value, '$.behavior') END AS behavior,
         CASE WHEN json_valid(value) THEN json_extract_string(value, '$.channel') END AS channel
  FROM message_log WHERE topic = 'mkt_behavior'),
v AS (SELECT * FROM m WHERE behavior IS NOT NULL AND channel IS NOT NULL)
"""

MARKETING_CHANNEL_COUNTS_SQL = _MKT_SQL + """
SELECT channel, behavior, count(*)::BIGINT AS events FROM v GROUP BY ALL
UNION ALL
SELECT NULL, behavior, count(*)::BIGINT FROM v GROUP BY behavior
"""

CHANNEL_BEHAVIOR_GRID_SQL = _MKT_SQL + """,
c AS (SELECT DISTINCT channel FROM v), b AS (SELECT DISTINCT behavior FROM v),
n AS (SELECT channel, behavior, count(*) AS k FROM v GROUP BY ALL)
SELECT c.channel, b.behavior, coalesce(n.k, 0)::BIGINT AS events
FROM c CROSS JOIN b LEFT JOIN n ON n.channel = c.channel AND n.behavior = b.behavior
"""

CLEAN_MARKER_MESSAGES_SQL = """
SELECT partition, "offset", key, replace(value, '>>>', '') AS value FROM message_log WHERE topic = 'app_log'
"""

STAMP_MESSAGES_SQL = """
SELECT topic, partition, "offset", key, CAST(epoch_ms("timestamp") AS VARCHAR) || '-' || value AS value
FROM message_log
"""

MESSAGE_REPLAY_SQL = """
SELECT topic, partition, "offset", key, value, "timestamp" FROM message_log
"""

LOG_EVENT_ROUTING_SQL = """
WITH e AS (
  SELECT partition, "offset", key, value AS body,
         CASE WHEN regexp_full_match(substr(value, 1, 1), '[A-Za-z]') THEN 'letter'
              WHEN regexp_full_match(substr(value, 1, 1), '[0-9]') THEN 'number' END AS kind
  FROM message_log WHERE topic = 'app_log')
SELECT partition, "offset", body,
       map_from_entries(list_filter([{'k': 'source', 'v': 'app_log'},
                                     CASE WHEN key IS NOT NULL THEN {'k': 'host', 'v': key} END,
                                     CASE WHEN kind IS NOT NULL THEN {'k': 'type', 'v': kind} END],
                                    lambda x: x IS NOT NULL)) AS headers,
       CASE kind WHEN 'letter' THEN 'c1' WHEN 'number' THEN 'c2' ELSE 'c3' END AS channel
FROM e
"""

"""Jobs over ``landed_lines``: lines of landed text files with path and offset.

Three file families share the table: web-server access logs under
``/landing/access/``, tab-separated phone traffic under ``/landing/flow/`` and
fixed-width weather records under ``/landing/ncdc/``.  Repeated lines (the
same path and offset landed twice) are kept and counted, as the files hold them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from emberline.functions.fixed_width import extract_fixed_width
from emberline.functions.text import strip_trailing
from emberline.functions.time import ACCESS_LOG_TIME_FORMAT, parse_utc, utc_date, utc_hour
from emberline.operators.windows import stored_ranks
from emberline.session import work_path
from emberline.sinks.files import write_json, write_routed, write_sorted_buckets, write_text
from emberline.sources.tables import from_rows, read_table

ACCESS_PREFIX = "/landing/access/"
FLOW_PREFIX = "/landing/flow/"
WEATHER_PREFIX = "/landing/ncdc/"

# Phone-number prefixes and their buckets; every other number goes to bucket 4.
PHONE_PREFIX_BUCKETS = {"136": 0, "137": 1, "138": 2, "139": 3}
OTHER_PHONE_BUCKET = 4

# Quality digits accepted for weather readings, and the missing-reading value.
WEATHER_GOOD_QUALITY = ["0", "1", "4", "5", "9"]
WEATHER_MISSING = 9999


def family(lines: DataFrame, prefix: str) -> DataFrame:
    return lines.where(F.col("path").startswith(prefix))


def access_fields(line: Column | str = "line") -> Column:
    """Fields of an access line: trailing blanks removed, split on single spaces,
    interior empty fields kept."""
    return F.split(strip_trailing(line, " "), " ", -1)


def _field(i: int) -> Column:
    return F.get(F.col("f"), i)


def parse_access_lines(lines: DataFrame) -> DataFrame:
    """Access lines with their eight parsed fields and a validity flag.

    A line has fields only with more than 11 of them; it is valid when it has
    fields and an integer status below 400.
    """
    base = family(lines, ACCESS_PREFIX).withColumn("f", access_fields()).withColumn("nf", F.size("f"))
    full = F.col("nf") > 11
    agent = F.when(F.col("nf") > 12, F.concat_ws(" ", _field(11), _field(12))).otherwise(_field(11))
    status = F.when(full, _field(8))
    return base.select(
        "path", "byte_offset", "line",
        F.when(full, _field(0)).alias("remote_addr"),
        F.when(full, _field(1)).alias("remote_user"),
        F.when(full, F.substring(_field(3), 2, 1 << 30)).alias("time_local"),
        F.when(full, _field(6)).alias("request"),
        status.alias("status"),
        F.when(full, _field(9)).alias("body_bytes"),
        F.when(full, _field(10)).alias("referrer"),
        F.when(full, agent).alias("user_agent"),
        F.coalesce(full & (status.try_cast("int") < 400), F.lit(False)).alias("valid"))


def clean_access_log(lines: DataFrame, valid_target: str | None = None) -> tuple[DataFrame, dict]:
    """Parse and validate access lines, write the valid raw lines as text and
    return (parsed lines, {'valid': n, 'invalid': m}) counted during the write."""
    parsed = parse_access_lines(lines)
    obs = Observation("access_log_etl")
    counted = parsed.observe(obs, F.count_if(F.col("valid")).alias("valid"),
                             F.count_if(~F.col("valid")).alias("invalid"))
    if valid_target is None:
        counted.write.format("noop").mode("overwrite").save()
    else:
        write_text(counted.where(F.col("valid")), "line", valid_target)
    return parsed, dict(obs.get)


def drop_short_lines(lines: DataFrame, min_fields: int = 12) -> tuple[DataFrame, Observation]:
    """Keep access lines with at least ``min_fields`` fields.

    Returns the kept lines and an observation whose ``get`` holds the kept
    and dropped counts once an action has run.
    """
    tagged = family(lines, ACCESS_PREFIX).withColumn(
        "keep", F.size(access_fields()) >= min_fields)
    obs = Observation("drop_short_lines")
    counted = tagged.observe(obs, F.count_if(F.col("keep")).alias("kept"),
                             F.count_if(~F.col("keep")).alias("dropped"))
    kept = counted.where(F.col("keep")).select("path", "byte_offset", "line")
    return kept, obs


def _request_times(lines: DataFrame) -> DataFrame:
    f = F.split(F.col("line"), " ", -1)
    raw = F.regexp_replace(F.get(f, 3), r"^\[", "")
    return (family(lines, ACCESS_PREFIX)
            .select("line", f.alias("f"), parse_utc(raw, ACCESS_LOG_TIME_FORMAT).alias("t"))
            .where(F.col("t").isNotNull()))


def hourly_hits(lines: DataFrame) -> DataFrame:
    return (_request_times(lines).groupBy(utc_hour("t").alias("hour"))
            .agg(F.count(F.lit(1)).alias("requests")))


def request_paths(lines: DataFrame, day: str | None = None) -> DataFrame:
    rows = _request_times(lines).where(F.size("f") >= 7).select(
        utc_date("t").alias("day"), F.get(F.col("f"), 6).alias("request_path"))
    if day is not None:
        rows = rows.where(F.col("day") == F.lit(day).cast("date"))
    return rows


def traffic_totals(lines: DataFrame) -> DataFrame:
    """Upload, download and total per phone from ragged tab-separated lines.

    The host field may be missing, so amounts are counted from the end.
    """
    f = F.split(F.col("line"), "\t", -1)
    up = F.try_element_at(f, F.lit(-3))
    down = F.try_element_at(f, F.lit(-2))
    parsed = family(lines, FLOW_PREFIX).select(
        F.get(f, 1).alias("phone"), F.size(f).alias("nf"),
        F.when(up.rlike("^[0-9]+$"), up.try_cast("bigint")).alias("up"),
        F.when(down.rlike("^[0-9]+$"), down.try_cast("bigint")).alias("down"))
    good = parsed.where((F.col("nf") >= 6) & F.col("up").isNotNull() & F.col("down").isNotNull())
    return good.groupBy("phone").agg(F.sum("up").alias("up"), F.sum("down").alias("down"),
                                     F.sum(F.col("up") + F.col("down")).alias("total"))


def phone_bucket(phone: Column | str = "phone") -> Column:
    c = F.col(phone) if isinstance(phone, str) else phone
    expr = F.lit(OTHER_PHONE_BUCKET)
    for prefix, bucket in reversed(list(PHONE_PREFIX_BUCKETS.items())):
        expr = F.when(c.startswith(prefix), F.lit(bucket)).otherwise(expr)
    return expr.cast("int")


def traffic_buckets(lines: DataFrame) -> DataFrame:
    """Totals per phone with prefix bucket and rank by total descending in the bucket.

    The totals are computed once and ranked in equal ranges.
    """
    totals = traffic_totals(lines).withColumn("bucket", phone_bucket())
    ranked = stored_ranks(totals, keys=["bucket"], order=[F.col("total").desc(), F.col("phone").asc()])
    return ranked.select("phone", "up", "down", "total", "bucket", F.col("rank").cast("int"))


def weather_readings(lines: DataFrame) -> DataFrame:
    layout = [("year", 15, 19, "int"), ("temperature", 87, 92, "int"), ("quality", 92, 93, "string")]
    rows = family(lines, WEATHER_PREFIX).where(F.length("line") >= 93)
    return extract_fixed_width(rows, "line", layout)


def max_temperature(lines: DataFrame) -> DataFrame:
    r = weather_readings(lines)
    good = r.where(F.col("year").isNotNull() & F.col("temperature").isNotNull()
                   & (F.col("temperature") != WEATHER_MISSING)
                   & F.col("quality").isin(WEATHER_GOOD_QUALITY))
    return good.groupBy("year").agg(F.max("temperature").alias("max_temperature"))


def grep(lines: DataFrame, needle: str = "/checkout", mode: str = "contains") -> DataFrame:
    """Lines containing ``needle`` (or starting with it), case-sensitive."""
    if mode == "contains":
        cond = F.col("line").contains(needle)
    elif mode == "prefix":
        cond = F.col("line").startswith(needle)
    else:
        raise ValueError("mode must be 'contains' or 'prefix'")
    return lines.where(cond).select("path", "byte_offset", "line")


def route_access_lines(lines: DataFrame) -> DataFrame:
    route = F.when(F.col("line").contains("shop.example.com"), "shop").otherwise("other")
    return family(lines, ACCESS_PREFIX).select("path", "byte_offset", "line", route.alias("route"))


# ---------------------------------------------------------------------------
# Reports over a folder of tables


def _lines(spark, root):
    return read_table(spark, root, "landed_lines")


def access_lines_routed(spark: SparkSession, root: str) -> DataFrame:
    """Write each route to its own folder and return the routed lines read back."""
    target = work_path(spark, "access_routes")
    write_routed(route_access_lines(_lines(spark, root)), "route", target)
    return spark.read.parquet(target).select("path", "byte_offset", "line", "route")


def write_counters(spark: SparkSession, counters: dict[str, int], target: str) -> None:
    """Write counters as a table of ``(counter, lines)`` in JSON lines."""
    write_json(from_rows(spark, sorted(counters.items()), "counter string, lines bigint", 1), target)


def access_log_etl(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Parsed lines; ``<target>/valid`` gets the valid lines as text and ``<target>/counters`` both counts."""
    target = target or work_path(spark, "access_log")
    parsed, counters = clean_access_log(_lines(spark, root), f"{target}/valid")
    write_counters(spark, counters, f"{target}/counters")
    return parsed


def drop_short_lines_report(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The long lines, as written to ``<target>/kept``; ``<target>/counters`` gets the kept and dropped counts."""
    target = target or work_path(spark, "long_lines")
    kept, seen = drop_short_lines(_lines(spark, root))
    kept.write.parquet(f"{target}/kept")
    write_counters(spark, seen.get, f"{target}/counters")
    return spark.read.parquet(f"{target}/kept")


def hourly_request_counts(spark: SparkSession, root: str) -> DataFrame:
    return hourly_hits(_lines(spark, root))


def request_paths_by_day(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    return request_paths(_lines(spark, root), day)


def phone_traffic_totals(spark: SparkSession, root: str) -> DataFrame:
    return traffic_totals(_lines(spark, root))


def phone_traffic_prefix_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Write one folder per bucket sorted by total, and return the ranked totals."""
    ranked = traffic_buckets(_lines(spark, root))
    write_sorted_buckets(ranked, "bucket", [F.col("total").desc(), F.col("phone").asc()],
                         work_path(spark, "phone_buckets"))
    return ranked


def yearly_max_temperature(spark: SparkSession, root: str) -> DataFrame:
    return max_temperature(_lines(spark, root))


def grep_lines(spark: SparkSession, root: str, needle: str = "/checkout",
               mode: str = "contains") -> DataFrame:
    return grep(_lines(spark, root), needle, mode)


# ---------------------------------------------------------------------------
# Independent SQL (DuckDB) used as test oracles

_ACCESS_SPLIT_SQL = """
WITH a AS (
  SELECT path, byte_offset, line, string_split(regexp_replace(line, ' +$', ''), ' ') AS f
  FROM landed_lines WHERE starts_with(path, '/landing/access/'))
"""

ACCESS_LOG_ETL_SQL = _ACCESS_SPLIT_SQL + """
SELECT path, byte_offset, line,
       CASE WHEN len(f) > 11 THEN f[1] END AS remote_addr,
       CASE WHEN len(f) > 11 THEN f[2] END AS remote_user,
       CASE WHEN len(f) > 11 THEN substr(f[4], 2) END AS time_local,
       CASE WHEN len(f) > 11 THEN f[7] END AS request,
       CASE WHEN len(f) > 11 THEN f[9] END AS status,
       CASE WHEN len(f) > 11 THEN f[10] END AS body_bytes,
       CASE WHEN len(f) > 11 THEN f[11] END AS referrer,
       CASE WHEN len(f) > 12 THEN f[12] || ' ' || f[13] WHEN len(f) > 11 THEN f[12] END AS user_agent,
       coalesce(len(f) > 11 AND TRY_CAST(f[9] AS INTEGER) < 400, false) AS valid
FROM a
"""

DROP_SHORT_LINES_SQL = _ACCESS_SPLIT_SQL + """
SELECT path, byte_offset, line FROM a WHERE len(f) > 11
"""

_REQUEST_TIMES_SQL = """
WITH a AS (
  SELECT string_split(line, ' ') AS f,
         CASE WHEN regexp_full_match(regexp_replace(string_split(line, ' ')[4], '^\\[', ''),
                                     '[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(regexp_replace(string_split(line, ' ')[4], '^\\[', ''), '%d/%m/%Y:%H:%M:%S')
         END AS t
  FROM landed_lines WHERE starts_with(path, '/landing/access/'))
"""

HOURLY_REQUEST_COUNTS_SQL = _REQUEST_TIMES_SQL + """
SELECT strftime(t, '%H') AS hour, count(*)::BIGINT AS requests FROM a WHERE t IS NOT NULL GROUP BY ALL
"""

REQUEST_PATHS_BY_DAY_SQL = _REQUEST_TIMES_SQL + """
SELECT CAST(t AS DATE) AS day, f[7] AS request_path FROM a WHERE t IS NOT NULL AND len(f) >= 7
"""

_TRAFFIC_SQL = """
WITH a AS (
  SELECT string_split(line, chr(9)) AS f FROM landed_lines WHERE starts_with(path, '/landing/flow/')),
b AS (
  SELECT f[2] AS phone,
         CASE WHEN regexp_full_match(f[len(f) - 2], '[0-9]+') THEN TRY_CAST(f[len(f) - 2] AS BIGINT) END AS up,
         CASE WHEN regexp_full_match(f[len(f) - 1], '[0-9]+') THEN TRY_CAST(f[len(f) - 1] AS BIGINT) END AS down
  FROM a WHERE len(f) >= 6),
t AS (
  SELECT phone, sum(up)::BIGINT AS up, sum(down)::BIGINT AS down, sum(up + down)::BIGINT AS total
  FROM b WHERE up IS NOT NULL AND down IS NOT NULL GROUP BY phone)
"""

PHONE_TRAFFIC_TOTALS_SQL = _TRAFFIC_SQL + "SELECT phone, up, down, total FROM t"

PHONE_TRAFFIC_PREFIX_BUCKETS_SQL = _TRAFFIC_SQL + """,
k AS (
  SELECT *, CAST(CASE WHEN starts_with(phone, '136') THEN 0 WHEN starts_with(phone, '137') THEN 1
                      WHEN starts_with(phone, '138') THEN 2 WHEN starts_with(phone, '139') THEN 3
                      ELSE 4 END AS INTEGER) AS bucket FROM t)
SELECT phone, up, down, total, bucket,
       CAST(row_number() OVER (PARTITION BY bucket ORDER BY total DESC, phone) AS INTEGER) AS rank
FROM k
"""

YEARLY_MAX_TEMPERATURE_SQL = """
WITH r AS (
  SELECT TRY_CAST(substr(line, 16, 4) AS INTEGER) AS year,
         TRY_CAST(substr(line, 88, 5) AS INTEGER) AS temperature, substr(line, 93, 1) AS quality
  FROM landed_lines WHERE starts_with(path, '/landing/ncdc/') AND length(line) >= 93)
SELECT year, max(temperature) AS max_temperature FROM r
WHERE year IS NOT NULL AND temperature IS NOT NULL AND temperature <> 9999
  AND quality IN ('0', '1', '4', '5', '9')
GROUP BY year
"""

GREP_LINES_SQL = """
SELECT path, byte_offset, line FROM landed_lines WHERE contains(line, '/checkout')
"""

ACCESS_LINES_ROUTED_SQL = """
SELECT path, byte_offset, line,
       CASE WHEN contains(line, 'shop.example.com') THEN 'shop' ELSE 'other' END AS route
FROM landed_lines WHERE starts_with(path, '/landing/access/')
"""

import pytest

from emberline.plans import weblogs as wl
from tests.oracle import assert_matches_sql

ORACLES = {
    "access_log_etl": (wl.access_log_etl, wl.ACCESS_LOG_ETL_SQL),
    "drop_short_lines": (wl.drop_short_lines_report, wl.DROP_SHORT_LINES_SQL),
    "hourly_request_counts": (wl.hourly_request_counts, wl.HOURLY_REQUEST_COUNTS_SQL),
    "request_paths_by_day": (wl.request_paths_by_day, wl.REQUEST_PATHS_BY_DAY_SQL),
    "phone_traffic_totals": (wl.phone_traffic_totals, wl.PHONE_TRAFFIC_TOTALS_SQL),
    "phone_traffic_prefix_buckets": (wl.phone_traffic_prefix_buckets, wl.PHONE_TRAFFIC_PREFIX_BUCKETS_SQL),
    "yearly_max_temperature": (wl.yearly_max_temperature, wl.YEARLY_MAX_TEMPERATURE_SQL),
    "grep_lines": (wl.grep_lines, wl.GREP_LINES_SQL),
    "access_lines_routed": (wl.access_lines_routed, wl.ACCESS_LINES_ROUTED_SQL),
}


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_sql(spark, sf001, name):
    job, sql = ORACLES[name]
    assert_matches_sql(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_odd_rows_match_sql(spark, odd, name):
    job, sql = ORACLES[name]
    assert_matches_sql(job(spark, odd), odd, sql)


def _lines(spark, rows):
    return spark.createDataFrame(rows, "path string, byte_offset bigint, line string")


def test_eleven_fields_and_trailing_blanks_are_dropped(spark):
    eleven = " ".join(str(i) for i in range(11)) + "  "
    twelve = " ".join(str(i) for i in range(12))
    df = _lines(spark, [("/landing/access/a.log", 0, eleven), ("/landing/access/a.log", 30, twelve)])
    kept, obs = wl.drop_short_lines(df)
    assert [r.line for r in kept.collect()] == [twelve]
    assert obs.get == {"kept": 1, "dropped": 1}


def test_etl_counts_and_bad_status(spark, scratch):
    ok = '1.2.3.4 - - [12/03/2026:14:16:29 +0000] "GET /a HTTP/1.1" 200 5 "r" "Mozilla/5.0 (X11)"'
    bad = ok.replace(" 200 ", " - ")
    df = _lines(spark, [("/landing/access/a.log", 0, ok), ("/landing/access/a.log", 1, bad),
                        ("/landing/access/a.log", 2, "")])
    parsed, counts = wl.clean_access_log(df, scratch + "/valid")
    assert counts == {"valid": 1, "invalid": 2}
    row = parsed.where("byte_offset = 0").first()
    assert row.user_agent == '"Mozilla/5.0 (X11)"' and row.time_local == "12/03/2026:14:16:29"
    assert [r.value for r in spark.read.text(scratch + "/valid").collect()] == [ok]


def test_traffic_amounts_counted_from_the_end(spark):
    df = _lines(spark, [("/landing/flow/p.txt", 0, "1\t13600000000\t1.1.1.1\thost\t10\t20\t200"),
                        ("/landing/flow/p.txt", 1, "2\t13600000000\t1.1.1.1\t5\t6\t200"),
                        ("/landing/flow/p.txt", 2, "3\t13900000000\t1.1.1.1\tx\t6\t200"),
                        ("/landing/flow/p.txt", 3, "4\t139")])
    got = {r.phone: (r.up, r.down, r.total) for r in wl.traffic_totals(df).collect()}
    assert got == {"13600000000": (15, 26, 41)}


@pytest.mark.parametrize("job, part, names", [(wl.access_log_etl, "valid", ["invalid", "valid"]),
                                              (wl.drop_short_lines_report, "kept", ["dropped", "kept"])])
def test_reports_write_their_counters(spark, sf0001, scratch, job, part, names):
    rows = job(spark, sf0001, scratch + "/out")
    counters = {r.counter: r.lines for r in spark.read.json(scratch + "/out/counters").collect()}
    good = rows.where("valid").count() if part == "valid" else rows.count()
    lines = spark.read.parquet(sf0001 + "/landed_lines.parquet").where("startswith(path, '/landing/access/')").count()
    assert counters == {names[0]: lines - good, names[1]: good}

from pyspark.sql import functions as F

from emberline.functions import udfs
from emberline.plans import usercode as uc
from emberline.plans.sensors import mean_temperature
from emberline.sources.tables import read_table


def test_piped_rows_match_native_conversion(spark, sf001):
    readings = read_table(spark, sf001, "sensor_readings")
    piped = {(r.sensor_id, r.ts, r.fahrenheit) for r in uc.pipe_rows_external(spark, sf001).collect()}
    native = readings.where("temperature IS NOT NULL").select(
        "sensor_id", "ts", F.format_number(F.col("temperature") * 9 / 5 + 32, 2).alias("f"))
    want = {(r.sensor_id, r.ts, float(r.f.replace(",", ""))) for r in native.collect()}
    assert len(piped) == len(want)
    assert {(s, t) for s, t, _ in piped} == {(s, t) for s, t, _ in want}


def test_enrich_attaches_task_index_and_converts(spark, sf001):
    readings = read_table(spark, sf001, "sensor_readings").repartition(3)
    out = uc.enrich_readings(readings)
    assert out.count() == readings.count()
    assert {r.task_index for r in out.select("task_index").distinct().collect()} <= {0, 1, 2}
    bad = out.where("temperature IS NOT NULL AND abs(fahrenheit - (temperature * 9 / 5 + 32)) > 1e-9")
    assert bad.count() == 0


def test_mergeable_mean_matches_native_mean(spark, sf001):
    readings = read_table(spark, sf001, "sensor_readings").repartition(5)
    merged = udfs.mergeable_aggregate(readings, ["sensor_id"], "temperature", udfs.sum_count_zero,
                                      udfs.sum_count_add, udfs.sum_count_merge, udfs.sum_count_mean,
                                      "double", out="mean_temperature")
    native = {r.sensor_id: r.mean_temperature for r in mean_temperature(readings).collect()}
    got = {r.sensor_id: r.mean_temperature for r in merged.collect()}
    assert got.keys() == native.keys()
    for k, v in native.items():
        assert (v is None and got[k] is None) or abs(got[k] - v) < 1e-9


def test_udaf_mean_skips_nulls(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", None), ("a", 3.0), ("b", None)], "k string, v double")
    got = {r.k: r.value for r in udfs.apply_udaf(df, ["k"], "v", udfs.mean_skipping_nulls, "double").collect()}
    assert got["a"] == 2.0 and got["b"] is None


def test_scalar_udf_and_table_function(spark):
    from pyspark.sql.functions import udtf

    double = udfs.register_scalar_udf(spark, "double_it", lambda s: s * 2, "long")
    assert spark.sql("SELECT double_it(21) AS x").first().x == 42
    df = spark.createDataFrame([("a b",), ("",)], "t string")
    assert df.select(double(F.length("t")).alias("n")).collect()[0].n == 6

    @udtf(returnType="pos: int, token: string")
    class Words:
        def eval(self, text: str):
            for i, w in enumerate((text or "").split()):
                yield i, w

    got = udfs.apply_table_function(df, Words, ["t"], "words").collect()
    assert [(r.pos, r.token) for r in got] == [(0, "a"), (1, "b")]

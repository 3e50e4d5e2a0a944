"""Round trips through the file sources and sinks, each in a fresh folder."""

import os

import pytest
from pyspark.sql import functions as F

from emberline.sinks import files as sk
from emberline.sources import files as src
from emberline.sources.tables import from_rows

SCHEMA = "id bigint, name string, score double"
ROWS = [(1, "Ann", 91.5), (2, "Bo", None), (3, "Cé", 91.5), (3, "Cé", 91.5)]


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_delimited_round_trip_with_null_text(spark, scratch):
    df = from_rows(spark, ROWS, SCHEMA, partitions=2)
    sk.write_delimited(df.fillna({"name": "null"}), scratch + "/csv", sep="|")
    back = src.scan_delimited(spark, scratch + "/csv", SCHEMA, sep="|", nulls="null")
    assert _rows(back) == _rows(df)


def test_json_round_trip_skips_malformed_lines(spark, scratch):
    df = from_rows(spark, ROWS, SCHEMA)
    sk.write_json(df, scratch + "/json")
    with open(os.path.join(scratch, "json", "part-bad.json"), "w") as fh:
        fh.write('{"id": 9, "name": "broken"\n')  # made-up truncated record for the test
    back = src.scan_json(spark, scratch + "/json", SCHEMA)
    assert _rows(back) == _rows(df)


def test_key_value_and_text_scans(spark, scratch):
    os.makedirs(scratch + "/kv")
    with open(scratch + "/kv/a.txt", "w") as fh:
        fh.write("k1\tv1\tmore\nk2\tv2\nk1\t\nnosep\n")
    kv = _rows(src.scan_key_value(spark, scratch + "/kv"))
    assert kv == [("k1", ""), ("k1", "v1\tmore"), ("k2", "v2"), ("nosep", None)]
    lines = src.scan_text(spark, scratch + "/kv", root=scratch + "/kv").collect()
    assert {r.path for r in lines} == {"/a.txt"} and len(lines) == 4


def test_sequence_file_round_trip(spark, scratch):
    spark.sparkContext.parallelize([("a", "1"), ("b", "2")]).saveAsSequenceFile(scratch + "/seq")
    assert _rows(src.scan_sequence_file(spark, scratch + "/seq")) == [("a", "1"), ("b", "2")]


def test_orc_with_bloom_filter_options(spark, scratch):
    df = from_rows(spark, ROWS, SCHEMA)
    sk.write_columnar(df, scratch + "/orc", "orc", {"orc.bloom.filter.columns": "name"})
    assert _rows(src.scan_columnar(spark, scratch + "/orc", "orc")) == _rows(df)


def test_routed_output_folders(spark, scratch):
    df = from_rows(spark, ROWS, SCHEMA)
    sk.write_routed(df, F.when(F.col("score") > 90, "high").otherwise("rest"), scratch + "/routed")
    assert sorted(os.listdir(scratch + "/routed"))[-2:] == ["route=high", "route=rest"]
    back = spark.read.parquet(scratch + "/routed")
    assert back.where("route = 'high'").count() == 3


@pytest.mark.parametrize("codec", ["gzip", "bzip2", "deflate", "lz4"])
def test_recompress_keeps_lines(spark, scratch, codec):
    os.makedirs(scratch + "/in/sub")
    with open(scratch + "/in/sub/f.txt", "w") as fh:
        fh.write("alpha\nbeta\n\nalpha\n")
    sk.recompress(spark, scratch + "/in", scratch + "/out", codec)
    assert sorted((r.path, r.line) for r in sk.read_recompressed(spark, scratch + "/out").collect()) == \
        sorted([("/sub/f.txt", "alpha"), ("/sub/f.txt", "beta"), ("/sub/f.txt", ""), ("/sub/f.txt", "alpha")])
    names = [n for _, _, fs in os.walk(scratch + "/out") for n in fs if n.startswith("part-")]
    assert names and all(n.endswith({"gzip": ".gz", "bzip2": ".bz2", "deflate": ".deflate",
                                     "lz4": ".lz4"}[codec]) for n in names)


def test_pack_small_files_keeps_bytes(spark, scratch):
    os.makedirs(scratch + "/small")
    payloads = {f"/f{i}.bin": bytes(range(i, i + 10 + i)) for i in range(5)}
    for name, data in payloads.items():
        with open(scratch + "/small" + name, "wb") as fh:
            fh.write(data)
    sk.pack_small_files(spark, scratch + "/small", scratch + "/packed")
    got = {r.path: bytes(r.content) for r in spark.read.parquet(scratch + "/packed").collect()}
    assert got == payloads


def test_inventory_excludes_full_matches_only(spark, scratch):
    for rel in ("keep/a.txt", "skip/b.txt", "keep/skip.txt"):
        os.makedirs(os.path.dirname(os.path.join(scratch, "inv", rel)), exist_ok=True)
        with open(os.path.join(scratch, "inv", rel), "w") as fh:
            fh.write("x\n")
    got = sorted(r.path for r in src.file_inventory(spark, scratch + "/inv", "/skip/.*").collect())
    assert got == ["/keep/a.txt", "/keep/skip.txt"]


def test_stream_table_reads_single_files_and_folders(spark, scratch, sf0001):
    from emberline.sources.tables import read_table, stream_table
    from emberline.streaming.sinks import run_available_now

    behavior = read_table(spark, sf0001, "shop_behavior")
    behavior.repartition(3).write.parquet(scratch + "/shop_behavior.parquet")
    for root in (sf0001, scratch):
        out = scratch + f"/out{len(root)}"
        stream = stream_table(spark, root, "shop_behavior")
        run_available_now(stream.writeStream.format("parquet").option("path", out), out + "-ck")
        assert spark.read.parquet(out).count() == behavior.count()


def test_jdbc_snapshot_read_in_ranges(spark, scratch):
    # an in-process, in-memory embedded database: no server and no port
    url = "jdbc:derby:memory:emberline_io;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    df = from_rows(spark, [(i, f"n{i}", float(i)) for i in range(1, 101)], SCHEMA)
    df.write.jdbc(url, "PEOPLE", mode="overwrite", properties=props)
    whole = src.scan_jdbc(spark, url, "PEOPLE", properties=props)
    ranged = src.scan_jdbc(spark, url, "PEOPLE", column="ID", lower=1, upper=100, partitions=4,
                           properties=props)
    assert ranged.rdd.getNumPartitions() == 4
    assert _rows(ranged) == _rows(whole) == _rows(df.toDF(*[c.upper() for c in df.columns]))

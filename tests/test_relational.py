import random

from pyspark.sql import functions as F

from emberline.operators import joins as oj
from emberline.operators import relational as rl
from emberline.operators import windows as ow


def test_fold_with_seed_per_shard(spark):
    df = spark.createDataFrame([(2,), (5,), (9,)], "v int")
    assert rl.fold_all(df, "v", 100, 2).first().total == 316


def test_two_level_sum_of_maxima(spark):
    df = spark.createDataFrame([("k", 0, 2), ("k", 0, 7), ("k", 1, 1), ("k", 1, 3)], "k string, s int, v int")
    assert rl.two_level_aggregate(df, ["k"], "s", "v", "max", "sum", zero=4).first().value == 11


def test_mean_by_key_double_and_integer(spark):
    df = spark.createDataFrame([("k", 3), ("k", 4), ("z", None)], "k string, v int")
    got = {r.k: r.mean for r in rl.mean_by_key(df, ["k"], "v").collect()}
    assert got == {"k": 3.5, "z": None}
    assert {r.k: r.mean for r in rl.mean_by_key(df, ["k"], "v", integer=True).collect()}["k"] == 3


def test_flatten_treats_scalar_as_singleton(spark):
    df = spark.createDataFrame([(1, 5)], "id int, v int")
    assert [tuple(r) for r in rl.flatten(df, "v").collect()] == [(1, 5)]
    arr = spark.createDataFrame([(1, [3, 4]), (2, None)], "id int, v array<int>")
    assert sorted(tuple(r) for r in rl.flatten(arr, "v", with_position=True).collect()) == [(1, 0, 3), (1, 1, 4)]


def test_observe_counts_and_connect_map(spark):
    df = spark.createDataFrame([(1,), (2,), (3,)], "v int")
    seen, obs = rl.observe_counts(df, "c", {"odd": F.count_if(F.col("v") % 2 == 1)})
    seen.collect()
    assert obs.get == {"odd": 2}
    left = spark.createDataFrame([(1, "a")], "id int, t string")
    right = spark.createDataFrame([(2.5,)], "x double")
    merged = rl.connect_map(left, right, {"id": "id", "label": "t"}, {"score": "x"})
    assert sorted(merged.columns) == ["id", "label", "score"] and merged.count() == 2


def test_cogroup_lists_per_input(spark):
    a = spark.createDataFrame([(1, "x"), (1, "y"), (2, "z")], "k int, v string")
    b = spark.createDataFrame([(1, "q"), (3, "r")], "k int, v string")
    got = {r.k: (r.a, r.b) for r in oj.cogroup([a, b], "k", "v", ["a", "b"]).collect()}
    assert got == {1: (["x", "y"], ["q"]), 2: (["z"], []), 3: ([], ["r"])}


def test_lookup_join_defaults(spark):
    fact = spark.createDataFrame([(1,), (2,)], "k int")
    dim = spark.createDataFrame([(1, "one")], "k int, name string")
    got = {r.k: r.name for r in oj.lookup_join(fact, dim, "k", defaults={"name": "?"}).collect()}
    assert got == {1: "one", 2: "?"}


def test_blocked_helpers_match_plain_windows(spark):
    # random keyed sequences with a tiny block width, so blocks cross often
    rnd = random.Random(3)
    rows = [(rnd.choice("abc"), rnd.randint(0, 50), rnd.randint(-5, 5)) for _ in range(400)]
    df = spark.createDataFrame(rows, "k string, t int, v int")
    order = [F.col("t").asc(), F.col("v").asc()]
    bucket = F.floor(F.col("t") / 3)
    got = ow.blocked_prefix(df, value=F.col("v"), fn="max", order=order, bucket=bucket,
                            keys=["k"], out="m")
    pos = ow.sequence_positions(df, keys=["k"], order=order, bucket=bucket, out="n")
    framed = ow.neighbor_blocks(pos, pos="n", before=2, block_rows=5)
    lagged = ow.drop_context(framed.withColumn(
        "p2", F.lag("v", 2).over(ow.neighbor_window(["k"], "n"))))
    by_key = {}
    for k, t, v in rows:
        by_key.setdefault(k, []).append((t, v))
    want_max, want_lag = [], []
    for k, seq in by_key.items():
        seq.sort()
        best = None
        for i, (t, v) in enumerate(seq):
            want_max.append((k, t, v, best))
            best = v if best is None else max(best, v)
            want_lag.append((k, i + 1, seq[i - 2][1] if i >= 2 else None))
    assert sorted(map(repr, (tuple(r) for r in got.select("k", "t", "v", "m").collect()))) == \
        sorted(map(repr, want_max))
    assert sorted(map(repr, (tuple(r) for r in lagged.select("k", "n", "p2").collect()))) == \
        sorted(map(repr, want_lag))


def test_blocked_reversed_order_gives_successors(spark):
    rnd = random.Random(8)
    rows = [(rnd.choice("ab"), rnd.randint(0, 40), rnd.randint(0, 3)) for _ in range(300)]
    df = spark.createDataFrame(rows, "k string, t int, v int")
    reversed_order = [F.col("t").desc(), F.col("v").desc()]
    nxt = ow.blocked_prefix(df, value=F.struct("t", "v"), fn="min", order=reversed_order,
                            bucket=F.floor(F.col("t") / 4), keys=["k"], descending_buckets=True,
                            out="n")
    got = sorted(map(repr, (tuple(r) for r in nxt.select("k", "t", "v", F.col("n.v")).collect())))
    want = []
    for k in "ab":
        seq = sorted((t, v) for kk, t, v in rows if kk == k)
        for i, (t, v) in enumerate(seq):
            want.append((k, t, v, seq[i + 1][1] if i + 1 < len(seq) else None))
    assert got == sorted(map(repr, want))


def test_split_hot_keys_partitions_rows(spark):
    df = spark.createDataFrame([("a",)] * 5 + [("b",)] * 2 + [("c",)], "k string")
    normal, hot = ow.split_hot_keys(df, ["k"], 2)
    assert sorted(r.k for r in hot.collect()) == ["a"] * 5
    assert sorted(r.k for r in normal.collect()) == ["b", "b", "c"]


def test_ranks_in_ranges_equal_plain_ranks(spark):
    rows = [(k, (i * 37) % 101, i) for k in ("a", None) for i in range(200 if k else 7)]
    df = spark.createDataFrame(rows, "k string, v int, i int").repartition(6)
    order = [F.col("v").desc(), F.col("i").asc()]
    got = {(r.k, r.i): r["rank"] for r in ow.stored_ranks(df, keys=["k"], order=order).collect()}
    want = {(k, i): n for key in ("a", None) for n, (k, _, i) in enumerate(
        sorted((r for r in rows if r[0] == key), key=lambda r: (-r[1], r[2])), 1)}
    assert got == want


def test_running_extreme_keeps_the_earliest_of_equal_values(spark):
    df = spark.createDataFrame([("a", 1, 5.0), ("a", 2, 5.0), ("a", 3, 4.0), ("a", 4, 6.0)], "k string, n int, v double")
    for fn, want in (("max", [1, 1, 1, 4]), ("min", [1, 1, 3, 3])):
        res = ow.running_arg_extreme(df, ["k"], [F.col("n").asc()], "v", ["n"], F.col("n"), fn)
        assert [r.arg.n for r in res.orderBy("n").collect()] == want

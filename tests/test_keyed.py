import os
import random

from pyspark.sql import functions as F

from emberline.streaming.keyed import KeyedTable


def test_any_batches_and_compactions_equal_one_merge(spark, scratch):
    pick, rows = random.Random(3), []
    table = KeyedTable(f"{scratch}/t", ["k"], {"n": F.sum("n"), "newest": F.max_by("newest", "changed_in"), "top": F.max("top")})
    first = [(k, 100, "start", 0) for k in range(5)]
    table.start_with(spark.createDataFrame(first, "k int, n long, newest string, top int"))
    want = {k: [n, newest, top] for k, n, newest, top in first}
    for batch_id in range(7):
        rows = [(pick.choice([None, *range(9)]), pick.randint(1, 9), f"in {batch_id}", pick.randint(-5, 99)) for _ in range(6 * (batch_id != 4))]
        batch = spark.createDataFrame(rows, "k int, n long, newest string, top int")
        for _ in range(1 + batch_id % 2):
            table(batch, batch_id)  # every other batch is replayed
        for k, n, newest, top in rows:
            own = want.setdefault(k, [0, None, top])
            want[k] = [own[0] + n, newest, max(own[2], top)]
        if batch_id in (2, 3, 5):
            table.compact(spark)
            assert len(table.folders(spark)) == 1
        assert {r.k: [r.n, r.newest, r.top] for r in table.read(spark).collect()} == want


def test_a_batch_writes_only_its_own_keys(spark, scratch):
    table = KeyedTable(f"{scratch}/t", ["id"], {"n": F.sum("n")})
    table(spark.range(100_000).withColumn("n", F.lit(1)), 0)
    table(spark.range(3).withColumn("n", F.lit(5)), 1)
    assert spark.read.parquet(f"{scratch}/t/changes/batch_id=1").count() == 3
    before = sorted(os.listdir(f"{scratch}/t/changes/batch_id=0"))
    table(spark.range(9).withColumn("n", F.lit(7)), 1)
    assert before == sorted(os.listdir(f"{scratch}/t/changes/batch_id=0"))
    assert table.read(spark).agg(F.sum("n")).first()[0] == 100_015

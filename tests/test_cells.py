import random

from emberline.operators import cells as oc
from emberline.plans import cells as pc
from emberline.streaming.cell_store import CellStore
from tests.oracle import assert_matches_sql

LOG_SCHEMA = ("row_key string, family string, qualifier string, version bigint, kind string, "
              "value string, seq bigint")


def brute_force(rows, max_versions=3):
    """Apply a mutation log one record at a time (brute-force check)."""
    cells = {}
    seen = set()
    for row_key, family, qualifier, version, kind, value, seq in sorted(rows, key=lambda r: r[6]):
        if seq in seen:
            continue
        seen.add(seq)
        if kind == "Put":
            col = cells.setdefault((row_key, family, qualifier), {})
            col[version] = value
            while len(col) > max_versions:
                del col[min(col)]
        elif kind == "Delete":
            cells.get((row_key, family, qualifier), {}).pop(version, None)
        elif kind == "DeleteColumn":
            col = cells.get((row_key, family, qualifier), {})
            for v in [v for v in col if v <= version]:
                del col[v]
        else:
            for (r, f, q), col in cells.items():
                if r == row_key and f == family:
                    for v in [v for v in col if v <= version]:
                        del col[v]
    out = set()
    for (r, f, q), col in cells.items():
        for v, val in col.items():
            out.add((r, f, q, v, val, v == max(col)))
    return out


def test_put_four_then_delete_newest(spark):
    rows = [("r", "info", "name", v, "Put", f"x{v}", v) for v in range(1, 5)]
    rows.append(("r", "info", "name", 4, "Delete", None, 5))
    got = {(r.version, r.is_current) for r in oc.apply_cell_log(spark.createDataFrame(rows, LOG_SCHEMA)).collect()}
    assert got == {(2, False), (3, True)}


def test_random_logs_match_brute_force(spark):
    rnd = random.Random(11)
    rows = []
    for seq in range(600):
        row_key = rnd.choice(["a", "b", "c"])
        family = rnd.choice(["info", "stats"])
        qualifier = rnd.choice(["x", "y"])
        kind = rnd.choices(["Put", "Delete", "DeleteColumn", "DeleteFamily"], [6, 2, 1, 1])[0]
        version = rnd.randint(1, 12)
        rows.append((row_key, family, None if kind == "DeleteFamily" else qualifier, version, kind,
                     f"v{seq}" if kind == "Put" else None, seq))
    rows.append(rows[10])  # a repeated record
    got = {tuple(r) for r in oc.apply_cell_log(spark.createDataFrame(rows, LOG_SCHEMA)).collect()}
    assert got == brute_force(rows)


def test_table_matches_brute_force(spark, sf001):
    log = spark.read.parquet(sf001 + "/cell_log.parquet")
    got = {tuple(r) for r in oc.apply_cell_log(log).collect()}
    assert got == brute_force([tuple(r) for r in log.collect()])


def test_get_scan_and_copy(spark, sf001):
    applied = pc.cell_versions_apply(spark, sf001)
    cur = {(r.row_key, r.family, r.qualifier): (r.version, r.value)
           for r in applied.where("is_current").collect()}
    got = pc.cell_get_rows(spark, sf001, row_keys=["0000000001", "0000000002"], family="info")
    assert {(r.row_key, r.family, r.qualifier): (r.version, r.value) for r in got.collect()} == \
        {k: v for k, v in cur.items() if k[0] in ("0000000001", "0000000002") and k[1] == "info"}
    scan = pc.cell_scan_rows(spark, sf001, start="0000000010", stop="0000000020").orderBy("key_rank").collect()
    assert [r.key_rank for r in scan] == list(range(1, len(scan) + 1))
    assert all("0000000010" <= r.row_key < "0000000020" for r in scan)
    for r in scan:
        assert r.name == cur.get((r.row_key, "info", "name"), (None, None))[1]
        assert r.views == cur.get((r.row_key, "stats", "views"), (None, None))[1]
    copied = pc.cell_copy_columns(spark, sf001)
    assert {(r.row_key, r.family, r.qualifier): (r.version, r.value) for r in copied.collect()} == \
        {k: v for k, v in cur.items() if k[1] == "info" and k[2] in ("name", "color")}


def test_bulk_load_matches_sql(spark, sf001):
    assert_matches_sql(pc.cell_bulk_load(spark, sf001), sf001, pc.CELL_BULK_LOAD_SQL)


def test_catalog_refusals(spark, sf0001):
    out = pc.cell_table_catalog(spark, sf0001).collect()
    assert sorted(r.table_name for r in out if r.table_exists) == ["applied", "members"]
    assert [r.cells for r in out if not r.table_exists] == [None]
    assert all(r.duplicate_refused and r.nonempty_drop_refused for r in out)
    assert all(r.cells > 0 for r in out if r.table_exists)


def test_an_empty_namespace_and_its_tables_can_be_dropped(spark, scratch):
    cat = pc.CellCatalog(spark, "cells_to_drop", f"{scratch}/ns")
    cat.create_namespace()
    cat.create_table("one", spark.range(1))
    assert cat.table_exists("one")
    cat.drop_table("one")
    assert not cat.table_exists("one") and cat.list_tables() == []
    cat.drop_namespace()
    assert not spark.catalog.databaseExists("cells_to_drop")


def random_log(rnd, first_seq, n, keys):
    rows = []
    for seq in range(first_seq, first_seq + n):
        kind = rnd.choices(["Put", "Delete", "DeleteColumn", "DeleteFamily"], [6, 2, 1, 1])[0]
        rows.append((rnd.choice(keys), rnd.choice(["info", "stats"]), None if kind == "DeleteFamily" else rnd.choice(["x", "y"]),
                     rnd.randint(1, 12), kind, f"v{seq}" if kind == "Put" else None, seq))
    return rows


def test_a_store_taking_in_the_log_in_parts_equals_the_whole_log(spark, scratch):
    rnd, rows = random.Random(7), []
    keys = [f"k{i:03d}" for i in range(0, 80, 2)] + ["é", "\U0001F600", "\uFFFD"]
    store = CellStore(f"{scratch}/s", slots=8)
    parts = [(400, keys), (60, keys[:4]), (80, keys + ["a", "zz"] + [f"k{i:03d}" for i in range(1, 80, 2)]), (0, keys)]
    for batch_id, (n, own) in enumerate(parts):
        part = random_log(rnd, len(rows), n, own)
        rows += part
        for _ in range(2):  # the second time is a replay
            store(spark.createDataFrame(part, LOG_SCHEMA), batch_id)
        assert {tuple(r) for r in store.read(spark).collect()} == brute_force(rows)
    want = brute_force(rows)
    assert {tuple(r) for r in store.read(spark, "k010", "k031").collect()} == {r for r in want if "k010" <= r[0] < "k031"}
    assert {tuple(r) for r in store.read(spark, row_keys=["k002", "é", "none"]).collect()} == {r for r in want if r[0] in ("k002", "é")}
    assert 0 < len(store.read(spark, "k010", "k012").inputFiles()) < len(store.read(spark).inputFiles()) / 2


def test_new_records_write_only_their_own_ranges(spark, scratch):
    store = CellStore(f"{scratch}/s", slots=8)
    store(spark.createDataFrame([(f"k{i:03d}", "info", "x", 1, "Put", "v", i) for i in range(200)], LOG_SCHEMA), 0)
    store(spark.createDataFrame([("k005", "info", None, 1, "DeleteFamily", None, 900)], LOG_SCHEMA), 1)
    assert spark.read.parquet(f"{scratch}/s/cells/batch_id=1").count() < 40
    assert store.read(spark).count() == 199
    store(spark.createDataFrame([(f"k{i:03d}", "info", None, 9, "DeleteFamily", None, 1000 + i) for i in range(200)], LOG_SCHEMA), 2)
    assert store.read(spark).count() == 0


def test_put_and_delete_scopes(spark):
    cells = spark.createDataFrame([], oc.CELL_SCHEMA)
    puts = spark.createDataFrame([("r", "f", "q", v, f"x{v}") for v in range(1, 5)],
                                 "row_key string, family string, qualifier string, version bigint, value string")
    kept = oc.put_cells(cells, puts)
    assert sorted(r.version for r in kept.collect()) == [2, 3, 4]
    deletes = spark.createDataFrame([("r", "f", "q", 4, "version")],
                                    "row_key string, family string, qualifier string, version bigint, scope string")
    left = oc.delete_cells(kept, deletes)
    assert sorted((r.version, r.is_current) for r in left.collect()) == [(2, False), (3, True)]

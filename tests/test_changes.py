import pytest

from emberline.plans import changes as ch
from tests.oracle import assert_matches_sql

ORACLES = {
    "viewer_changes_since": (ch.viewer_changes_since, ch.VIEWER_CHANGES_SINCE_SQL),
    "viewer_cdc_apply": (ch.viewer_cdc_apply, ch.VIEWER_CDC_APPLY_SQL),
}


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_sql(spark, sf001, name):
    job, sql = ORACLES[name]
    assert_matches_sql(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_odd_rows_match_sql(spark, odd, name):
    job, sql = ORACLES[name]
    assert_matches_sql(job(spark, odd), odd, sql)


def _records(spark, values):
    # made-up change records of one member for the tests
    rows = [("viewer_cdc", 0, i, "7", v, None) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "topic string, partition int, offset bigint, key string, "
                                       "value string, timestamp timestamp")


def _change(op, lsn, age=30):
    after = "null" if op == "d" else (
        f'{{"viewer_id": 7, "age": {age}, "gender": "F", "occupation": "clerk", "zip": "00001"}}')
    return (f'{{"op": "{op}", "ts_ms": {lsn}, "source": {{"lsn": {lsn}}}, '
            f'"before": {{"viewer_id": 7}}, "after": {after}}}')


def test_late_older_update_cannot_revive_deleted_row(spark):
    snapshot = spark.createDataFrame([], "viewer_id bigint, age int, gender string, occupation string, zip string")
    recs = _records(spark, [_change("c", 1), _change("d", 3), _change("u", 2)])
    assert ch.apply_changes(snapshot, recs).count() == 0


def test_stream_batches_keep_delete_markers(spark, scratch):
    snapshot = spark.createDataFrame([(7, 20, "M", "artist", "99999")],
                                     "viewer_id bigint, age int, gender string, occupation string, zip string")
    applier = ch.ChangeApplier(scratch + "/state", snapshot)
    applier(_records(spark, [_change("c", 1), _change("d", 3), '{"op": "u", "ts_ms"']), 0)
    applier(_records(spark, [_change("u", 2, age=44)]), 1)
    assert ch.current_members(spark, scratch + "/state").count() == 0
    malformed = spark.read.parquet(scratch + "/state_malformed").where("batch_id = 0").first().malformed
    assert malformed == 1
    applier(_records(spark, [_change("u", 5, age=50)]), 2)
    rows = ch.current_members(spark, scratch + "/state").collect()
    assert [(r.viewer_id, r.age) for r in rows] == [(7, 50)]

"""Streaming sinks and runners.

``SnapshotUpsert`` is a ``foreachBatch`` sink for keyed tables on plain
Parquet (which has no MERGE): each micro-batch writes a complete new snapshot
to ``<target>/batch_id=<id>``, merged from the previous snapshot and the
batch.  A batch whose snapshot is already committed is skipped, so a replay
after a failure leaves the table unchanged.

Both sinks own their target folder: the only thing they ever replace is the
folder of the batch id being written, that is, the output of an earlier
attempt at the same batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def committed_batches(spark: SparkSession, target: str) -> list[int]:
    """Batch ids with a committed snapshot (``_SUCCESS`` present) under ``target``."""
    fs, p = _fs(spark, target)
    if not fs.exists(p):
        return []
    ids = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith("batch_id="):
            child = status.getPath().toString()
            if path_exists(spark, child + "/_SUCCESS"):
                ids.append(int(name.split("=", 1)[1]))
    return sorted(ids)


def latest_snapshot(spark: SparkSession, target: str, before: int | None = None) -> DataFrame | None:
    ids = [i for i in committed_batches(spark, target) if before is None or i < before]
    if not ids:
        return None
    return spark.read.parquet(f"{target}/batch_id={ids[-1]}")


class SnapshotUpsert:
    """foreachBatch sink keeping a keyed table as one snapshot per batch id."""

    def __init__(self, target: str, merge: Callable[[DataFrame | None, DataFrame], DataFrame],
                 prepare: Callable[[DataFrame], DataFrame] | None = None,
                 initial: DataFrame | None = None):
        self.target = target
        self.merge = merge
        self.prepare = prepare
        self.initial = initial

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        out = f"{self.target}/batch_id={batch_id}"
        if path_exists(spark, out + "/_SUCCESS"):
            return
        previous = latest_snapshot(spark, self.target, before=batch_id)
        if previous is None:
            previous = self.initial
        rows = self.prepare(batch) if self.prepare else batch
        self.merge(previous, rows).write.mode("overwrite").parquet(out)


class BatchFolders:
    """foreachBatch sink writing each micro-batch to ``<target>/batch_id=<id>``.

    Overwriting the batch's own folder makes a replayed batch idempotent.
    """

    def __init__(self, target: str, prepare: Callable[[DataFrame, int], DataFrame] | None = None,
                 partition_by: tuple[str, ...] = ()):
        self.target = target
        self.prepare = prepare
        self.partition_by = partition_by

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = self.prepare(batch, batch_id) if self.prepare else batch
        w = rows.write.mode("overwrite")
        if self.partition_by:
            w = w.partitionBy(*self.partition_by)
        w.parquet(f"{self.target}/batch_id={batch_id}")


def run_available_now(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now, then stop (resumable from ``checkpoint``)."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def read_batches(spark: SparkSession, target: str) -> DataFrame:
    """All committed batch folders of a ``BatchFolders`` target, with ``batch_id``."""
    return spark.read.parquet(target)


def read_latest(spark: SparkSession, target: str) -> DataFrame:
    snap = latest_snapshot(spark, target)
    if snap is None:
        raise FileNotFoundError(f"no committed snapshot under {target}")
    return snap


def with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    return df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))

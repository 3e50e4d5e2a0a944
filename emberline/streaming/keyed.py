"""Keyed tables on plain files that take in changes without being rewritten.

Every micro-batch adds one small folder with the keys that it touched.  Readers
merge the changes of a key; ``compact`` does so once for all and leaves a base that
later reads start from.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.streaming.sinks import committed_batches, path_exists


class KeyedTable:
    """foreachBatch sink and reader of one keyed table.

    ``merge`` names the value columns, each with the aggregate that makes one value
    of several, in any grouping: sums, extremes, or ``F.max_by(column,
    "changed_in")`` for the newest.  ``changed_in`` is the batch that last touched a
    key.  ``prepare`` turns a micro-batch into such rows.  Null keys are equal.

    A batch that is committed already is passed over, so a replay changes nothing.
    Folders that a compaction has made superfluous are left to be cleared by
    whoever owns the table.
    """

    def __init__(self, target: str, keys: Sequence[str], merge: Mapping[str, Column],
                 prepare: Callable[[DataFrame], DataFrame] | None = None):
        self.target, self.keys, self.merge, self.prepare = target, list(keys), dict(merge), prepare

    def _merged(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.keys).agg(*[value.alias(name) for name, value in self.merge.items()], F.max("changed_in").alias("changed_in"))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        out = f"{self.target}/changes/batch_id={batch_id}"
        if not path_exists(batch.sparkSession, f"{out}/_SUCCESS"):
            rows = self.prepare(batch) if self.prepare else batch
            self._merged(rows.withColumn("changed_in", F.lit(batch_id).cast("bigint"))).write.mode("overwrite").parquet(out)

    def start_with(self, rows: DataFrame) -> None:
        """Rows that the table holds before its first batch; once set, they stay."""
        if not path_exists(rows.sparkSession, f"{self.target}/base/batch_id=-1/_SUCCESS"):
            self._merged(rows.withColumn("changed_in", F.lit(-1).cast("bigint"))).write.mode("overwrite").parquet(f"{self.target}/base/batch_id=-1")

    def folders(self, spark: SparkSession) -> list[str]:
        """What a read opens: the newest base and the changes after it."""
        bases = committed_batches(spark, f"{self.target}/base")
        later = [i for i in committed_batches(spark, f"{self.target}/changes") if not bases or i > bases[-1]]
        return [f"{self.target}/base/batch_id={i}" for i in bases[-1:]] + [f"{self.target}/changes/batch_id={i}" for i in later]

    def read(self, spark: SparkSession) -> DataFrame:
        """The keys with their merged values."""
        folders = self.folders(spark)
        if not folders:
            raise FileNotFoundError(f"no batch has been written to {self.target}")
        rows = spark.read.schema(spark.read.parquet(folders[0]).schema).parquet(*folders)
        return (self._merged(rows) if len(folders) > 1 else rows).drop("changed_in")

    def compact(self, spark: SparkSession) -> None:
        """Merge the changes so far into a new base."""
        last = committed_batches(spark, f"{self.target}/changes")[-1:]
        folders = self.folders(spark)
        if last and len(folders) > 1:
            rows = spark.read.schema(spark.read.parquet(folders[0]).schema).parquet(*folders)
            self._merged(rows).write.mode("overwrite").parquet(f"{self.target}/base/batch_id={last[0]}")

"""A stored cell table that takes in new log records and opens only the files that a read needs.

Row keys are cut into ranges, each with a folder of its own.  What the log has left
of a column, a few versions, is all that later records need to know of it, so new
records are applied to the stored cells of their ranges and nothing else is read
or written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.operators.cells import CELL_SCHEMA, DEFAULT_MAX_VERSIONS, apply_cell_log
from emberline.streaming.sinks import committed_batches

RANGES = "slot int, first_key string, written_by bigint"


class CellStore:
    """Cells under ``target``; call it with new log records and the number of their batch.

    The first batch sets the ranges: up to ``slots`` of about equally many
    records.  ``ranges/batch_id=n`` lists, for each range, the batch that last
    wrote it; it is written last and makes the batch count.  A batch that counts
    already is passed over.  ``seq`` of later batches must be greater.
    """

    def __init__(self, target: str, slots: int = 64, max_versions: int = DEFAULT_MAX_VERSIONS):
        self.target, self.slots, self.max_versions = target, slots, max_versions

    def _ranges(self, spark: SparkSession) -> list[tuple[int, str, int]]:
        done = committed_batches(spark, f"{self.target}/ranges")
        return sorted(tuple(r) for r in spark.read.schema(RANGES).parquet(f"{self.target}/ranges/batch_id={done[-1]}").collect()) if done else []

    def _new_ranges(self, log: DataFrame) -> list[tuple[int, str, int]]:
        parts = log.select("row_key").repartitionByRange(self.slots, "row_key").groupBy(F.spark_partition_id()).agg(F.min("row_key").alias("k"))
        keys = sorted((r.k for r in parts.collect() if r.k is not None), key=_bytes)
        return [(i, key if i else "", -1) for i, key in enumerate(keys or [""])]

    def _cells(self, spark: SparkSession, ranges: Sequence[tuple[int, str, int]]) -> DataFrame:
        paths = [f"{self.target}/cells/batch_id={written_by}/slot={slot}" for slot, _, written_by in ranges if written_by >= 0]
        return spark.read.schema(CELL_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], CELL_SCHEMA)

    def __call__(self, log: DataFrame, batch_id: int) -> None:
        spark = log.sparkSession
        if batch_id in committed_batches(spark, f"{self.target}/ranges"):
            return
        ranges = self._ranges(spark) or self._new_ranges(log)
        slot = _slot_of("row_key", [key for _, key, _ in ranges])
        touched = {r.slot for r in log.select(slot.alias("slot")).distinct().collect()}
        held = self._cells(spark, [r for r in ranges if r[0] in touched])
        columns = ["row_key", "family", "qualifier", "version", "kind", "value", "seq"]
        before = held.withColumns({"kind": F.lit("Put"), "seq": F.col("version") - (1 << 62)}).select(columns)
        cells = apply_cell_log(before.unionByName(log.select(columns)), self.max_versions).withColumn("slot", slot)
        folder = f"{self.target}/cells/batch_id={batch_id}"
        cells.repartitionByRange("row_key").sortWithinPartitions("slot", "row_key").write.mode("overwrite").partitionBy("slot").parquet(folder)
        filled = {r.slot for r in spark.read.schema(f"{CELL_SCHEMA}, slot int").parquet(folder).select("slot").distinct().collect()} if touched else set()
        rows = [(i, key, batch_id if i in filled else -1 if i in touched else written_by) for i, key, written_by in ranges]
        spark.createDataFrame(rows, RANGES).coalesce(1).write.mode("overwrite").parquet(f"{self.target}/ranges/batch_id={batch_id}")

    def read(self, spark: SparkSession, start: str = "", stop: str | None = None, row_keys: Sequence[str] | None = None) -> DataFrame:
        """Cells of ``start <= row_key < stop``, or of the given row keys only; other ranges aren't opened."""
        ranges = self._ranges(spark)
        ends = [key for _, key, _ in ranges[1:]] + [None]

        def holds(first: str, end: str | None) -> bool:
            if row_keys is not None:
                return any(_bytes(first) <= _bytes(k) and (end is None or _bytes(k) < _bytes(end)) for k in row_keys)
            return (stop is None or _bytes(first) < _bytes(stop)) and (end is None or _bytes(start) < _bytes(end))

        cells = self._cells(spark, [r for r, end in zip(ranges, ends) if holds(r[1], end)])
        if row_keys is not None:
            return cells.where(F.col("row_key").isin(list(row_keys)))
        return cells.where((F.col("row_key") >= start) & (F.lit(True) if stop is None else F.col("row_key") < stop))


def _bytes(key: str) -> bytes:
    """Keys are compared as Spark does, by their bytes."""
    return key.encode()


def _slot_of(column: str, first_keys: Sequence[str]) -> Column:
    """The range that holds a key: the last one that begins at or before it (the first for a null key)."""
    begun = F.size(F.filter(F.array(*map(F.lit, first_keys)), lambda key: key <= F.col(column)))
    return F.greatest(F.coalesce(begun, F.lit(1)) - 1, F.lit(0))

"""Event-time windows that give a result when they close and another at each revision.

Each micro-batch first tells which readings are on time, which revise a closed
window and which are too late.  The contents of the windows that can still change
are kept as state between batches, and a batch writes the results of the windows
that it closes or revises.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberline.plans.sensors import LatenessClassifier
from emberline.streaming.event_time import tumbling_start
from emberline.streaming.sinks import committed_batches

WINDOW = ["sensor_id", "window_start"]
STATE = ("sensor_id string, window_start bigint, coldest struct<temperature: double, recv_ms: bigint, ts: bigint>, "
         "n bigint, emitted bigint, closed boolean")
#: Later than any event time.
END = 1 << 62


def advance_windows(held: DataFrame, classified: DataFrame, closes: DataFrame) -> DataFrame:
    """What each window of ``held`` or ``classified`` has after a batch, with one row for each step.

    ``held`` has the columns of ``STATE``, ``classified`` readings with their
    ``window_start`` and ``status``.  ``closes`` holds the ``window_start`` values
    up to which windows are closed by the batch, in one row ``upto``.  Step one is
    the window's content before its revisions; every revision adds a step.  Rows
    with ``emits`` are results, numbered by ``emission``.
    """
    coldest = F.when(F.col("temperature").isNotNull(), F.struct("temperature", "recv_ms", "ts"))
    rows = classified.withColumn("coldest", coldest)
    on_time = rows.where("status = 'on_time'").groupBy(*WINDOW).agg(F.min("coldest").alias("coldest"), F.count("*").alias("n")).select(
        *WINDOW, "coldest", "n", F.lit(0).cast("bigint").alias("emitted"), F.lit(False).alias("closed"))
    revisions = rows.where("status = 'revision'").select(*WINDOW, "coldest", F.lit(1).cast("bigint").alias("n"),
                                                         F.struct("recv_ms", "ts", "temperature").alias("arrival"))
    base = held.unionByName(on_time).groupBy(*WINDOW).agg(F.min("coldest").alias("coldest"), F.sum("n").alias("n"),
                                                          F.max("emitted").alias("emitted"), F.max("closed").alias("closed"))
    steps = base.withColumn("arrival", F.lit(None).cast(revisions.schema["arrival"].dataType)).unionByName(revisions, allowMissingColumns=True)
    in_order = Window.partitionBy(*WINDOW).orderBy(F.col("arrival").asc_nulls_first())
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    shut = F.col("window_start") <= F.col("upto")
    return (steps.crossJoin(F.broadcast(closes))
            .select(*WINDOW, "arrival", F.min("coldest").over(so_far).alias("coldest"), F.sum("n").over(so_far).alias("n"),
                    F.first("emitted", ignorenulls=True).over(so_far).alias("before"),
                    F.when(F.col("arrival").isNotNull(), True).otherwise(shut & ~F.col("closed")).alias("result"),
                    shut.alias("closed"), F.row_number().over(in_order).alias("step"))
            .withColumn("emits", F.col("result") & F.col("coldest").isNotNull())
            .withColumn("emission", F.coalesce("before", F.lit(0)) + F.count_if("emits").over(so_far)))


def _results(steps: DataFrame, size: int) -> DataFrame:
    return steps.where("emits").select(
        *WINDOW, (F.col("window_start") + size).alias("window_end"), "emission", F.col("coldest.temperature").alias("min_temperature"),
        F.col("coldest.ts").alias("min_ts"), F.col("n").alias("readings"))


def window_emissions(classified: DataFrame, size: int = 5) -> DataFrame:
    """Every result of the windows of readings whose ``status`` is known, all at once and up to the end of the input."""
    spark = classified.sparkSession
    steps = advance_windows(spark.createDataFrame([], STATE), classified.withColumn("window_start", tumbling_start("ts", size)),
                            spark.range(1).select(F.lit(END).alias("upto")))
    return _results(steps, size)


class RevisedWindows:
    """foreachBatch sink that writes the results of windows as they close and are revised.

    A window of ``size`` seconds closes once the newest event time seen, less
    ``delay``, reaches its end, and is revised for ``lateness`` seconds more.
    ``<target>/results`` has the results of each batch, ``<target>/late`` the
    readings that came too late, ``<target>/state`` the windows that can still
    change, which are as many as fall into ``delay + lateness`` seconds and no more.  A
    replayed batch starts from the state before it and writes the same again.
    Batches must come in the order of arrival.
    """

    def __init__(self, target: str, size: int = 5, delay: int = 2, lateness: int = 60):
        self.target, self.size, self.delay, self.lateness = target, size, delay, lateness
        self.classify = LatenessClassifier(target, size, delay, lateness)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.classify(batch, batch_id)
        spark = batch.sparkSession
        rows = spark.read.parquet(f"{self.target}/rows/batch_id={batch_id}")
        newest = spark.read.parquet(f"{self.target}/hwm/batch_id={batch_id}")
        self._advance(rows, newest.select((F.col("hwm") - self.delay - self.size).alias("upto")), batch_id)

    def finish(self, spark: SparkSession) -> None:
        """The input has ended: write the results of all windows that are still open."""
        done = committed_batches(spark, f"{self.target}/state")
        if done:
            rows = spark.read.parquet(f"{self.target}/rows/batch_id={done[-1]}").limit(0)
            self._advance(rows, spark.range(1).select(F.lit(END).alias("upto")), done[-1] + 1)

    def _advance(self, rows: DataFrame, closes: DataFrame, batch_id: int) -> None:
        spark = rows.sparkSession
        earlier = [i for i in committed_batches(spark, f"{self.target}/state") if i < batch_id]
        held = spark.read.schema(STATE).parquet(f"{self.target}/state/batch_id={earlier[-1]}") if earlier else spark.createDataFrame([], STATE)
        steps = advance_windows(held, rows.withColumn("window_start", tumbling_start("ts", self.size)), closes).persist()
        try:
            _results(steps, self.size).write.mode("overwrite").parquet(f"{self.target}/results/batch_id={batch_id}")
            last = F.max_by(F.struct("coldest", "n", F.col("emission").alias("emitted"), "closed"), "step")
            live = steps.crossJoin(F.broadcast(closes)).where(F.col("window_start") + self.lateness > F.coalesce("upto", F.lit(-END)))
            live.groupBy(*WINDOW).agg(last.alias("s")).select(*WINDOW, "s.*").write.mode("overwrite").parquet(
                f"{self.target}/state/batch_id={batch_id}")
        finally:
            steps.unpersist()

    def results(self, spark: SparkSession) -> DataFrame:
        """All results so far."""
        return spark.read.parquet(f"{self.target}/results").drop("batch_id")

"""Reports that run user code over sensor readings.

* ``pipe_rows_external`` streams each partition through an external program
  (here ``awk`` converting temperatures to Fahrenheit) and reads its output;
* ``map_partitions_enrich`` applies Python code batch by batch with a
  per-task resource opened and closed around the task's input.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emberline.functions.udfs import map_partitions, pipe_rows
from emberline.sources.tables import read_table

# External program of the piping report: tab-separated readings in,
# (sensor, time, degrees Fahrenheit) out for readings with a temperature.
FAHRENHEIT_AWK = ["awk", "-F", "\t",
                  '$3 != "" { printf "%s\\t%s\\t%.2f\\n", $1, $2, $3 * 9 / 5 + 32 }']

PIPED_SCHEMA = T.StructType([T.StructField("sensor_id", T.StringType()),
                             T.StructField("ts", T.LongType()),
                             T.StructField("fahrenheit", T.DoubleType())])


def piped_fahrenheit(readings: DataFrame) -> DataFrame:
    cols = readings.select("sensor_id", "ts", "temperature", "recv_ms")
    return pipe_rows(cols, FAHRENHEIT_AWK, PIPED_SCHEMA)


class UnitConverter:
    """Per-task resource: converts Celsius batches and counts what it converted."""

    def __init__(self):
        self.rows = 0
        self.open = True

    def convert(self, celsius: pd.Series) -> pd.Series:
        self.rows += len(celsius)
        return celsius * 9.0 / 5.0 + 32.0

    def close(self) -> None:
        self.open = False


def _enrich(batch: pd.DataFrame, converter: UnitConverter) -> pd.DataFrame:
    return batch.assign(fahrenheit=converter.convert(batch["temperature"]))


def enrich_readings(readings: DataFrame) -> DataFrame:
    cols = readings.select("sensor_id", "ts", "temperature", "recv_ms")
    return map_partitions(cols, _enrich,
                          "sensor_id string, ts bigint, temperature double, recv_ms bigint, "
                          "fahrenheit double",
                          setup=UnitConverter, teardown=lambda c: c.close())


def pipe_rows_external(spark: SparkSession, root: str) -> DataFrame:
    return piped_fahrenheit(read_table(spark, root, "sensor_readings"))


def map_partitions_enrich(spark: SparkSession, root: str) -> DataFrame:
    return enrich_readings(read_table(spark, root, "sensor_readings"))

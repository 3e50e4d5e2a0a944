"""User-code surface: scalar functions, aggregates, table functions, batch-wise
user code and external programs.

These are the slow path next to built-in expressions, so each runs
Arrow-batched where Spark allows it: pandas scalar UDFs, grouped-aggregate
pandas UDFs, ``mapInPandas`` partial aggregation and per-task batches.
"""

from __future__ import annotations

import json
import shlex
import subprocess
from collections.abc import Callable, Iterator, Sequence
from typing import Any, Tuple

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


def register_scalar_udf(spark: SparkSession, name: str, fn: Callable[[pd.Series], pd.Series],
                        return_type: T.DataType | str) -> Callable[..., Column]:
    """Register a vectorised (pandas) scalar function under ``name`` for SQL and
    return it for DataFrame use."""
    udf = pandas_udf(fn, returnType=return_type)
    spark.udf.register(name, udf)
    return udf


def apply_udaf(df: DataFrame, keys: Sequence[str], value: str,
               fn: Callable[[pd.Series], Any], return_type: T.DataType | str,
               out: str = "value") -> DataFrame:
    """Named aggregate over each group's values (a grouped-aggregate pandas UDF).

    Holds one group's values in memory; prefer ``mergeable_aggregate`` for
    aggregates with a small mergeable buffer.
    """
    def aggregate(values: pd.Series) -> float:
        return fn(values)

    agg = pandas_udf(aggregate, returnType=return_type)
    return df.groupBy(*keys).agg(agg(F.col(value)).alias(out))


def mean_skipping_nulls(values: pd.Series):
    """Aggregate example: the mean of the non-null values; NULL for none."""
    v = values.dropna()
    return float(v.mean()) if len(v) else None


def mergeable_aggregate(df: DataFrame, keys: Sequence[str], value: str, zero: Callable[[], Any],
                        add: Callable[[Any, Any], Any], merge: Callable[[Any, Any], Any],
                        finish: Callable[[Any], Any], result_type: str,
                        out: str = "value") -> DataFrame:
    """Typed aggregate with its own buffer, in two phases.

    Each input partition folds its rows into one buffer per key
    (``mapInPandas``); the small partial buffers (JSON text, one per key and
    partition) are shuffled by key, merged (``applyInPandas``) and finished.
    Any split of the input gives the same result when ``merge`` is
    associative and commutative.
    """
    keys = list(keys)
    key_ddl = [f"`{k}` {df.schema[k].dataType.simpleString()}" for k in keys]
    partial_schema = ", ".join(key_ddl + ["buf string"])
    result_schema = ", ".join(key_ddl + [f"`{out}` {result_type}"])

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buffers: dict[tuple, Any] = {}
        for batch in batches:
            cols = [batch[c].tolist() for c in keys]
            for i, v in enumerate(batch[value].tolist()):
                k = tuple(c[i] for c in cols)
                buffers[k] = add(buffers.get(k, zero()), v)
        if buffers:
            data = {c: [k[i] for k in buffers] for i, c in enumerate(keys)}
            data["buf"] = [json.dumps(b) for b in buffers.values()]
            yield pd.DataFrame(data)

    def final(key: Tuple[Any, ...], parts: pd.DataFrame) -> pd.DataFrame:
        buf = zero()
        for b in parts["buf"]:
            buf = merge(buf, json.loads(b))
        row = {c: [key[i]] for i, c in enumerate(keys)}
        row[out] = [finish(buf)]
        return pd.DataFrame(row)

    partials = df.select(*keys, value).mapInPandas(partial, partial_schema)
    return partials.groupBy(*keys).applyInPandas(final, result_schema)


def sum_count_zero() -> dict:
    return {"s": 0.0, "n": 0}


def sum_count_add(buf: dict, v) -> dict:
    if v is None or pd.isna(v):
        return buf
    return {"s": buf["s"] + float(v), "n": buf["n"] + 1}


def sum_count_merge(a: dict, b: dict) -> dict:
    return {"s": a["s"] + b["s"], "n": a["n"] + b["n"]}


def sum_count_mean(buf: dict) -> float | None:
    return buf["s"] / buf["n"] if buf["n"] else None


def apply_table_function(df: DataFrame, udtf_class, args: Sequence[str], name: str) -> DataFrame:
    """Run a Python table function (zero or more rows per input row) with a
    lateral join; the output has the input columns plus the function's."""
    spark = df.sparkSession
    spark.udtf.register(name, udtf_class)
    call = ", ".join(f"`{a}`" for a in args)
    return spark.sql(f"SELECT * FROM {{src}}, LATERAL {name}({call})", src=df)


def map_partitions(df: DataFrame, fn: Callable[[pd.DataFrame, Any], pd.DataFrame], schema: str,
                   setup: Callable[[], Any] | None = None,
                   teardown: Callable[[Any], None] | None = None) -> DataFrame:
    """Batch-wise user code with a per-task resource and the task index.

    ``setup`` opens the resource once per task, ``fn(batch, resource)``
    transforms each Arrow batch, and ``teardown`` closes the resource when the
    task's input ends, also on failure.  A ``task_index`` column (the
    partition id) is added to every output batch.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ctx = TaskContext.get()
        index = ctx.partitionId() if ctx is not None else -1
        resource = setup() if setup else None
        try:
            for batch in batches:
                out = fn(batch, resource)
                yield out.assign(task_index=index)
        finally:
            if teardown:
                teardown(resource)

    return df.mapInPandas(run, schema + ", task_index int")


def pipe_rows(df: DataFrame, command: str | Sequence[str], schema: T.StructType,
              sep: str = "\t") -> DataFrame:
    """Stream each partition through an external program and read back its lines.

    Rows are written to the program's standard input as ``sep``-joined text
    (NULL as an empty field); every printed line is split on ``sep`` into the
    columns of ``schema`` (all read as text, then cast).
    """
    argv = shlex.split(command) if isinstance(command, str) else list(command)

    def to_line(row) -> str:
        return sep.join("" if v is None else str(v) for v in row)

    lines = df.rdd.map(to_line).pipe(" ".join(shlex.quote(a) for a in argv))
    names = [f.name for f in schema.fields]
    text = lines.map(lambda line: tuple((line.split(sep) + [None] * len(names))[:len(names)]))
    raw = df.sparkSession.createDataFrame(text, ", ".join(f"{n} string" for n in names))
    return raw.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])


def run_program(argv: Sequence[str], text: str) -> str:
    """Run a program on ``text`` locally (used to check piped results)."""
    return subprocess.run(list(argv), input=text, capture_output=True, text=True, check=True).stdout

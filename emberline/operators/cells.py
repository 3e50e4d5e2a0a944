"""Versioned cell tables kept as long-format cell rows.

A cell is addressed by (row_key, family, qualifier, version).  Mutations
arrive as a log of Put, Delete (one version), DeleteColumn (all versions up to
a version) and DeleteFamily (the family's cells up to a version), ordered by a
unique write sequence ``seq``.  Applying the log is a fold per column whose
state never holds more than ``max_versions`` cells: mutations are
hash-partitioned by column, sorted by (column, seq), and each partition is
folded in one streaming pass, so no column is ever materialised.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


CELL_KEY = ["row_key", "family", "qualifier"]
CELL_SCHEMA = ("row_key string, family string, qualifier string, version bigint, value string, "
               "is_current boolean")
DEFAULT_MAX_VERSIONS = 3


def load_cells(df: DataFrame, row_key: str, family: str, columns: Sequence[str]) -> DataFrame:
    """Bulk-load wide rows as cells: one cell per non-null column value."""
    key = F.col(row_key).cast("string").alias("row_key")
    wide = df.select(key, *[F.col(c).cast("string").alias(c) for c in columns])
    cells = wide.unpivot("row_key", list(columns), "qualifier", "value")
    return cells.where(F.col("value").isNotNull()).select(
        "row_key", F.lit(family).alias("family"), "qualifier", "value")


def _column_events(log: DataFrame) -> DataFrame:
    """Mutations per column; each family delete is copied to every column of its
    (row, family), a bounded fan-out set by the family's qualifiers."""
    cols = ["row_key", "family", "qualifier", "version", "kind", "value", "seq"]
    own = log.where(F.col("kind") != "DeleteFamily").select(*cols)
    family_deletes = log.where(F.col("kind") == "DeleteFamily").drop("qualifier")
    columns = own.select("row_key", "family", "qualifier").distinct()
    fanned = family_deletes.join(columns, ["row_key", "family"]).select(*cols)
    return own.unionByName(fanned)


def _fold_partitions(max_versions: int):
    """Fold the mutations of every column in a partition sorted by (column, seq).

    One pass over the partition's Arrow batches; the state is the current
    column's cells (at most ``max_versions``), flushed when the column changes.
    """
    def emit(key, cells, out):
        if cells:
            top = max(cells)
            for v, val in cells.items():
                out.append((key[0], key[1], key[2], v, val, v == top))

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key = None
        cells: dict[int, str | None] = {}
        last_seq = None
        for batch in batches:
            out: list[tuple] = []
            cols = zip(batch["row_key"], batch["family"], batch["qualifier"], batch["version"],
                       batch["kind"], batch["value"], batch["seq"])
            for row_key, family, qualifier, version, kind, value, seq in cols:
                k = (row_key, family, qualifier)
                if k != key:
                    if key is not None:
                        emit(key, cells, out)
                    key, cells, last_seq = k, {}, None
                if seq == last_seq:  # a copy of the previous record
                    continue
                last_seq = seq
                version = int(version)
                if kind == "Put":
                    cells[version] = value
                    while len(cells) > max_versions:
                        del cells[min(cells)]
                elif kind == "Delete":
                    cells.pop(version, None)
                else:  # DeleteColumn, or a family delete copied to this column
                    for v in [v for v in cells if v <= version]:
                        del cells[v]
            if out:
                yield pd.DataFrame(out, columns=_OUT_COLUMNS)
        tail: list[tuple] = []
        if key is not None:
            emit(key, cells, tail)
        if tail:
            yield pd.DataFrame(tail, columns=_OUT_COLUMNS)
    return fold


_OUT_COLUMNS = ["row_key", "family", "qualifier", "version", "value", "is_current"]


def apply_cell_log(log: DataFrame, max_versions: int = DEFAULT_MAX_VERSIONS) -> DataFrame:
    """Cells left after applying the mutation log in ``seq`` order.

    Keeps at most ``max_versions`` versions per column; ``is_current`` marks
    each column's highest version.  Mutations are hash-partitioned by column
    and sorted by (column, seq) inside each partition, then folded in one
    streaming pass per partition.
    """
    events = _column_events(log)
    n = int(log.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = events.repartition(n, *CELL_KEY).sortWithinPartitions(*CELL_KEY, "seq")
    return ordered.mapInPandas(_fold_partitions(max_versions), CELL_SCHEMA)


def put_cells(cells: DataFrame, puts: DataFrame, max_versions: int = DEFAULT_MAX_VERSIONS) -> DataFrame:
    """Add cell versions (replacing equal versions) and keep the newest few per column."""
    both = cells.select(*CELL_KEY, "version", "value", F.lit(0).alias("__new")).unionByName(
        puts.select(*CELL_KEY, "version", "value", F.lit(1).alias("__new")))
    w_dup = Window.partitionBy(*CELL_KEY, "version").orderBy(F.col("__new").desc())
    latest = both.withColumn("__r", F.row_number().over(w_dup)).where(F.col("__r") == 1)
    w = Window.partitionBy(*CELL_KEY).orderBy(F.col("version").desc())
    kept = latest.withColumn("__k", F.row_number().over(w)).where(F.col("__k") <= max_versions)
    return kept.select(*CELL_KEY, "version", "value", (F.col("__k") == 1).alias("is_current"))


def current_cells(cells: DataFrame) -> DataFrame:
    return cells.where(F.col("is_current")).select(*CELL_KEY, "version", "value")


def choose_cells(cells: DataFrame, row_keys: Sequence[str] | DataFrame | None = None,
                 family: str | None = None, qualifier: str | None = None) -> DataFrame:
    """Cells of the chosen rows, optionally of one family or column."""
    if family is not None:
        cells = cells.where(F.col("family") == family)
    if qualifier is not None:
        cells = cells.where(F.col("qualifier") == qualifier)
    if row_keys is not None:
        keys = row_keys if isinstance(row_keys, DataFrame) else cells.sparkSession.createDataFrame(
            [(k,) for k in row_keys], "row_key string")
        cells = cells.join(keys.select("row_key").distinct(), "row_key", "left_semi")
    return cells


def get_cells(cells: DataFrame, row_keys: Sequence[str] | DataFrame | None = None,
              family: str | None = None, qualifier: str | None = None) -> DataFrame:
    """Newest value of each column of the chosen rows, optionally one family or column."""
    return choose_cells(current_cells(cells), row_keys, family, qualifier)


def read_versions(cells: DataFrame, versions: int = 2, at: int | None = None) -> DataFrame:
    """The highest ``versions`` versions of each column with their rank, or only version ``at``."""
    if versions < 1:
        raise ValueError("versions must be at least 1")
    rank = F.row_number().over(Window.partitionBy(*CELL_KEY).orderBy(F.col("version").desc()))
    ranked = cells.select(*CELL_KEY, "version", "value", rank.alias("version_rank"))
    return ranked.where(F.col("version_rank") <= versions if at is None else F.col("version") == at)


def scan_rows(cells: DataFrame, columns: Sequence[tuple[str, str]], start: str = "",
              stop: str | None = None) -> DataFrame:
    """Current rows with start <= row_key < stop (byte order), one column per qualifier.

    The listed (family, qualifier) pairs become columns named by qualifier;
    the pivot values are given, so no extra pass discovers them.
    """
    cur = current_cells(cells).where(F.col("row_key") >= start)
    if stop is not None:
        cur = cur.where(F.col("row_key") < stop)
    names = [f"{fam}:{q}" for fam, q in columns]
    wide = (cur.withColumn("col", F.concat_ws(":", "family", "qualifier"))
            .groupBy("row_key").pivot("col", names).agg(F.first("value")))
    return wide.select("row_key", *[F.col(f"`{n}`").alias(q) for n, (_, q) in zip(names, columns)])


def delete_cells(cells: DataFrame, deletes: DataFrame) -> DataFrame:
    """Remove cells matched by delete requests (row_key, family, qualifier, version, scope).

    scope: 'row' (whole rows), 'family', 'column' (all versions) or 'version'
    (one version, which exposes the next older one as current).
    """
    left = cells.select(*CELL_KEY, "version", "value")
    scopes = {
        "row": ["row_key"],
        "family": ["row_key", "family"],
        "column": CELL_KEY,
        "version": CELL_KEY + ["version"],
    }
    for scope, keys in scopes.items():
        d = deletes.where(F.col("scope") == scope).select(*keys).distinct()
        left = left.join(d, keys, "left_anti")
    w = Window.partitionBy(*CELL_KEY).orderBy(F.col("version").desc())
    return left.withColumn("is_current", F.row_number().over(w) == 1)


def copy_columns(cells: DataFrame, family: str, qualifiers: Sequence[str]) -> DataFrame:
    """Current cells of exactly the listed qualifiers of one family."""
    cur = current_cells(cells)
    return cur.where((F.col("family") == family) & F.col("qualifier").isin(list(qualifiers)))

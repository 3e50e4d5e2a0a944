"""Jobs over the sparse versioned cell table.

``cell_log`` is the table's mutation log; the current contents are derived by
applying it (``emberline.operators.cells.apply_cell_log``).  Member profiles
can be bulk-loaded as cells, and named tables of cells are kept in a Spark
catalog namespace.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.operators.cells import (apply_cell_log, choose_cells, copy_columns, get_cells, load_cells,
                                       read_versions, scan_rows)
from emberline.operators.windows import stored_ranks
from emberline.session import work_path
from emberline.sources.tables import read_table
from emberline.streaming.cell_store import CellStore

# Columns a scan returns: (family, qualifier) in output order.
SCAN_COLUMNS = [("info", "name"), ("info", "color"), ("info", "origin"),
                ("stats", "views"), ("stats", "rating")]
MEMBER_COLUMNS = ["age", "gender", "occupation", "zip"]


def ranked_scan(cells: DataFrame, start: str = "", stop: str | None = None) -> DataFrame:
    rows = scan_rows(cells, SCAN_COLUMNS, start, stop)
    ranked = stored_ranks(rows, order=[F.col("row_key").asc()], out="key_rank")
    return ranked.select("row_key", *[q for _, q in SCAN_COLUMNS],
                         F.col("key_rank").cast("int").alias("key_rank"))


class CellCatalog:
    """Named cell tables in a catalog namespace stored under ``location``.

    Creating an existing table and dropping a non-empty namespace are refused,
    as the catalog itself refuses them.
    """

    def __init__(self, spark: SparkSession, namespace: str, location: str):
        self.spark = spark
        self.namespace = namespace
        self.location = location

    def create_namespace(self) -> None:
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.namespace}` LOCATION '{self.location}'")

    def create_table(self, name: str, cells: DataFrame) -> None:
        cells.write.mode("errorifexists").saveAsTable(f"`{self.namespace}`.`{name}`")

    def list_tables(self) -> list[str]:
        return sorted(t.name for t in self.spark.catalog.listTables(self.namespace))

    def table_exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(name, self.namespace)

    def drop_table(self, name: str) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS `{self.namespace}`.`{name}`")

    def drop_namespace(self) -> None:
        """Drop the namespace; fails while it still holds tables."""
        self.spark.sql(f"DROP DATABASE `{self.namespace}` RESTRICT")


# ---------------------------------------------------------------------------
# Reports over a folder of tables


def _applied(spark, root):
    return apply_cell_log(read_table(spark, root, "cell_log"))


def _store(spark: SparkSession, root: str) -> CellStore:
    """The log taken into a store, from which narrow reads open only what they need."""
    store = CellStore(work_path(spark, "cell_store"), slots=16)
    store(read_table(spark, root, "cell_log"), 0)
    return store


def cell_bulk_load(spark: SparkSession, root: str) -> DataFrame:
    return load_cells(read_table(spark, root, "viewers"), "viewer_id", "info", MEMBER_COLUMNS)


def cell_versions_apply(spark: SparkSession, root: str) -> DataFrame:
    return _applied(spark, root)


def cell_get_rows(spark: SparkSession, root: str, row_keys=None, family: str | None = None,
                  qualifier: str | None = None) -> DataFrame:
    return get_cells(_store(spark, root).read(spark, row_keys=row_keys), None, family, qualifier)


def cell_read_versions(spark: SparkSession, root: str, row_keys=None, family: str | None = None,
                       qualifier: str | None = None, versions: int = 2, at: int | None = None) -> DataFrame:
    """Several versions of each chosen column, or the cells of exactly one version."""
    return read_versions(choose_cells(_applied(spark, root), row_keys, family, qualifier), versions, at)


def cell_scan_rows(spark: SparkSession, root: str, start: str = "", stop: str | None = None) -> DataFrame:
    return ranked_scan(_store(spark, root).read(spark, start, stop), start, stop)


def cell_copy_columns(spark: SparkSession, root: str, family: str = "info",
                      qualifiers=("name", "color")) -> DataFrame:
    """Copy the chosen current columns to a new table and return it read back."""
    target = work_path(spark, "cell_copy")
    copy_columns(_applied(spark, root), family, list(qualifiers)).write.parquet(target)
    return spark.read.parquet(target).select("row_key", "family", "qualifier", "version", "value")


def cell_table_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Keep the applied cells and the members as named tables, and say of each name whether it exists and how it got there.

    A draft of the applied cells is published under its final name and dropped.  A
    second table of one name and dropping a namespace in use are refused.
    """
    namespace = f"cells_{uuid.uuid4().hex[:10]}"
    cat = CellCatalog(spark, namespace, work_path(spark, namespace))
    cat.create_namespace()
    cat.create_table("applied_draft", _applied(spark, root))
    cat.create_table("applied", spark.table(f"`{namespace}`.applied_draft"))
    cat.create_table("members", cell_bulk_load(spark, root))
    cat.drop_table("applied_draft")
    refused_duplicate = _refused(lambda: cat.create_table("members", cell_bulk_load(spark, root)))
    refused_drop = _refused(cat.drop_namespace)
    listed = cat.list_tables()
    rows = [(namespace, name, cat.table_exists(name), spark.table(f"`{namespace}`.`{name}`").count() if name in listed else None,
             refused_duplicate, refused_drop) for name in ("applied", "applied_draft", "members")]
    return spark.createDataFrame(rows, "namespace string, table_name string, table_exists boolean, cells bigint, "
                                       "duplicate_refused boolean, nonempty_drop_refused boolean")


def _refused(action) -> bool:
    try:
        action()
    except AnalysisException:
        return True
    return False


# ---------------------------------------------------------------------------
# Independent SQL (DuckDB) used as test oracles

CELL_BULK_LOAD_SQL = """
SELECT CAST(viewer_id AS VARCHAR) AS row_key, 'info' AS family, qualifier, value FROM (
  UNPIVOT (SELECT viewer_id, CAST(age AS VARCHAR) AS age, gender, occupation, zip FROM viewers)
  ON age, gender, occupation, zip INTO NAME qualifier VALUE value)
WHERE value IS NOT NULL
"""

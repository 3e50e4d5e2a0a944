"""emberline: Spark-native analytics jobs and operators for tables and event streams.

The package is a library of plain functions from DataFrames to DataFrames:

* ``operators``  relational building blocks (rows, joins, aggregates, windows,
  sorting, sets, versioned cells, change data)
* ``functions``  column-expression helpers (id lists, tokens, times, JSON, fixed width)
* ``sources``    readers for files, landed text and message logs
* ``sinks``      writers for delimited, JSON, columnar, routed and packed output
* ``streaming``  event-time classification, alerts, patterns and Structured
  Streaming jobs with checkpoints
* ``plans``      ready-made reports that read named tables from a folder and
  compose the operators above

Every job declares its plan through the DataFrame API and leaves physical
planning to Catalyst and adaptive query execution.
"""

__all__ = ["operators", "functions", "sources", "sinks", "streaming", "plans"]


def _ship_with_closures() -> None:
    """Send emberline's own functions to Python workers by value.

    Arrow-batched functions of this package run in worker processes; pickling
    them by value means the workers need not have the package installed (as
    when it is used from a checkout), while an installed copy works the same.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_with_closures()

"""Ready-made reports.

Each module offers DataFrame-level jobs (tables in, result out) and, for each
report, a function of ``(spark, root)`` that reads the named Parquet tables in
folder ``root`` and runs the job.
"""

"""Predefined queries over a dataset directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

A query that wraps a job runs it end to end and writes its output under ``spark.checkpoint.dir``.
Where a query can be expressed in SQL, the adjacent ``<NAME>_SQL`` constant is a DuckDB reference
implementation, written for clarity rather than performance. The tests compare the two results.
"""

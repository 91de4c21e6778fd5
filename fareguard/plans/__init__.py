"""Batch jobs.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that also write tables, reports or
models take an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
Each ``*_sql`` module holds the DuckDB reference queries that the tests use to verify the corresponding jobs.
"""

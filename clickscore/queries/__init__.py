"""Predefined queries over a directory of Parquet tables, each taking ``(spark, data_dir)``.

Queries that write files use a new directory under ``spark.checkpoint.dir``. The ``*_sql``
modules contain DuckDB reference queries that give the exact expected results for tests.
"""

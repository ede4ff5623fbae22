"""Named analyses over a directory of Parquet tables, each a function of ``(spark, data_dir)``.

A plan module's companion ``*_sql`` module provides equivalent DuckDB reference queries for the tests.
"""

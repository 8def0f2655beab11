"""Batch jobs over a directory of stored tables.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write output also take
``output_dir``. Each module has a companion ``*_sql`` module with equivalent DuckDB queries, which
the tests use as reference results.
"""

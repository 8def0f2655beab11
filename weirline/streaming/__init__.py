"""Streaming jobs. Each can be stopped at any time and resumed without data loss or double counting.

Every job takes ``(spark, data_dir, output_dir, settings)``, runs until it has caught up or is asked
to stop, and returns its stored output. To resume, call it with the same ``output_dir``. Each job
module has a ``*_sql`` counterpart that defines the expected results in DuckDB SQL for the tests.
"""

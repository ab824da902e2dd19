"""Spark jobs, grouped by domain.

A job takes ``(spark, data_dir)`` and returns its result as a DataFrame. Jobs that write tables or
reports also take ``out_dir``. Jobs are composed of transformations that take and return DataFrames.

A ``.sql`` file next to a job contains the equivalent DuckDB query; the tests compare their results.
"""

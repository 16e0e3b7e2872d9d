"""Predefined jobs. Each takes a SparkSession and the tables directory, and returns a DataFrame.

A job that publishes tables also takes ``store``, the output directory. It defaults to a new
directory under ``spark.checkpoint.dir``.

Where a job can be expressed in plain SQL, a ``*_SQL`` constant next to it holds the equivalent
DuckDB query. The tests compare the job's output against this reference query.
"""

"""Named queries: functions of ``(spark, data_dir)`` over a directory of input tables.

A query that wraps a job runs it end to end in a new directory under ``spark.checkpoint.dir`` and returns the published
output. Each ``*_sql`` module holds DuckDB SQL reference implementations of the matching module's queries for the tests.
"""

"""Batch jobs.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that also write output accept a
``target`` folder, which defaults to a new folder in shared storage. Job logic lives in composable
DataFrame transformations defined alongside each job. Modules ending in ``_sql`` provide independent
DuckDB reference queries that the tests compare against.
"""

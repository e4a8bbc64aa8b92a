"""Runnable jobs: each takes ``(spark, source_dir)`` and returns a DataFrame.

``source_dir`` is a folder of raw tables stored as ``<name>.parquet``. Modules
also hold reference SQL (DuckDB dialect, over views named like the raw tables)
stating what a job returns; the tests compare each job with it.
"""

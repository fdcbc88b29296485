"""Runnable jobs: each takes a Spark session and a data directory and returns its result.

The data directory either contains ``<table>.parquet`` inputs or is a store written by a load job. Jobs that
write files take an ``output`` or ``store`` location, which defaults to a new directory under
``spark.checkpoint.dir``. Each ``*_sql`` module defines the expected results of its job module in DuckDB SQL.
"""

"""Predefined queries: functions that take ``(spark, data_dir)`` and read a folder of Parquet tables.

A query that writes tables stores them in a new subfolder of ``spark.checkpoint.dir`` and reads its result from there.
To choose the output location, call the underlying job in :mod:`strataloom.plans` directly. Each module has a companion
``*_sql`` module with an independent DuckDB SQL reference implementation, used by the tests.
"""

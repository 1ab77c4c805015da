"""Predefined queries over a data directory.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. The directory contains one ``<table>.parquet``
per table in ``claimspark.schemas.TABLES``. Intermediate output is written to a new directory
under ``spark.checkpoint.dir``.

Each ``*_sql`` module reimplements the corresponding module's queries in DuckDB SQL as an independent check.
"""

"""Predefined queries over a warehouse directory containing one ``<table>.parquet`` per table.

Every query takes ``(spark, sf_dir)`` and returns a DataFrame. Queries that write output use a new
directory under ``spark.checkpoint.dir``; call the underlying job to choose the location.
The ``*_sql`` modules provide independent DuckDB SQL reference implementations for the tests.
"""

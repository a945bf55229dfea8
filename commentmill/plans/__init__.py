"""Named queries. Each takes ``(spark, data_dir)`` and returns a DataFrame. ``data_dir`` holds ``<table>.parquet``.

Queries that run a job write to new output paths under the session's checkpoint directory. Each module has a
companion ``*_sql`` module with equivalent DuckDB SQL, which the tests use to compute expected results.
"""

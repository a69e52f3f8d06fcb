"""Named queries over a data directory. Each is a function of ``(spark, data_dir)``.

The directory contains one Parquet table per name in ``data_folder``. Queries that run a job write
its output to a new scratch directory and return the result, so the input is never modified.
``sql/`` contains DuckDB reference implementations of most queries, which the tests compare against.
"""

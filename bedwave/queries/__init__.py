"""Named queries that run with default settings on the tables in a data directory.

Each query takes a SparkSession and the data directory, and returns a DataFrame. Queries that write
tables also accept ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
Each module has a ``*_sql`` counterpart with equivalent DuckDB SQL, used as the reference in tests.
"""

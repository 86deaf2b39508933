"""Predefined analytical queries over a directory of lab tables.

Each query takes a SparkSession and the data directory and returns a DataFrame. Queries that write
data also take an ``output`` directory, which defaults to a new one under ``spark.checkpoint.dir``.
Each module is tested against the equivalent DuckDB SQL in its companion ``*_sql`` module.
"""

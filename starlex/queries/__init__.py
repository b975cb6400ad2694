"""Predefined queries. Each takes a SparkSession and a directory containing the tables as ``<name>.parquet``.

Queries that persist data write to a new path in the session's shared directory. The ``*_sql`` modules provide
equivalent DuckDB SQL to verify the results independently.
"""

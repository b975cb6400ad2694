"""Row-level transformations as native Spark expressions.

The text and token functions take and return SQL expression strings, so the same definition works both on DataFrames,
via ``pyspark.sql.functions.expr``, and in the body of a SQL function.
"""

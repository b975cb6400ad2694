"""Surrogate key generation."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, least, lit, sequence, xxhash64

from starlex.operators.rows import add_global_row_number

# Duplicate rows are numbered in runs of this size, so that a heavily duplicated row is written by many tasks.
_RUN_ROWS = 1 << 16


def add_review_ids(df: DataFrame) -> DataFrame:
    """Add a unique ``review_id`` and a 1-based ``copy_number`` within each group of duplicate rows.

    Both depend only on the row values, not on row order or partitioning. IDs come from sort positions rather than
    hashes, so they cannot collide. Duplicates are collapsed before shuffling and expanded again on output.
    """
    columns = df.columns
    row_counts = df.groupBy(*columns).agg(count("*").alias("_copies"))
    runs = row_counts.withColumn(
        "_first", explode(sequence(lit(1), "_copies", lit(_RUN_ROWS)))
    )
    runs = add_global_row_number(
        runs, [xxhash64("_first", *columns), "_first", *columns], "_run"
    )
    copy_numbers = sequence("_first", least(col("_first") + _RUN_ROWS - 1, "_copies"))
    review_id = col("_run") * _RUN_ROWS + col("copy_number") - col("_first")
    numbered = runs.withColumn("copy_number", explode(copy_numbers))
    return numbered.select(review_id.alias("review_id"), *columns, "copy_number")

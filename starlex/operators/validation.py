"""Data quality checks on the raw export, applied before cleaning."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, when

from starlex.functions.columns import has_valid_rating


def flag_invalid_reviews(reviews_df: DataFrame) -> DataFrame:
    """Deduplicate reviews, adding the row count as ``copies`` and the first failed rating or text check as ``problem``."""
    failure_reason = (
        when(col("star_rating").isNull(), "no_rating")
        .when(~has_valid_rating(), "bad_rating")
        .when(col("review_headline").isNull(), "no_headline")
        .when(col("review_body").isNull(), "no_body")
        .when(
            ~col("review_headline").rlike(r"\S") & ~col("review_body").rlike(r"\S"),
            "blank_text",
        )
    )
    return (
        reviews_df.groupBy(*reviews_df.columns)
        .agg(count("*").alias("copies"))
        .withColumn("problem", failure_reason)
    )

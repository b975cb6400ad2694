"""Queries that read, validate, split, write and update reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from starlex.operators import profiles
from starlex.operators.sampling import assign_splits
from starlex.plans import clean
from starlex.queries import inputs
from starlex.runtime import new_temp_path, repartition_if_small
from starlex.sources import splits
from starlex.sources.tables import (
    REVIEWS_SCHEMA,
    read_validated_parquet,
    read_table,
    table_path,
)


def scan_reviews(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read all columns of the raw export."""
    return spark.read.parquet(table_path(sf_dir, "raw_reviews"))


def select_review_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate the raw export's schema and select the columns needed for cleaning."""
    return read_validated_parquet(
        spark, table_path(sf_dir, "raw_reviews"), REVIEWS_SCHEMA
    )


def validate_reviews(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine reviews without a usable rating or text, and return each review's row count and failure reason."""
    results_df = clean.validate_reviews(
        spark, table_path(sf_dir, "raw_reviews"), new_temp_path(spark, "validated")
    )
    return results_df.select("review_id", "copies", "problem")


def random_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each distinct review to a split."""
    reviews_df = read_table(spark, sf_dir, "raw_reviews")
    return assign_splits(
        reviews_df.groupBy("review_id", "star_rating").agg(count("*").alias("copies"))
    )


def clean_and_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean the export, write it as three splits and read them back."""
    return clean.clean_and_split(
        spark, table_path(sf_dir, "raw_reviews"), sf_dir, new_temp_path(spark, "splits")
    )


def split_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count distinct reviews and cleaned tokens by split and rating."""
    reviews_df = repartition_if_small(read_table(spark, sf_dir, "raw_reviews"))
    return profiles.summarize_splits(
        assign_splits(inputs.load_cleaner(spark, sf_dir).clean_reviews(reviews_df))
    )


def write_splits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the cleaned reviews by split to the same path twice, and read back the result of the overwrite."""
    path = new_temp_path(spark, "splits")
    for _ in range(2):
        splits.write_splits(read_table(spark, sf_dir, "token_reviews"), path)
    return splits.read_splits(spark, path)


def read_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read only the training split."""
    return splits.read_split(spark, table_path(sf_dir, "token_reviews"), "train")


def merge_review_edits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge inserts, updates and deletes into the cleaned review table and return the active reviews."""
    reviews_path = table_path(sf_dir, "raw_reviews")
    edits_path = table_path(sf_dir, "review_edits")
    return clean.merge_review_edits(
        spark, reviews_path, edits_path, sf_dir, new_temp_path(spark, "reviews")
    )

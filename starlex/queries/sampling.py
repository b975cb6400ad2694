"""Queries that measure class imbalance in the ratings and draw samples that preserve or remove it."""

from pyspark.sql import DataFrame, SparkSession

from starlex.operators import profiles, sampling
from starlex.queries import inputs
from starlex.sources.tables import read_table


def rating_balance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each rating's share of its split, along with review length statistics."""
    return profiles.compute_rating_balance(read_table(spark, sf_dir, "token_reviews"))


def stratified_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample 20% of each split, preserving the rating distribution exactly."""
    reviews_df = read_table(spark, sf_dir, "token_reviews")
    return sampling.stratified_sample(
        reviews_df.select("review_id", "split", "star_rating")
    )


def undersample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Undersample every rating in the training split to the size of the minority class."""
    return sampling.undersample(
        inputs.read_training_split(spark, sf_dir).select("review_id", "star_rating")
    )


def approx_undersample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each training review with the sampling probability that roughly balances ratings, and a selection flag."""
    return sampling.mark_approx_undersample(
        inputs.read_training_split(spark, sf_dir).select("review_id", "star_rating")
    )

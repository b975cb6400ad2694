"""Model evaluation queries over the prediction log (``score_log``)."""

from pyspark.sql import DataFrame, SparkSession

from starlex.operators import evaluation
from starlex.sources.tables import read_table


def rating_mse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the mean squared error (MSE) of each model's raw predictions."""
    return evaluation.compute_rating_mse(read_table(spark, sf_dir, "score_log"))


def rounded_rating_mse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each model's MSE after rounding its predictions to whole stars."""
    return evaluation.compute_rounded_rating_mse(read_table(spark, sf_dir, "score_log"))


def rating_confusion(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each model's confusion matrix to expose errors on rare ratings."""
    return evaluation.compute_confusion_matrix(read_table(spark, sf_dir, "score_log"))


def product_rating_errors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare actual and predicted ratings per product to find the books a model predicts poorly."""
    scores_df = read_table(spark, sf_dir, "score_log")
    reviews_df = read_table(spark, sf_dir, "raw_reviews")
    return evaluation.compute_product_rating_errors(scores_df, reviews_df)


def rating_text_mismatches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top three reviews per product by the gap between predicted and actual rating."""
    scores_df = read_table(spark, sf_dir, "score_log")
    reviews_df = read_table(spark, sf_dir, "raw_reviews")
    return evaluation.find_rating_text_mismatches(scores_df, reviews_df)

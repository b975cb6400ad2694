"""Queries that run each streaming job over all available data in its source table."""

from pyspark.sql import DataFrame, SparkSession

from starlex.functions.columns import TOKENS_COLUMN
from starlex.plans.clean import ReviewStore
from starlex.queries import inputs
from starlex.runtime import new_temp_path
from starlex.settings import Word2VecSettings
from starlex.sources.splits import read_splits
from starlex.sources.tables import read_table, table_path
from starlex.streaming import monitors, reviews
from starlex.streaming.feeds import FileStreamSource


def _create_feed_and_output_path(
    spark: SparkSession, sf_dir: str, table: str
) -> tuple[FileStreamSource, str]:
    temp_dir = new_temp_path(spark, "stream")
    return (
        FileStreamSource(table_path(sf_dir, table), f"{temp_dir}/checkpoint"),
        f"{temp_dir}/output",
    )


def stream_clean_and_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean, deduplicate and split incoming reviews, then return the stored splits."""
    source, output_path = _create_feed_and_output_path(spark, sf_dir, "raw_reviews")
    reviews.clean_and_split(
        spark, source, inputs.load_cleaner(spark, sf_dir), output_path
    ).awaitTermination()
    return read_splits(spark, output_path)


def stream_score_reviews(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict a rating for each incoming edit that creates or updates a review."""
    source, output_path = _create_feed_and_output_path(spark, sf_dir, "review_edits")
    model = inputs.get_plain_model_location(sf_dir).load(spark)
    reviews.score_edits(
        spark, source, inputs.load_cleaner(spark, sf_dir), model, output_path
    ).awaitTermination()
    return reviews.read_edit_scores(spark, output_path)


def stream_merge_edits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert edits and return the latest cleaned version of each edited review, regardless of arrival order."""
    source, output_path = _create_feed_and_output_path(spark, sf_dir, "review_edits")
    store = ReviewStore(spark, output_path, inputs.load_cleaner(spark, sf_dir))
    reviews.merge_edits(spark, source, store).awaitTermination()
    return store.versions().select(
        "review_id", "edit_id", "withdrawn", "star_rating", TOKENS_COLUMN
    )


def stream_word_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return running counts of frequent training words, flagging those missing from the saved word model."""
    source, output_path = _create_feed_and_output_path(spark, sf_dir, "token_reviews")
    monitors.count_words(spark, source, output_path).awaitTermination()
    word_vectors_df = read_table(spark, sf_dir, "word_vectors")
    return monitors.read_frequent_words(
        spark, output_path, word_vectors_df, Word2VecSettings.min_count
    )


def stream_daily_mse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each model's daily MSE incrementally as scores arrive."""
    source, output_path = _create_feed_and_output_path(spark, sf_dir, "score_log")
    monitors.track_daily_errors(spark, source, output_path).awaitTermination()
    return monitors.read_daily_errors(spark, output_path)

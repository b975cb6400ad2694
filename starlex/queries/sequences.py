"""Queries that encode tokenized reviews as numeric input for the neural network."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starlex.functions.columns import TOKENS_COLUMN
from starlex.operators import features, profiles, sequences
from starlex.plans.rate import write_training_set
from starlex.queries import inputs
from starlex.runtime import new_temp_path, repartition_if_small
from starlex.sources.tables import read_table, table_path


def corpus_and_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the training split as token lists and numeric labels."""
    return sequences.select_tokens_and_labels(inputs.read_training_split(spark, sf_dir))


def sequence_width(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the fixed sequence width: a quarter of the longest training review's length."""
    return sequences.measure_width(inputs.read_training_split(spark, sf_dir))


def width_tradeoff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure truncation and padding for five candidate sequence widths."""
    return sequences.compute_width_tradeoff(
        read_table(spark, sf_dir, "token_reviews"), percents=(1, 5, 10, 25, 100)
    )


def approx_length_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate review length percentiles, for choosing a sequence width that is robust to outliers."""
    return profiles.compute_length_quantiles(
        read_table(spark, sf_dir, "token_reviews"), percents=(50, 75, 90, 95, 99)
    )


def tokens_to_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each review's tokens to their indexes in the saved word model."""
    reviews_df = repartition_if_small(
        read_table(spark, sf_dir, "token_reviews").select("review_id", TOKENS_COLUMN)
    )
    return sequences.tokens_to_ids(
        reviews_df, read_table(spark, sf_dir, "word_vectors")
    )


def pad_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode each review as token IDs, padded or truncated to the width fitted on the training split."""
    reviews_df = repartition_if_small(
        read_table(spark, sf_dir, "token_reviews").select(
            "review_id", "split", TOKENS_COLUMN
        )
    )
    width = sequences.fit_width(inputs.read_training_split(spark, sf_dir))
    return sequences.pad_sequences(
        reviews_df, read_table(spark, sf_dir, "word_vectors"), width
    )


def embed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the row norms and column sums of each review's embedding matrix, the saved network's input."""
    width = (
        read_table(spark, sf_dir, "rating_models")
        .filter(col("model_name") == "plain")
        .select("width")
        .first()[0]
    )
    reviews_df = read_table(spark, sf_dir, "token_reviews")
    return features.describe_embedded(
        reviews_df, inputs.word_model(spark, sf_dir), width
    )


def review_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute one feature vector per review by averaging its word vectors."""
    return features.review_vectors(
        read_table(spark, sf_dir, "token_reviews"), inputs.word_model(spark, sf_dir)
    )


def balanced_training_set(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return the network's training set: sampled, class-balanced and encoded at a fixed width."""
    splits_path = table_path(sf_dir, "token_reviews")
    word_vectors_path = table_path(sf_dir, "word_vectors")
    return write_training_set(
        spark, splits_path, word_vectors_path, new_temp_path(spark, "training-set")
    )

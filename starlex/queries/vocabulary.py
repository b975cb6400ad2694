"""Word frequency and vocabulary statistics queries."""

from pyspark.sql import DataFrame, SparkSession

from starlex.operators import profiles, vocabulary
from starlex.operators.edits import get_texts_before_and_after_edits
from starlex.queries import inputs
from starlex.runtime import repartition_if_small
from starlex.settings import NARROW_WINDOW_SETTINGS, Word2VecSettings
from starlex.sources.tables import read_table


def build_vocabulary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a vocabulary of the training split's frequent words, indexed by descending frequency."""
    return vocabulary.build_vocabulary(
        inputs.read_training_split(spark, sf_dir), Word2VecSettings.min_count
    )


def vocabulary_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report vocabulary size and out-of-vocabulary counts per split at 1, 5 and 15, for tuning ``min_count``."""
    return vocabulary.vocabulary_coverage(
        read_table(spark, sf_dir, "token_reviews"), min_counts=(1, 5, 15)
    )


def vocabulary_after_edits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the word counts changed by review edits and which words enter or leave the vocabulary."""
    texts_df = get_texts_before_and_after_edits(
        read_table(spark, sf_dir, "raw_reviews"),
        read_table(spark, sf_dir, "review_edits"),
    )
    cleaned_df = inputs.load_cleaner(spark, sf_dir).clean_reviews(
        repartition_if_small(texts_df)
    )
    return vocabulary.vocabulary_changes(cleaned_df, Word2VecSettings.min_count)


def unknown_words_by_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the monthly out-of-vocabulary rate of cleaned tokens to detect when the saved word model is stale."""
    reviews_df = inputs.read_distinct_reviews(spark, sf_dir, having=["review_date"])
    cleaned_df = inputs.load_cleaner(spark, sf_dir).clean_reviews(reviews_df)
    return vocabulary.unknown_words_by_month(
        cleaned_df, read_table(spark, sf_dir, "word_vectors")
    )


def context_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the training split's word co-occurrences in a narrow context window (the Word2Vec training pairs)."""
    return vocabulary.context_pairs(
        inputs.read_training_split(spark, sf_dir),
        NARROW_WINDOW_SETTINGS.min_count,
        NARROW_WINDOW_SETTINGS.window,
    )


def word_rating_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report which words in the training split are associated with high or low ratings."""
    return vocabulary.word_rating_profile(
        inputs.read_training_split(spark, sf_dir), min_reviews=5
    )


def approx_vocabulary_size(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the distinct word count per split, for sizing a word model before training."""
    return profiles.estimate_vocabulary_size(read_table(spark, sf_dir, "token_reviews"))


def approx_frequent_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the 50 most frequent words per rating, as stop word candidates."""
    return profiles.estimate_frequent_words(
        read_table(spark, sf_dir, "token_reviews"), places=50
    )

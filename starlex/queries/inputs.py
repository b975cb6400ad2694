"""Shared helpers for loading query inputs from a directory of tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starlex.functions.columns import in_split
from starlex.operators.cleaning import TextCleaner
from starlex.operators.word_model import WordModel
from starlex.runtime import repartition_if_small
from starlex.settings import CleaningSettings
from starlex.sources.lexicons import load_lexicon
from starlex.sources.models import ModelLocation
from starlex.sources.tables import read_table, table_path


def load_cleaner(
    spark: SparkSession, data_dir: str, settings: CleaningSettings = CleaningSettings()
) -> TextCleaner:
    """Build a text cleaner from the word lists in ``data_dir``."""
    return TextCleaner(load_lexicon(spark, data_dir), settings)


def read_distinct_reviews(
    spark: SparkSession, data_dir: str, having: Sequence[str]
) -> DataFrame:
    """Read raw reviews, drop rows with a null in any ``having`` column, and deduplicate by ``review_id``."""
    reviews_df = read_table(spark, data_dir, "raw_reviews")
    for column_name in having:
        reviews_df = reviews_df.filter(col(column_name).isNotNull())
    return repartition_if_small(reviews_df.dropDuplicates(["review_id"]))


def read_training_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training split of the tokenized reviews."""
    return read_table(spark, data_dir, "token_reviews").filter(in_split("train"))


def word_model(spark: SparkSession, data_dir: str) -> WordModel:
    """Load the saved word model."""
    return WordModel.of(read_table(spark, data_dir, "word_vectors"))


def get_plain_model_location(data_dir: str) -> ModelLocation:
    """Return the location of the saved rating model that has no hidden layer."""
    return ModelLocation(
        table_path(data_dir, "rating_models"),
        table_path(data_dir, "word_vectors"),
        "plain",
    )

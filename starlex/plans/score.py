"""Batch inference of ratings from raw review text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size

from starlex.functions.columns import words
from starlex.operators.cleaning import TextCleaner
from starlex.runtime import repartition_if_small
from starlex.settings import Settings
from starlex.sources import files
from starlex.sources.lexicons import load_lexicon
from starlex.sources.models import ModelLocation
from starlex.sources.tables import REVIEWS_SCHEMA, read_validated_parquet


def score_raw_reviews(
    spark: SparkSession,
    reviews: str,
    word_lists: str,
    model: ModelLocation,
    output: str,
    settings: Settings = Settings(),
) -> DataFrame:
    """Overwrite ``output`` with one score per review. Reviews without words are also scored, with ``has_text`` false.

    Deduplication runs after scoring, so the shuffle moves scores rather than review text.
    """
    files.require_no_path_overlap(spark, output, reviews, model.path)
    rating_model = model.load(spark)
    raw_df = read_validated_parquet(spark, reviews, REVIEWS_SCHEMA).drop(
        "product_title"
    )
    cleaned_df = TextCleaner(
        load_lexicon(spark, word_lists), settings.cleaning
    ).clean_reviews(repartition_if_small(raw_df))
    scores_df = rating_model.predict(
        cleaned_df.withColumn("has_text", array_size(words()) > 0)
    ).dropDuplicates(["review_id"])
    files.replace(scores_df, output)
    return spark.read.schema(scores_df.schema).parquet(output)

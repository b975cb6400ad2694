"""Streaming aggregations stored in keyed tables. Each micro-batch upserts only the aggregates it changed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count
from pyspark.sql.streaming import StreamingQuery

from starlex.functions.columns import in_split, squared_error, utc_date, words
from starlex.operators.evaluation import is_valid_score
from starlex.operators.vocabulary import count_with_reviews, mark_new_words
from starlex.sources.keyed_table import KeyedTable
from starlex.sources.tables import SCORE_LOG_SCHEMA, SPLIT_REVIEWS_SCHEMA
from starlex.streaming.feeds import FileStreamSource, deduplicate_stream


def count_words(
    spark: SparkSession, reviews: FileStreamSource, output: str
) -> StreamingQuery:
    """Maintain each word's occurrence count and review count over incoming training reviews."""
    counts_df = count_with_reviews(
        reviews.read(spark, SPLIT_REVIEWS_SCHEMA).filter(in_split("train")),
        words(),
        "word",
    )
    table = _get_word_counts_table(spark, output)
    return reviews.start(counts_df, lambda batch_df, _: table.merge(batch_df))


def read_frequent_words(
    spark: SparkSession, output: str, known_words_df: DataFrame, min_count: int
) -> DataFrame:
    """Return words with at least ``min_count`` occurrences, flagged ``is_new`` if absent from ``known_words_df``."""
    return mark_new_words(
        _get_word_counts_table(spark, output)
        .read()
        .filter(col("occurrences") >= min_count),
        known_words_df,
    )


def track_daily_errors(
    spark: SparkSession, scores: FileStreamSource, output: str
) -> StreamingQuery:
    """Maintain error metrics per model and UTC day. Late scores update their event date, however late they arrive."""
    valid_df = (
        scores.read(spark, SCORE_LOG_SCHEMA)
        .filter(is_valid_score())
        .withColumn("score_day", utc_date("scored_at"))
    )
    daily_errors_df = (
        deduplicate_stream(valid_df.drop("review_id", "scored_at"), "score_id")
        .groupBy("model_name", "score_day")
        .agg(
            count("*").alias("scores"),
            avg("prediction").alias("mean_prediction"),
            avg(squared_error()).alias("mse"),
        )
    )
    table = _get_daily_errors_table(spark, output)
    return scores.start(daily_errors_df, lambda batch_df, _: table.merge(batch_df))


def read_daily_errors(spark: SparkSession, output: str) -> DataFrame:
    """Return the latest error metrics for each model and day."""
    return _get_daily_errors_table(spark, output).read()


# Counts increase monotonically, so both tables use the count to identify the latest row for each key.


def _get_word_counts_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(
        spark,
        path,
        "word string, occurrences bigint, reviews bigint",
        ["word"],
        ["occurrences"],
    )


def _get_daily_errors_table(spark: SparkSession, path: str) -> KeyedTable:
    schema = "model_name string, score_day date, scores bigint, mean_prediction double, mse double"
    return KeyedTable(spark, path, schema, ["model_name", "score_day"], ["scores"])

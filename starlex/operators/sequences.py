"""Encoding of token lists as fixed-width index sequences."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    array_size,
    coalesce,
    col,
    concat,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    transform,
    when,
)

from starlex.functions.columns import (
    TOKENS_COLUMN,
    in_split,
    token_sequence,
    sequence_length,
)
from starlex.operators.dictionary import translate
from starlex.runtime import checkpoint
from starlex.settings import SampleSettings


def select_tokens_and_labels(reviews: DataFrame) -> DataFrame:
    """Select each review's ID, its non-null token list and its rating as a numeric label."""
    return reviews.select(
        "review_id",
        token_sequence().alias("tokens"),
        col("star_rating").cast("double").alias("label"),
    )


def measure_width(
    reviews: DataFrame, fraction: float = SampleSettings.width_fraction
) -> DataFrame:
    """Return one row with the number of ``reviews``, the ``longest`` length and ``fraction`` of it as the ``width``."""
    max_length = F.max(sequence_length())
    width = floor(max_length * lit(fraction).cast("decimal(18,9)")).cast("int")
    return reviews.agg(
        F.count("*").alias("reviews"), max_length.alias("longest"), width.alias("width")
    )


def fit_width(
    reviews: DataFrame,
    fraction: float = SampleSettings.width_fraction,
    min_width: int = 0,
) -> int:
    """Return the width computed by ``measure_width``, with a lower bound of ``min_width``."""
    return max(measure_width(reviews, fraction).first()["width"] or 0, min_width)


def tokens_to_ids(reviews: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Replace tokens with ``ids`` (their ``word_index``, or 0 if out of vocabulary) and count ``unknown_tokens``."""
    word_indices = vocabulary.select("word", "word_index")
    encoded = translate(
        reviews.withColumn(TOKENS_COLUMN, token_sequence()),
        TOKENS_COLUMN,
        word_indices,
        "ids",
    ).drop(TOKENS_COLUMN)
    return encoded.withColumns(
        {
            "ids": transform("ids", lambda index: coalesce(index, lit(0))),
            "unknown_tokens": array_size(F.filter("ids", isnull)),
        }
    )


def pad_sequences(reviews: DataFrame, vocabulary: DataFrame, width: int) -> DataFrame:
    """Replace tokens with ``ids``, truncated or zero-padded to ``width``. ``used_length`` excludes the padding."""
    encoded = tokens_to_ids(
        reviews.withColumn(TOKENS_COLUMN, F.slice(token_sequence(), 1, width)),
        vocabulary,
    )
    padding = array_repeat(lit(0).cast("long"), width - array_size("ids"))
    padded_columns = {"ids": concat("ids", padding), "used_length": array_size("ids")}
    return encoded.drop("unknown_tokens").withColumns(padded_columns)


def compute_width_tradeoff(reviews: DataFrame, percents: Sequence[int]) -> DataFrame:
    """Measure truncation and padding per split for each width, given as a percentage of the longest training review."""
    histogram = checkpoint(
        reviews.groupBy("split", sequence_length().alias("length")).count()
    )
    max_train_length = histogram.agg(
        F.max(when(in_split("train"), col("length")).otherwise(0)).cast("long")
    ).scalar()
    length = col("length")
    width = col("width")
    count = col("count")
    return (
        histogram.select("*", explode(lit(list(percents))).alias("width_percent"))
        .withColumn(
            "width", floor(max_train_length * col("width_percent") / 100).cast("int")
        )
        .groupBy("width_percent", "split", "width")
        .agg(
            F.sum(when(length > width, count).otherwise(0)).alias("cut_reviews"),
            F.sum(least(length, width) * count).alias("kept_tokens"),
            F.sum(greatest(length - width, lit(0)) * count).alias("lost_tokens"),
            F.sum(greatest(width - length, lit(0)) * count).alias("padding_cells"),
        )
    )

"""Shared constants and column expressions for cleaned reviews."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    array_size,
    coalesce,
    col,
    date_from_unix_date,
    exists,
    floor,
    lit,
    unix_seconds,
)

TOKENS_COLUMN = "review_body_clean"
STAR_RATINGS = (1, 2, 3, 4, 5)
SPLITS = ("train", "validation", "test")


def has_valid_rating(rating_col: str = "star_rating") -> Column:
    """Check whether the rating is within the valid range."""
    return col(rating_col).between(STAR_RATINGS[0], STAR_RATINGS[-1])


def in_split(*names: str) -> Column:
    """Check whether the review belongs to one of the named splits."""
    return col("split").isin(*names)


def words(tokens_col: str = TOKENS_COLUMN) -> Column:
    """Return a review's tokens without the ``''`` placeholder. A null array becomes an empty array."""
    return coalesce(array_remove(tokens_col, ""), array())


def token_sequence(tokens_col: str = TOKENS_COLUMN) -> Column:
    """Return the encoder's input tokens. A null array becomes ``['']``, like any review with no words."""
    return coalesce(tokens_col, array(lit("")))


def sequence_length(tokens_col: str = TOKENS_COLUMN) -> Column:
    """Return the length of a review's encoded sequence."""
    return coalesce(array_size(tokens_col), lit(1))


def squared_error(prediction: Column | str = "prediction") -> Column:
    """Return the squared error between a prediction and the review's rating."""
    error = col("star_rating") - (
        col(prediction) if isinstance(prediction, str) else prediction
    )
    return error * error


def utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(floor(unix_seconds(timestamp_col) / 86_400).cast("int"))


def is_nonzero_vector(vector: Column | str = "vector") -> Column:
    """Check whether a vector has a nonzero element, so that its cosine similarity is defined."""
    return exists(vector, lambda value: value != 0)

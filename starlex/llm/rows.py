"""Shared helpers for the corpus operators: deduplication by id, exact duplicate detection and expression binding."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    make_valid_utf8,
    max_by,
    struct,
    to_json,
    transform,
)

from starlex.operators.rows import salted_join_by_count
from starlex.runtime import BROADCAST_BYTES, ScratchSpace, materialize

# Estimated size of one id in a broadcast hash table.
_BYTES_PER_ID = 48


def all_columns(df: DataFrame) -> list[Column]:
    """Return all columns in order, quoting their names to handle special characters."""
    return [col(f"`{name.replace('`', '``')}`") for name in df.columns]


def deduplicate_by_id(df: DataFrame, key: str) -> DataFrame:
    """Return exactly one row per id, with ``key`` cast to bigint.

    Rows with a null id cannot be referenced and are dropped. Among rows with the same id, the one whose JSON
    representation sorts last is kept. Only the ids are shuffled to check for duplicates.
    """
    df = df.withColumn(key, col(key).cast("bigint")).filter(col(key).isNotNull())
    duplicate_ids = df.groupBy(key).count().filter("count > 1").select(key)
    if duplicate_ids.isEmpty():
        return df
    duplicate_ids = materialize(duplicate_ids)
    duplicate_rows = df.select(key, struct("*").alias("row")).join(
        duplicate_ids, key, "left_semi"
    )
    deduplicated = (
        duplicate_rows.groupBy(key)
        .agg(max_by("row", to_json("row")).alias("row"))
        .select("row.*")
    )
    return materialize(deduplicated).unionByName(
        df.join(duplicate_ids, key, "left_anti")
    )


def broadcast_if_small(ids: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized id table if it fits in ``BROADCAST_BYTES``, to avoid shuffling texts."""
    return (
        broadcast(ids)
        if ids.count() * _BYTES_PER_ID <= BROADCAST_BYTES.of(ids.sparkSession)
        else ids
    )


def find_exact_duplicates(
    df: DataFrame, key: str, digest_col: str, scratch: ScratchSpace
) -> DataFrame:
    """Return rows that share ``digest_col`` with a smaller ``key``, adding the smallest such key as ``original``."""
    originals = df.groupBy(digest_col).agg(
        F.min(key).alias("original"), count("*").alias("count")
    )
    duplicates = salted_join_by_count(
        df, scratch.store(originals.filter("count > 1")), [digest_col], [key]
    )
    return duplicates.filter(col(key) != col("original")).drop("count")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` only once no matter how often it is referenced."""
    return transform(array(value), lambda x: func(x))[0]


def text_or_empty(text: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 sequences with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def concat_bytes(chunks: Column) -> Column:
    """Concatenate an array of binary values. Both casts preserve the bytes exactly."""
    return array_join(chunks.cast("array<string>"), "").cast("binary")

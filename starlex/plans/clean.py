"""Jobs that validate, clean and split raw reviews, and incrementally update the cleaned table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from starlex.operators.cleaning import TextCleaner
from starlex.operators.edits import (
    EDIT_ORDER,
    add_baseline_edit_columns,
    get_latest_edits,
)
from starlex.operators.sampling import assign_splits
from starlex.operators.validation import flag_invalid_reviews
from starlex.runtime import repartition_if_small
from starlex.settings import Settings
from starlex.sources import files
from starlex.sources.keyed_table import KeyedTable
from starlex.sources.lexicons import load_lexicon
from starlex.sources.splits import read_splits, write_splits
from starlex.sources.tables import (
    CLEANED_REVIEWS_SCHEMA,
    REVIEW_EDITS_SCHEMA,
    REVIEWS_SCHEMA,
    read_validated_parquet,
)


def validate_reviews(spark: SparkSession, reviews: str, output: str) -> DataFrame:
    """Deduplicate reviews and write them to ``output/verdict=accepted``, or to ``verdict=quarantine`` with a reason."""
    files.require_no_path_overlap(spark, output, reviews)
    flagged_df = flag_invalid_reviews(
        read_validated_parquet(spark, reviews, REVIEWS_SCHEMA)
    )
    verdict = when(col("problem").isNull(), "accepted").otherwise("quarantine")
    files.replace(flagged_df.withColumn("verdict", verdict), output, "verdict")
    return _read_validation_results(spark, output)


def read_accepted_reviews(spark: SparkSession, output: str) -> DataFrame:
    """Read the reviews accepted by ``validate_reviews``, keeping only the export's columns."""
    return (
        _read_validation_results(spark, output)
        .filter(col("verdict") == "accepted")
        .drop("copies", "problem", "verdict")
    )


def _read_validation_results(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.schema(
        f"{REVIEWS_SCHEMA}, copies bigint, problem string, verdict string"
    ).parquet(output)


def clean_and_split(
    spark: SparkSession,
    reviews: str,
    word_lists: str,
    output: str,
    settings: Settings = Settings(),
    drop_copies: bool = False,
) -> DataFrame:
    """Clean the export and overwrite the splits at ``output`` in a single pass that shuffles only to deduplicate."""
    files.require_no_path_overlap(spark, output, reviews)
    raw_df = read_validated_parquet(spark, reviews, REVIEWS_SCHEMA)
    if drop_copies:
        raw_df = raw_df.dropDuplicates(["review_id"])
    cleaner = TextCleaner(load_lexicon(spark, word_lists), settings.cleaning)
    write_splits(
        assign_splits(
            cleaner.clean_reviews(repartition_if_small(raw_df)), settings.split
        ),
        output,
    )
    return read_splits(spark, output)


class ReviewStore:
    """A persistent table holding the latest cleaned version of every review.

    A withdrawn review is kept as a tombstone row, so that a late-arriving older edit cannot restore it.
    """

    def __init__(self, spark: SparkSession, path: str, cleaner: TextCleaner) -> None:
        schema = f"{CLEANED_REVIEWS_SCHEMA}, edit_id bigint, edited_at timestamp, withdrawn boolean"
        self._table = KeyedTable(spark, path, schema, ["review_id"], EDIT_ORDER)
        self._cleaner = cleaner

    def exists(self) -> bool:
        """Return whether the table has been written."""
        return self._table.exists()

    def load_export(self, reviews: DataFrame) -> None:
        """Overwrite the table with a full export, which is treated as older than every edit."""
        deduplicated_df = repartition_if_small(reviews.dropDuplicates(["review_id"]))
        self._table.overwrite(
            add_baseline_edit_columns(self._cleaner.clean_reviews(deduplicated_df))
        )

    def merge(self, edits: DataFrame) -> None:
        """Upsert edits idempotently and in any order. Only the latest edit of each review is cleaned."""
        self._table.merge(
            self._cleaner.clean_reviews(repartition_if_small(get_latest_edits(edits)))
        )

    def versions(self) -> DataFrame:
        """Return the latest version of every review, including tombstones."""
        return self._table.read()

    def current(self) -> DataFrame:
        """Return the active reviews, each with the ``edit_id`` of its latest edit, if any."""
        return self.versions().filter(~col("withdrawn")).drop("edited_at", "withdrawn")


def merge_review_edits(
    spark: SparkSession,
    reviews: str,
    edits: str,
    word_lists: str,
    table: str,
    settings: Settings = Settings(),
) -> DataFrame:
    """Merge edits into the cleaned ``table``, initializing it from the export on the first run."""
    store = ReviewStore(
        spark, table, TextCleaner(load_lexicon(spark, word_lists), settings.cleaning)
    )
    if not store.exists():
        store.load_export(read_validated_parquet(spark, reviews, REVIEWS_SCHEMA))
    store.merge(read_validated_parquet(spark, edits, REVIEW_EDITS_SCHEMA))
    return store.current()

"""Ingestion jobs that add the ``review_id`` key required by downstream jobs to reviews that lack one."""

from pyspark.sql import DataFrame, SparkSession

from starlex.functions.columns import SPLITS
from starlex.operators.keys import add_review_ids
from starlex.sources import files
from starlex.sources.splits import SplitPaths, read_splits, write_splits
from starlex.sources.tables import (
    CLEANED_CONTENT_SCHEMA,
    CLEANED_REVIEWS_SCHEMA,
    REVIEW_CONTENT_SCHEMA,
    REVIEWS_SCHEMA,
    read_validated_parquet,
)


def add_export_keys(spark: SparkSession, reviews: str, output: str) -> DataFrame:
    """Copy an export with only product, title, headline, body and rating columns, adding a surrogate key to each row.

    No rows are dropped or merged. ``copy_number`` distinguishes duplicate rows.
    """
    files.require_no_path_overlap(spark, output, reviews)
    files.replace(
        add_review_ids(read_validated_parquet(spark, reviews, REVIEW_CONTENT_SCHEMA)),
        output,
    )
    return spark.read.schema(f"{REVIEWS_SCHEMA}, copy_number bigint").parquet(output)


def import_split_folders(
    spark: SparkSession, folders: SplitPaths, output: str
) -> DataFrame:
    """Import cleaned reviews from one directory per split, add surrogate keys, and write them partitioned by split.

    Every split gets a partition directory, even if empty, so jobs can read either ``output`` or the per-split paths.
    """
    files.require_no_path_overlap(spark, output, *folders)
    write_splits(add_review_ids(folders.read(spark, CLEANED_CONTENT_SCHEMA)), output)
    for missing_partition in {f"split={name}" for name in SPLITS} - set(
        files.children(spark, output)
    ):
        files.replace(
            files.create_small_dataframe(spark, [], CLEANED_REVIEWS_SCHEMA),
            f"{output}/{missing_partition}",
        )
    return read_splits(spark, output)

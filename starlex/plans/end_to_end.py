"""A three-stage pipeline from raw reviews to an evaluated rating model. Completed stages are skipped on restart."""

import logging
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count

from starlex.functions.columns import has_valid_rating, words
from starlex.operators.evaluation import compute_errors_by_rating
from starlex.plans.clean import clean_and_split
from starlex.plans.embed import train_word_vectors
from starlex.plans.rate import read_scores, train_and_evaluate
from starlex.settings import Settings
from starlex.sources import files
from starlex.sources.lexicons import WORD_LISTS
from starlex.sources.splits import read_splits
from starlex.sources.tables import table_path

log = logging.getLogger(__name__)

_COMPLETION_MARKER_SCHEMA = "inputs string, run string"


def run_rating_pipeline(
    spark: SparkSession,
    reviews: str,
    word_lists: str,
    output: str,
    settings: Settings = Settings(),
) -> DataFrame:
    """Write ``splits``, ``word_model`` and ``rating`` under ``output``, and return counts and test error by rating.

    A stage is skipped if it completed with the same settings and no upstream stage was rerun. Skipping the first stage
    also requires the export and word list files to have unchanged names, sizes and modification times.
    """
    splits_path, word_model_path, rating_path = (
        f"{output}/{name}" for name in ("splits", "word_model", "rating")
    )
    source_fingerprint = files.fingerprint_files(
        spark, reviews, *(table_path(word_lists, name) for name in WORD_LISTS)
    )
    cleaning_run_id = _run_stage_if_needed(
        spark,
        receipt=f"{output}/receipts/splits",
        inputs=(source_fingerprint, settings.cleaning, settings.split),
        outputs=[splits_path],
        stage=lambda: clean_and_split(
            spark, reviews, word_lists, splits_path, settings, drop_copies=True
        ),
    )
    embedding_run_id = _run_stage_if_needed(
        spark,
        receipt=f"{output}/receipts/word_model",
        inputs=(cleaning_run_id, settings.word2vec),
        outputs=[word_model_path],
        stage=lambda: train_word_vectors(spark, splits_path, word_model_path, settings),
    )
    _run_stage_if_needed(
        spark,
        receipt=f"{output}/receipts/rating",
        inputs=(embedding_run_id, settings.sample, settings.network),
        outputs=[f"{rating_path}/{name}" for name in ("model", "history", "scores")],
        stage=lambda: train_and_evaluate(
            spark, splits_path, word_model_path, rating_path, settings
        ),
    )

    counts_df = (
        read_splits(spark, splits_path)
        .filter(has_valid_rating())
        .groupBy("star_rating")
        .agg(count("*").alias("reviews"), F.sum(array_size(words())).alias("tokens"))
    )
    errors_df = compute_errors_by_rating(
        read_scores(spark, rating_path)
    ).withColumnRenamed("reviews", "test_reviews")
    return counts_df.join(errors_df, "star_rating", "left").fillna({"test_reviews": 0})


def _run_stage_if_needed(
    spark: SparkSession,
    receipt: str,
    inputs: tuple,
    outputs: Sequence[str],
    stage: Callable,
) -> str:
    """Run ``stage`` unless the completion marker at ``receipt`` matches ``inputs``. Return the latest run ID."""
    if all(files.is_write_complete(spark, path) for path in (receipt, *outputs)):
        marker = (
            spark.read.schema(_COMPLETION_MARKER_SCHEMA)
            .parquet(receipt)
            .filter(col("inputs") == repr(inputs))
            .first()
        )
        if marker:
            log.info("keeping %s", ", ".join(outputs))
            return marker["run"]
    # Invalidate the old marker first, so it cannot mark outputs as complete while this run overwrites them.
    files.replace(
        files.create_small_dataframe(spark, [], _COMPLETION_MARKER_SCHEMA), receipt
    )
    log.info("making %s", ", ".join(outputs))
    stage()
    run_id = uuid.uuid4().hex
    files.replace(
        files.create_small_dataframe(
            spark, [{"inputs": repr(inputs), "run": run_id}], _COMPLETION_MARKER_SCHEMA
        ),
        receipt,
    )
    return run_id

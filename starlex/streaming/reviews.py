"""Streaming jobs that clean, score and store incoming reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from starlex.operators.cleaning import TextCleaner
from starlex.operators.rating import RatingModel
from starlex.operators.sampling import assign_splits
from starlex.plans.clean import ReviewStore
from starlex.settings import SplitSettings
from starlex.sources.tables import REVIEW_EDITS_SCHEMA, REVIEWS_SCHEMA
from starlex.streaming.feeds import FileStreamSource, append_batch, deduplicate_stream

_EDIT_SCORES_SCHEMA = (
    "edit_id bigint, review_id bigint, star_rating int, prediction double"
)


def clean_and_split(
    spark: SparkSession,
    reviews: FileStreamSource,
    cleaner: TextCleaner,
    output: str,
    settings: SplitSettings = SplitSettings(),
) -> StreamingQuery:
    """Deduplicate and clean incoming reviews, then append them to the splits at ``output`` for ``read_splits``."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_batch(
            assign_splits(cleaner.clean_reviews(batch_df), settings),
            batch_id,
            output,
            "split",
        )

    return reviews.start(
        deduplicate_stream(reviews.read(spark, REVIEWS_SCHEMA), "review_id"),
        write_batch,
    )


def score_edits(
    spark: SparkSession,
    edits: FileStreamSource,
    cleaner: TextCleaner,
    model: RatingModel,
    output: str,
) -> StreamingQuery:
    """Append one predicted rating for each edit that creates or updates a review."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_batch(model.predict(cleaner.clean_reviews(batch_df)), batch_id, output)

    upserts_df = edits.read(spark, REVIEW_EDITS_SCHEMA).filter(~col("withdrawn"))
    scoring_input_df = upserts_df.select(
        "edit_id", "review_id", "star_rating", "review_headline", "review_body"
    )
    return edits.start(deduplicate_stream(scoring_input_df, "edit_id"), write_batch)


def read_edit_scores(spark: SparkSession, output: str) -> DataFrame:
    """Read the scores written by ``score_edits``."""
    return spark.read.schema(_EDIT_SCORES_SCHEMA).parquet(output).drop("batch")


def merge_edits(
    spark: SparkSession, edits: FileStreamSource, store: ReviewStore
) -> StreamingQuery:
    """Merge incoming edits into ``store``. The store handles duplicate and late edits, so the stream is stateless."""
    return edits.start(
        edits.read(spark, REVIEW_EDITS_SCHEMA),
        lambda batch_df, _: store.merge(batch_df),
    )

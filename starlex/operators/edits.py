"""Handle review inserts, updates and withdrawals that arrive after the export."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from starlex.operators.rows import get_latest_per_key

# Columns that order a review's edits from oldest to newest.
EDIT_ORDER = ("edited_at", "edit_id")
_CONTENT_COLUMNS = (
    "product_id",
    "product_title",
    "review_headline",
    "review_body",
    "star_rating",
)


def get_latest_edits(edits: DataFrame) -> DataFrame:
    """Return the latest edit for each review, with the content columns set to null for withdrawals."""
    masked_content = {
        name: when(~col("withdrawn"), col(name)) for name in _CONTENT_COLUMNS
    }
    return get_latest_per_key(
        edits.withColumns(masked_content), ["review_id"], EDIT_ORDER
    )


def add_baseline_edit_columns(reviews: DataFrame) -> DataFrame:
    """Add edit columns to exported reviews so that they sort before any real edit."""
    null_order_cols = {
        "edited_at": lit(None).cast("timestamp"),
        "edit_id": lit(None).cast("long"),
    }
    return reviews.withColumns({**null_order_cols, "withdrawn": lit(False)})


def get_texts_before_and_after_edits(reviews: DataFrame, edits: DataFrame) -> DataFrame:
    """Return each review text once, flagged by whether it is current ``before`` the edits, ``after`` them or both."""
    text_cols = ("review_headline", "review_body")
    edited_ids = edits.select("review_id").distinct().withColumn("edited", lit(True))
    exported = (
        reviews.select("review_id", *text_cols)
        .dropDuplicates(["review_id"])
        .join(edited_ids, "review_id", "left")
    )
    original_texts = exported.select(
        *text_cols, lit(True).alias("before"), col("edited").isNull().alias("after")
    )
    return original_texts.union(
        get_latest_edits(edits).select(*text_cols, lit(False), lit(True))
    )

"""Evaluation metrics and error reports for predicted ratings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    map_from_entries,
    rint,
    struct,
    try_divide,
    try_element_at,
    var_pop,
    when,
)

from starlex.functions.columns import STAR_RATINGS, has_valid_rating, squared_error
from starlex.operators.rows import get_latest_per_key, get_top_n_per_key


def is_valid_score() -> Column:
    """Check that a score has a rating from 1 to 5 and a finite prediction. Spark orders NaN above infinity."""
    return has_valid_rating() & (F.abs("prediction") < float("inf"))


def deduplicate_scores(scores: DataFrame, *extra_columns: str) -> DataFrame:
    """Deduplicate a score log, selecting the score ID, model, rating, prediction and any ``extra_columns``."""
    return scores.select(
        "score_id", "model_name", "star_rating", "prediction", *extra_columns
    ).distinct()


def get_valid_scores(scores: DataFrame, *extra_columns: str) -> DataFrame:
    """Filter out invalid scores and deduplicate the rest with ``deduplicate_scores``."""
    return deduplicate_scores(scores.filter(is_valid_score()), *extra_columns)


def compute_errors_by_rating(predictions: DataFrame) -> DataFrame:
    """Compute the number of ``reviews``, the ``mean_prediction`` and the ``mse`` for each true rating."""
    return predictions.groupBy("star_rating").agg(
        count("*").alias("reviews"),
        avg("prediction").alias("mean_prediction"),
        avg(squared_error()).alias("mse"),
    )


def compute_rating_mse(scores: DataFrame) -> DataFrame:
    """Compute each model's mean squared error, along with that of a baseline that always predicts the mean rating."""
    is_valid = is_valid_score()
    return (
        deduplicate_scores(scores)
        .groupBy("model_name")
        .agg(
            count_if(is_valid).alias("scores"),
            (count("*") - count_if(is_valid)).alias("skipped"),
            avg(when(is_valid, squared_error())).alias("mse"),
            var_pop(when(is_valid, col("star_rating"))).alias("baseline_mse"),
        )
    )


def compute_rounded_rating_mse(scores: DataFrame) -> DataFrame:
    """Compute each model's MSE and exact-match accuracy after rounding predictions half to even."""
    rounded_prediction = rint("prediction")
    return (
        get_valid_scores(scores)
        .groupBy("model_name")
        .agg(
            count("*").alias("scores"),
            avg(squared_error(rounded_prediction)).alias("rounded_mse"),
            avg((rounded_prediction == col("star_rating")).cast("double")).alias(
                "hit_share"
            ),
        )
    )


def compute_confusion_matrix(scores: DataFrame) -> DataFrame:
    """Compute each model's dense confusion matrix, with counts and shares normalized by true rating."""
    predicted_stars = rint(
        least(greatest("prediction", lit(STAR_RATINGS[0])), lit(STAR_RATINGS[-1]))
    ).cast("int")
    cell_key = struct("star_rating", "predicted_stars")
    rating_total = F.sum("scores").over(Window.partitionBy("model_name", "star_rating"))
    return (
        get_valid_scores(scores)
        .groupBy("model_name", "star_rating", predicted_stars.alias("predicted_stars"))
        .count()
        .groupBy("model_name")
        .agg(map_from_entries(collect_list(struct(cell_key, "count"))).alias("cells"))
        .withColumn("star_rating", explode(lit(list(STAR_RATINGS))))
        .withColumn("predicted_stars", explode(lit(list(STAR_RATINGS))))
        .withColumn("scores", coalesce(try_element_at("cells", cell_key), lit(0)))
        .select("model_name", "star_rating", "predicted_stars", "scores")
        .withColumn("share", try_divide("scores", rating_total))
    )


def compute_product_rating_errors(scores: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compare actual and predicted ratings for each model and product.

    Scores are pre-aggregated per review and model, so a frequently scored review does not skew the join.
    """
    review_totals = (
        get_valid_scores(scores, "review_id")
        .groupBy("review_id", "model_name")
        .agg(
            count("*").alias("scores"),
            F.sum("star_rating").alias("ratings"),
            F.sum("prediction").alias("predictions"),
            F.sum(squared_error()).alias("errors"),
        )
    )
    review_products = reviews.select("review_id", "product_id").dropDuplicates(
        ["review_id"]
    )
    return (
        review_totals.join(review_products, "review_id")
        .groupBy("model_name", "product_id")
        .agg(
            F.sum("scores").alias("scores"),
            count("*").alias("reviews"),
            (F.sum("ratings") / F.sum("scores")).alias("mean_rating"),
            (F.sum("predictions") / F.sum("scores")).alias("mean_prediction"),
            (F.sum("errors") / F.sum("scores")).alias("mse"),
        )
    )


def find_rating_text_mismatches(
    scores: DataFrame, reviews: DataFrame, min_gap: float = 2, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` reviews per product whose latest valid prediction differs most from their star rating."""
    latest_scores = get_latest_per_key(
        scores.filter(is_valid_score()).drop("model_name"),
        ["review_id"],
        ["scored_at", "score_id"],
    )
    mismatches = latest_scores.withColumn(
        "gap", F.abs(col("star_rating") - col("prediction"))
    ).filter(col("gap") >= min_gap)
    headlines = reviews.select(
        "review_id", "product_id", "review_headline"
    ).dropDuplicates(["review_id"])
    ranked = get_top_n_per_key(
        mismatches.join(headlines, "review_id"),
        ["product_id"],
        [desc("gap"), "review_id"],
        top_n,
    )
    return ranked.select(
        "product_id",
        "place",
        "review_id",
        "review_headline",
        "star_rating",
        "prediction",
        "gap",
    )

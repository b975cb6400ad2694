"""Queries that train, save and apply rating models."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starlex.functions.columns import TOKENS_COLUMN, in_split
from starlex.operators import comparison
from starlex.operators.linear import fit_linear_model
from starlex.operators.rating import RatingModel
from starlex.plans import end_to_end, rate, score
from starlex.queries import inputs
from starlex.runtime import new_temp_path, repartition_if_small
from starlex.sources import models
from starlex.sources.tables import read_table, table_path


def _load_saved_models(spark: SparkSession, sf_dir: str) -> dict[str, RatingModel]:
    return models.import_rating_models(
        read_table(spark, sf_dir, "rating_models"), inputs.word_model(spark, sf_dir)
    )


def _get_training_paths(spark: SparkSession, sf_dir: str) -> tuple[str, str, str]:
    return (
        table_path(sf_dir, "token_reviews"),
        table_path(sf_dir, "word_vectors"),
        new_temp_path(spark, "rating"),
    )


def predict_ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict a rating for every tokenized review using the saved model."""
    reviews_df = read_table(spark, sf_dir, "token_reviews").select(
        "review_id", "star_rating", TOKENS_COLUMN
    )
    return (
        inputs.get_plain_model_location(sf_dir)
        .load(spark)
        .predict(repartition_if_small(reviews_df))
    )


def explain_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each token's effect on the saved model's prediction for every held-out review."""
    held_out_df = read_table(spark, sf_dir, "token_reviews").filter(
        in_split("validation", "test")
    )
    return (
        inputs.get_plain_model_location(sf_dir)
        .load(spark)
        .explain(repartition_if_small(held_out_df.select("review_id", TOKENS_COLUMN)))
    )


def score_raw_reviews(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every distinct raw review with the saved model, write the scores and read them back."""
    reviews_path = table_path(sf_dir, "raw_reviews")
    output_path = new_temp_path(spark, "scores")
    return score.score_raw_reviews(
        spark,
        reviews_path,
        sf_dir,
        inputs.get_plain_model_location(sf_dir),
        output_path,
    )


def compare_rating_models(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each saved model's held-out error, separately for truncated and untruncated reviews."""
    return comparison.compare_rating_models(
        read_table(spark, sf_dir, "token_reviews"), _load_saved_models(spark, sf_dir)
    )


def rating_model_io(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Save and reload every model with its encoder, and return the reloaded weights."""

    def round_trip_model(name: str, model: RatingModel) -> DataFrame:
        path = new_temp_path(spark, "rating-model")
        models.save_rating_model(model, path)
        loaded_model = models.load_rating_model(spark, path)
        return models.build_tensor_table(spark, loaded_model.weights).select(
            lit(name).alias("model_name"),
            "*",
            lit(loaded_model.encoder.width).alias("width"),
            lit(loaded_model.encoder.words.vocabulary_size)
            .cast("long")
            .alias("vocabulary_size"),
        )

    return reduce(
        DataFrame.union,
        (
            round_trip_model(name, model)
            for name, model in _load_saved_models(spark, sf_dir).items()
        ),
    )


def linear_rating_baseline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a ridge regression on mean word vectors and predict a rating for every tokenized review."""
    model = fit_linear_model(
        inputs.read_training_split(spark, sf_dir), inputs.word_model(spark, sf_dir)
    )
    return model.predict(
        read_table(spark, sf_dir, "token_reviews").select(
            "review_id", "split", "star_rating", TOKENS_COLUMN
        )
    )


def fit_rating_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train the model on the full balanced training split and score all held-out reviews."""
    return rate.train_on_whole_split(spark, *_get_training_paths(spark, sf_dir))


def loss_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train on the sampled splits and return the training and validation loss per epoch."""
    return rate.train_on_sample(spark, *_get_training_paths(spark, sf_dir))


def train_and_evaluate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample and balance the data, train and save the model, and report its test error by rating."""
    return rate.train_and_evaluate(spark, *_get_training_paths(spark, sf_dir))


def raw_to_rating_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the restartable pipeline: clean reviews, train word vectors, then train and evaluate the rating model."""
    reviews_path = table_path(sf_dir, "raw_reviews")
    return end_to_end.run_rating_pipeline(
        spark, reviews_path, sf_dir, new_temp_path(spark, "end-to-end")
    )

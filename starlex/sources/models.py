"""Save and load word models, encoders and rating models."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from starlex.kernels.arrays import list_lengths, to_matrix
from starlex.kernels.lstm import Weights
from starlex.operators.rating import SequenceEncoder, RatingModel
from starlex.operators.word_model import ModelError, WordModel
from starlex.sources import files
from starlex.sources.tables import (
    RATING_MODELS_SCHEMA,
    WORD_VECTORS_SCHEMA,
    read_validated_parquet,
    require_columns,
)

_ENCODER_SCHEMA = "width int, skip_padding boolean, vocabulary_size bigint"
_TENSORS_SCHEMA = "tensor string, shape array<int>, weights array<float>"
# Networks are collected to the driver in full, so cap how many are imported at once.
_MAX_NETWORKS = 100


def save_word_model(model: WordModel, path: str) -> None:
    """Overwrite the model at ``path``. Every row stores the vocabulary size so missing files are detected on load."""
    files.replace(build_embedding_table(model), path)


def build_embedding_table(model: WordModel) -> DataFrame:
    """Return the embedding matrix as one row per word, with the vocabulary size and vector size."""
    return model.vectors.select(
        "word",
        "word_index",
        "vector",
        lit(model.vocabulary_size).cast("long").alias("vocabulary_size"),
        lit(model.vector_size).alias("vector_size"),
    )


def load_word_model(spark: SparkSession, path: str) -> WordModel:
    """Load and validate a saved model, or any Parquet table with ``word``, ``word_index`` and ``vector`` columns."""
    vectors_df = spark.read.parquet(path)
    model = WordModel.of(require_columns(vectors_df, WORD_VECTORS_SCHEMA))
    if "vocabulary_size" in vectors_df.columns and model.vocabulary_size:
        _validate_vocabulary_size(
            model, vectors_df.select("vocabulary_size").first()[0], path
        )
    return model


def build_encoder_tables(encoder: SequenceEncoder) -> dict[str, DataFrame]:
    """Build the tables that ``load_encoder`` reads, to be saved with ``files.overwrite_table_bundle``."""
    word_model = encoder.words
    metadata = {
        "width": encoder.width,
        "skip_padding": encoder.skip_padding,
        "vocabulary_size": word_model.vocabulary_size,
    }
    return {
        "encoder": files.create_small_dataframe(
            word_model.vectors.sparkSession, [metadata], _ENCODER_SCHEMA
        ),
        "words": require_columns(word_model.vectors, WORD_VECTORS_SCHEMA),
    }


def load_encoder(spark: SparkSession, path: str) -> SequenceEncoder:
    """Load the encoder that was saved with a rating model or a training set."""
    metadata = (
        files.read_bundled_table(spark, path, "encoder", _ENCODER_SCHEMA).first()
        if files.is_write_complete(spark, path)
        else None
    )
    if metadata is None:
        raise ModelError(f"{path} holds no complete save")
    word_model = WordModel.of(
        files.read_bundled_table(spark, path, "words", WORD_VECTORS_SCHEMA)
    )
    _validate_vocabulary_size(word_model, metadata["vocabulary_size"], path)
    return SequenceEncoder(word_model, metadata["width"], metadata["skip_padding"])


def build_tensor_table(spark: SparkSession, weights: Weights) -> DataFrame:
    """Return one row per weight tensor, with its shape and its values flattened in row-major order."""
    rows = [
        {"tensor": name, "shape": values.shape, "weights": values.reshape(-1)}
        for name, values in weights.items()
    ]
    return files.create_small_dataframe(spark, rows, _TENSORS_SCHEMA)


def save_rating_model(model: RatingModel, path: str) -> None:
    """Overwrite ``path`` with the model's weights and encoder, which is everything needed for scoring."""
    tensors_df = build_tensor_table(
        model.encoder.words.vectors.sparkSession, model.weights
    )
    files.overwrite_table_bundle(
        {**build_encoder_tables(model.encoder), "weights": tensors_df}, path
    )


def load_rating_model(spark: SparkSession, path: str) -> RatingModel:
    """Load a model written by ``save_rating_model``. Rejects incomplete saves and mismatched tensor shapes."""
    encoder = load_encoder(spark, path)
    tensors = files.read_bundled_table(
        spark, path, "weights", _TENSORS_SCHEMA
    ).toArrow()
    weights = {}
    for name, shape, values in zip(
        tensors["tensor"].to_pylist(), tensors["shape"].to_pylist(), tensors["weights"]
    ):
        if len(values) != np.prod(shape):
            raise ModelError(
                f"{name} has {len(values)} values, which do not fill its shape {shape}"
            )
        weights[name] = values.values.to_numpy().reshape(shape)
    return RatingModel(encoder, weights)


def import_rating_models(
    networks_df: DataFrame, word_model: WordModel
) -> dict[str, RatingModel]:
    """Build one model per row of ``networks_df``. These map padding and out-of-vocabulary tokens to word index 0."""
    arrow_table = (
        require_columns(networks_df, RATING_MODELS_SCHEMA)
        .limit(_MAX_NETWORKS + 1)
        .toArrow()
    )
    if arrow_table.num_rows > _MAX_NETWORKS:
        raise ModelError(f"choose at most {_MAX_NETWORKS} networks at a time")
    tensors = arrow_table.drop_columns(["model_name", "width"])
    models = {}
    for row_index, (name, width) in enumerate(
        zip(arrow_table["model_name"].to_pylist(), arrow_table["width"].to_pylist())
    ):
        weights = {
            tensor_name: _to_array(tensor_name, tensors[tensor_name][row_index])
            for tensor_name in tensors.column_names
        }
        models[name] = RatingModel(
            SequenceEncoder(word_model, width),
            {key: array for key, array in weights.items() if array.size},
        )
    return models


@dataclass(frozen=True)
class ModelLocation:
    """The storage location of a rating model.

    ``path`` is a directory written by ``save_rating_model``. If ``word_vectors`` is set, ``path`` is instead a table
    of networks that use those vectors, and ``name`` selects one.
    """

    path: str
    word_vectors: str | None = None
    name: str = "plain"

    def load(self, spark: SparkSession) -> RatingModel:
        """Load and validate the model."""
        if self.word_vectors is None:
            return load_rating_model(spark, self.path)
        network_df = read_validated_parquet(
            spark, self.path, RATING_MODELS_SCHEMA
        ).filter(col("model_name") == self.name)
        models = import_rating_models(
            network_df, load_word_model(spark, self.word_vectors)
        )
        if self.name not in models:
            raise ModelError(f"{self.path} holds no model named {self.name!r}")
        return models[self.name]


def _validate_vocabulary_size(model: WordModel, expected_size: int, path: str) -> None:
    if model.vocabulary_size != expected_size:
        raise ModelError(
            f"{path} holds {model.vocabulary_size} of the {expected_size} words that were saved"
        )


def _to_array(tensor_name: str, scalar: pa.Scalar) -> np.ndarray:
    if not scalar.is_valid:
        return np.empty(0, np.float32)
    if not pa.types.is_list(scalar.type):
        return np.array([scalar.as_py()], np.float32)
    if not pa.types.is_list(scalar.values.type):
        return scalar.values.to_numpy()
    if len(set(list_lengths(scalar.values))) > 1:
        raise ModelError(f"the rows of {tensor_name} differ in length")
    return to_matrix(scalar.values)

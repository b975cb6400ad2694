"""The fitted rating model: an encoder and the weights of a recurrent network."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starlex.functions.columns import TOKENS_COLUMN, token_sequence
from starlex.kernels.arrays import Embedding, Sequences, list_lengths
from starlex.kernels.lstm import Weights, predict, tensor_shapes
from starlex.operators.word_model import ModelError, WordModel

# Token budget for each chunk of leave-one-out sequences that a task builds.
_EXPLAIN_BATCH_TOKENS = 1 << 20


@dataclass(frozen=True)
class SequenceEncoder:
    """Encodes a token list as network input by truncating it to ``width`` and looking up its vectors in ``words``.

    With ``skip_padding``, a sequence ends at its last token and unknown tokens map to zero vectors. Otherwise, it
    is padded to ``width``, and both padding and unknown tokens map to the word at index 0.
    """

    words: WordModel
    width: int
    skip_padding: bool = False

    def __post_init__(self) -> None:
        if self.width < 1:
            raise ModelError(f"the sequence width must be at least 1, not {self.width}")
        if not self.words.vocabulary_size:
            raise ModelError("the word model is empty")

    def tokens(self) -> Column:
        """Return the tokens of a cleaned review, truncated to ``width``."""
        return F.slice(token_sequence(), 1, self.width).alias("tokens")

    def in_task(self) -> Callable[[pa.Table, Embedding], Sequences]:
        """Return an executor-side function that maps the ``tokens`` of a batch to embedding row indices."""
        width = self.width
        skip_padding = self.skip_padding

        def encode(batch: pa.Table, embedding: Embedding) -> Sequences:
            if skip_padding:
                return embedding.rows_of(batch["tokens"])
            return Sequences(
                embedding.padded_rows_of(batch["tokens"], width).ravel(),
                np.full(batch.num_rows, width),
            )

        return encode


@dataclass(frozen=True)
class RatingModel:
    """The encoder and weights used for scoring. Weight shapes must match each other and the word vector size."""

    encoder: SequenceEncoder
    weights: Weights

    def __post_init__(self) -> None:
        actual_shapes = {name: tensor.shape for name, tensor in self.weights.items()}
        units, hidden_units = (
            len(self.weights.get(name, ()))
            for name in ("recurrent_kernel", "hidden_bias")
        )
        expected_shapes = tensor_shapes(
            self.encoder.words.vector_size, units, hidden_units
        )
        errors = [
            f"{name} should be {expected_shapes.get(name, 'absent')} but is {actual_shapes.get(name, 'missing')}"
            for name in sorted(actual_shapes.keys() | expected_shapes.keys())
            if actual_shapes.get(name) != expected_shapes.get(name)
        ]
        if errors:
            raise ModelError("; ".join(errors))

    def predict(self, reviews: DataFrame) -> DataFrame:
        """Score cleaned reviews, replacing their tokens with a non-negative, unrounded ``prediction``."""
        weights = self.weights
        encode = self.encoder.in_task()
        passthrough_columns = [
            name for name in reviews.columns if name != TOKENS_COLUMN
        ]

        def score_batch(batch: pa.Table, embedding: Embedding) -> pa.Table:
            predictions = predict(weights, embedding.matrix, encode(batch, embedding))
            return batch.select(passthrough_columns).append_column(
                "prediction", pa.array(predictions)
            )

        schema = StructType([reviews.schema[name] for name in passthrough_columns]).add(
            "prediction", "double"
        )
        return self.encoder.words.map_batches(
            reviews.select(*passthrough_columns, self.encoder.tokens()),
            score_batch,
            schema,
        )

    def explain(self, reviews: DataFrame) -> DataFrame:
        """Return each review's ``prediction``, its input ``tokens`` and their leave-one-out ``effects``.

        A token's effect is the original prediction minus the prediction with that token removed. Removal shifts
        later tokens left, so a previously truncated token may enter the input.
        """
        weights = self.weights
        encode = self.encoder.in_task()
        width = self.encoder.width

        def score_ablated(
            tokens: pa.ChunkedArray,
            row_indices: np.ndarray,
            drop_positions: np.ndarray,
            embedding: Embedding,
        ) -> np.ndarray:
            token_indices = Sequences(
                np.arange(list_lengths(tokens).sum()), list_lengths(tokens)
            ).take(row_indices)
            token_indices = token_indices.keep(
                token_indices.positions != drop_positions[token_indices.owners]
            )
            flat_tokens = (
                pc.list_flatten(tokens).combine_chunks().take(token_indices.values)
            )
            ablated_tokens = pa.ListArray.from_arrays(
                np.append(token_indices.starts, len(flat_tokens)), flat_tokens
            )
            return predict(
                weights,
                embedding.matrix,
                encode(pa.table({"tokens": ablated_tokens}), embedding),
            )

        def explain_batch(batch: pa.Table, embedding: Embedding) -> pa.Table:
            tokens = batch["tokens"]
            input_lengths = np.minimum(list_lengths(batch["tokens"]), width)
            base_predictions = score_ablated(
                tokens,
                np.arange(len(input_lengths)),
                np.full(len(input_lengths), width),
                embedding,
            )
            effects = Sequences(
                np.repeat(base_predictions, input_lengths), input_lengths
            )
            row_indices = effects.owners
            positions = effects.positions
            chunk_size = _EXPLAIN_BATCH_TOKENS // width + 1
            for chunk in (
                slice(start, start + chunk_size)
                for start in range(0, len(row_indices), chunk_size)
            ):
                effects.values[chunk] -= score_ablated(
                    tokens, row_indices[chunk], positions[chunk], embedding
                )
            return pa.table(
                {
                    "review_id": batch["review_id"],
                    "prediction": base_predictions,
                    "tokens": pc.list_slice(tokens, 0, width),
                    "effects": pa.ListArray.from_arrays(
                        np.append(effects.starts, len(row_indices)), effects.values
                    ),
                }
            )

        truncated_reviews = reviews.select(
            "review_id", F.slice(token_sequence(), 1, width + 1).alias("tokens")
        )
        schema = "review_id bigint, prediction double, tokens array<string>, effects array<double>"
        return self.encoder.words.map_batches(truncated_reviews, explain_batch, schema)

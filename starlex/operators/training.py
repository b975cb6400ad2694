"""Distributed training of the rating network with federated averaging (McMahan et al., 2017).

The training set is shuffled once and split into blocks with a fixed number of mini-batches. In each wave, every shard
runs Adam on one block from the same initial state, and the resulting states are averaged, weighted by block size. A
task processes several blocks and sums their states. Only the average, whose size depends solely on the network's
shape, is collected to the driver.
"""

import hashlib
import math
from collections.abc import Sequence
from dataclasses import replace
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    bit_xor,
    col,
    count,
    element_at,
    expr,
    lit,
    pmod,
    transform,
    xxhash64,
)

from starlex.functions.columns import has_valid_rating
from starlex.kernels.arrays import Embedding, flatten_list_column, to_list_array
from starlex.kernels.descent import train_epoch, initial_state, get_weight_views
from starlex.kernels.lstm import predict, tensor_shapes
from starlex.operators.blocks import TrainingWaves, get_tasks_per_wave
from starlex.operators.rating import SequenceEncoder, RatingModel
from starlex.operators.rows import add_global_row_number
from starlex.operators.vector_sums import grand_total, sum_in_tree
from starlex.runtime import ScratchSpace, get_parallelism
from starlex.settings import NetworkSettings

_VALIDATION_BLOCK_ROWS = 20_000
_VALIDATION_SHARDS = 4096


class TrainingExamples:
    """Reviews with a valid rating, prepared as network input, with their row count, mean rating and checksum."""

    def __init__(self, reviews: DataFrame, encoder: SequenceEncoder) -> None:
        self.rows = reviews.filter(has_valid_rating()).select(
            "review_id", "star_rating", encoder.tokens()
        )
        stats_df = self.rows.agg(count("*"), avg("star_rating"), bit_xor(xxhash64("*")))
        self.count, self.mean_rating, self.checksum = stats_df.first()


def learning_rate(initial_rate: float, losses: Sequence[float]) -> float:
    """Return the learning rate, halved for each increase in training loss, since an increase indicates instability."""
    return initial_rate / 2 ** sum(
        current > previous for previous, current in pairwise(losses)
    )


class Trainer:
    """Trains the network one epoch at a time. The training state is the matrix described in ``kernels.descent``.

    The examples are materialized on first use and released when a ``with`` block on ``scratch`` exits.
    """

    def __init__(
        self,
        train: DataFrame,
        validation: DataFrame,
        encoder: SequenceEncoder,
        settings: NetworkSettings,
    ) -> None:
        self.encoder, self.settings = encoder, settings
        self.train = TrainingExamples(train, encoder)
        self.validation = TrainingExamples(validation, encoder)
        self.scratch = ScratchSpace(train.sparkSession)
        vector_size = encoder.words.vector_size
        self._shapes = tensor_shapes(
            vector_size,
            settings.units or max(vector_size // 4, 1),
            settings.hidden_units,
        )

    def fingerprint(self) -> str:
        """Hash every input that affects the training state, so a run only resumes from matching checkpoints."""
        word_model_checksum = self.encoder.words.checksum()
        dataset_stats = [
            (dataset.count, dataset.checksum)
            for dataset in (self.train, self.validation)
        ]
        inputs = (
            replace(self.settings, epochs=1),
            self.encoder.width,
            self.encoder.skip_padding,
            word_model_checksum,
            dataset_stats,
        )
        return hashlib.sha256(repr(inputs).encode()).hexdigest()[:16]

    def start(self) -> np.ndarray:
        """Return the initial training state."""
        return initial_state(
            self._shapes,
            self.train.mean_rating or 0.0,
            np.random.default_rng(self.settings.seed),
        )

    def model(self, state: np.ndarray) -> RatingModel:
        """Build a rating model from the weights in ``state``."""
        return RatingModel(self.encoder, get_weight_views(state, self._shapes))

    def run_epoch(
        self, state: np.ndarray, losses: Sequence[float]
    ) -> tuple[np.ndarray, float | None]:
        """Run the next epoch, given the previous epochs' ``losses``, and return the new state and training MSE."""
        if not self.train.count:
            return state, None
        rate = learning_rate(self.settings.learning_rate, losses)
        squared_error = 0.0
        for wave_index in range(self._waves.count):
            state, wave_error = self._run_wave(state, rate, len(losses), wave_index)
            squared_error += wave_error
        return state, squared_error / self.train.count

    def validation_loss(self, state: np.ndarray) -> float | None:
        """Return the validation MSE with dropout disabled, or None if the validation set is empty."""
        if not self.validation.count:
            return None
        weights = self.model(state).weights
        encode = self.encoder.in_task()

        def evaluate_block(block: pa.Table, embedding: Embedding) -> pa.Table:
            errors = (
                predict(weights, embedding.matrix, encode(block, embedding))
                - block["star_rating"].to_numpy()
            )
            block_error = [[errors @ errors]]
            return pa.table(
                {
                    "shard": block["shard"][:1],
                    "weight": [float(block.num_rows)],
                    "vector": block_error,
                }
            )

        waves, squared_error = self._held_out, 0.0
        for wave_index in range(waves.count):
            schema = "shard int, weight double, vector array<double>"
            errors_df = self.encoder.words.map_wave(
                waves, wave_index, evaluate_block, schema, frozen=True
            )
            _, total = grand_total(errors_df, waves.shards)
            squared_error += float(total[0])
        return squared_error / self.validation.count

    @cached_property
    def _waves(self) -> TrainingWaves:
        """The shuffled training set, split into blocks so that only the final mini-batch can be partial."""
        block_rows = self.settings.local_batches * self.settings.batch_size
        hashed_df = self.train.rows.withColumn("draw", xxhash64("*"))
        numbered_df = add_global_row_number(
            hashed_df, ["draw", "review_id"], "block_number"
        )
        blocks_df = numbered_df.withColumn(
            "block_number", expr(f"block_number div {block_rows}")
        )
        num_tasks = get_tasks_per_wave(
            self.settings.shards, get_parallelism(blocks_df.sparkSession)
        )
        return TrainingWaves(
            blocks_df,
            math.ceil(self.train.count / block_rows),
            self.settings.shards,
            self.scratch,
            num_tasks,
        )

    @cached_property
    def _held_out(self) -> TrainingWaves:
        """The validation set, hash-partitioned into blocks. The block layout does not affect the loss."""
        num_blocks = math.ceil(self.validation.count / _VALIDATION_BLOCK_ROWS)
        hashed_df = self.validation.rows.withColumn("draw", xxhash64("*"))
        blocks_df = hashed_df.withColumn("block_number", pmod("draw", lit(num_blocks)))
        return TrainingWaves(blocks_df, num_blocks, _VALIDATION_SHARDS, self.scratch)

    def _run_wave(
        self, state: np.ndarray, rate: float, completed_epochs: int, wave_index: int
    ) -> tuple[np.ndarray, float]:
        shapes = self._shapes
        settings = self.settings
        encode = self.encoder.in_task()

        def train_block(block: pa.Table, embedding: Embedding) -> np.ndarray:
            local_state = state.copy()
            squared_error = train_epoch(
                local_state,
                shapes,
                embedding.matrix,
                encode(block, embedding),
                block["star_rating"].to_numpy(),
                batch_size=settings.batch_size,
                rate=rate,
                dropout=settings.dropout,
                rng=np.random.default_rng(
                    [settings.seed, completed_epochs, block["block_number"][0].as_py()]
                ),
            )
            return np.append(local_state * block.num_rows, np.float32(squared_error))

        def train_block_group(block_group: pa.Table, embedding: Embedding) -> pa.Table:
            shards = pc.unique(block_group["shard"]).sort()
            total = np.zeros(state.size + 1)
            for shard in shards:
                total += train_block(
                    block_group.filter(pc.equal(block_group["shard"], shard)), embedding
                )
            return pa.table(
                {
                    "shard": shards[:1],
                    "weight": [float(block_group.num_rows)],
                    "vector": to_list_array(total[None]),
                }
            )

        schema = "shard int, weight double, vector array<double>"
        sums_df = self.encoder.words.map_wave(
            self._waves, wave_index, train_block_group, schema, frozen=True
        )
        if self._waves.tasks > 1:
            sums_df = sum_in_tree(
                sums_df.withColumn("wave", lit(wave_index)), "wave", self._waves.tasks
            )
        mean = transform("vector", lambda value: (value / col("weight")).cast("float"))
        result = sums_df.select(
            mean.alias("mean"), element_at("vector", -1).alias("squared_error")
        ).toArrow()
        means = flatten_list_column(result["mean"])
        if not np.isfinite(means).all():
            raise FloatingPointError(
                f"training overflowed in epoch {completed_epochs + 1}; lower the learning rate"
            )
        return (
            means[:-1].reshape(state.shape).copy(),
            result["squared_error"][0].as_py(),
        )

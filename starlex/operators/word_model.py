"""A word vector table and the strategies for distributing its vectors to tasks.

A model no larger than ``BROADCAST_BYTES`` is broadcast. For a larger model, the input rows are partitioned into blocks,
and each block receives one copy of every vector it needs. Neither strategy shuffles a vector per token, and both give
tasks the same interface: batches of rows and an ``Embedding`` that covers their ``tokens`` column.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    expr,
    inline,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from starlex.kernels.arrays import Embedding, iter_table_chunks, to_matrix
from starlex.operators.blocks import TrainingWaves, get_distinct_block_words
from starlex.runtime import BLOCK_TOKENS, BROADCAST_BYTES, materialize, get_parallelism

BatchTask = Callable[[pa.Table, Embedding], pa.Table]
ShardTask = Callable[[Iterable[pa.Table], Embedding], Iterable[pa.Table]]
Schema = StructType | str

_BATCH_ROWS = 10_000
_BLOCKS_PER_PARTITION = 50
# The blocks that need a word are collected into lists of at most this many blocks.
_MAX_LISTED_BLOCKS = 4096


class ModelError(ValueError):
    """Raised when a model is incomplete or its components are inconsistent."""


@dataclass(frozen=True)
class WordModel:
    """A DataFrame of ``word``, ``word_index`` and ``vector``, with its size statistics."""

    vectors: DataFrame
    vocabulary_size: int
    vector_size: int
    size_bytes: int

    @classmethod
    def of(cls, vectors_df: DataFrame) -> "WordModel":
        """Build a model from a vector table. Rejects index gaps, duplicate indexes and inconsistent vector sizes."""
        length = coalesce(array_size("vector"), lit(0))
        (
            num_words,
            num_indexes,
            min_index,
            max_index,
            min_length,
            max_length,
            word_bytes,
        ) = vectors_df.agg(
            count("*"),
            count_distinct("word_index"),
            F.min("word_index"),
            F.max("word_index"),
            F.min(length),
            F.max(length),
            F.sum(octet_length("word")),
        ).first()
        if not num_words:
            return cls(vectors_df, 0, 0, 0)
        if (num_indexes, min_index, max_index) != (num_words, 0, num_words - 1):
            raise ModelError(
                f"word_index must number the {num_words} words from 0 without gaps or repeats"
            )
        if min_length != max_length or not max_length:
            raise ModelError(
                f"word vectors must have one size, but have {min_length} to {max_length} values"
            )
        return cls(
            vectors_df, num_words, max_length, 4 * num_words * max_length + word_bytes
        )

    def checksum(self) -> int | None:
        """Return a checksum of all words, indexes and vector values."""
        return self.vectors.agg(
            bit_xor(xxhash64("word", "word_index", "vector"))
        ).first()[0]

    @property
    def is_broadcast(self) -> bool:
        """Whether the model is small enough to broadcast."""
        return self.size_bytes <= BROADCAST_BYTES.of(self.vectors.sparkSession)

    def map_batches(
        self,
        df: DataFrame,
        task: BatchTask,
        schema: Schema,
        max_rows: int | None = None,
    ) -> DataFrame:
        """Apply ``task`` to each batch of rows. Set ``max_rows`` to limit the batch size if the output is very wide."""

        def process_batches(
            batches: Iterable[pa.Table], embedding: Embedding
        ) -> Iterator[pa.Table]:
            return (task(batch, embedding) for batch in batches)

        return self.map_shards(df, process_batches, schema, max_rows)

    def map_shards(
        self,
        df: DataFrame,
        task: ShardTask,
        schema: Schema,
        max_rows: int | None = None,
    ) -> DataFrame:
        """Apply ``task`` once per shard: a partition if the model is broadcast, otherwise a block.

        Use this only when the result does not depend on how rows are assigned to shards.
        """
        batch_rows = max_rows or _BATCH_ROWS
        if self.is_broadcast:
            return self._with_broadcast(df, task, schema, batch_rows)
        # Hash on a unique row ID so that heavily duplicated rows do not skew a single block.
        materialized_df = materialize(
            df.withColumn("_row", monotonically_increasing_id())
        )
        num_rows, num_tokens = materialized_df.agg(
            count("*"), F.sum(array_size("tokens"))
        ).first()
        spark = df.sparkSession
        min_blocks = max(
            max(num_tokens or 0, num_rows) / BLOCK_TOKENS.of(spark),
            num_rows / max_rows if max_rows else 0,
        )
        num_blocks = max(math.ceil(min_blocks), get_parallelism(spark))
        blocks_df = materialized_df.withColumn(
            "block", pmod(xxhash64("_row"), lit(num_blocks)).cast("int")
        )

        def process_block(block: pa.Table, vectors: pa.Table) -> pa.Table:
            return pa.concat_tables(
                task(iter_table_chunks([block], batch_rows), _build_embedding(vectors))
            )

        num_partitions = max(
            math.ceil(num_blocks / _BLOCKS_PER_PARTITION), get_parallelism(spark)
        )
        cogroup_inputs = (
            blocks_df,
            self._vectors_of(get_distinct_block_words(blocks_df, "block")),
        )
        left, right = (
            input_df.repartitionById(num_partitions, "block").groupBy("block")
            for input_df in cogroup_inputs
        )
        return left.cogroup(right).applyInArrow(process_block, schema)

    def map_wave(
        self,
        waves: TrainingWaves,
        wave_index: int,
        task: BatchTask,
        schema: Schema,
        frozen: bool = False,
    ) -> DataFrame:
        """Apply ``task`` to each complete block, or group of blocks, in one wave, with rows sorted by ``draw``.

        Blocks are identical whether or not the model is broadcast, and only vectors are shuffled. For a ``frozen``
        model, which is reused across repeated passes over the same waves, they are shuffled only on the first pass.
        """
        grouped_blocks = waves.rows(wave_index).groupBy("block")
        if self.is_broadcast:
            embedding_bc = self._broadcast
            return grouped_blocks.applyInArrow(
                lambda block: task(
                    block.sort_by("draw"), Embedding(*embedding_bc.value)
                ),
                schema,
            )
        if frozen:
            block_vectors_df = waves.vectors(wave_index, self.vectors, self._vectors_of)
        else:
            block_vectors_df = self._vectors_of(waves.words(wave_index)).repartition(
                waves.tasks, "block"
            )
        cogrouped = grouped_blocks.cogroup(block_vectors_df.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda block, vectors: task(
                block.sort_by("draw"), _build_embedding(vectors)
            ),
            schema,
        )

    def release(self) -> None:
        """Unpersist the broadcast from the executors, if there is one. Spark resends it on next use."""
        if "_broadcast" in vars(self):
            self._broadcast.unpersist()

    @cached_property
    def _broadcast(self) -> Broadcast:
        embedding = _build_embedding(
            self.vectors.select("word", "word_index", "vector").toArrow()
        )
        return self.vectors.sparkSession.sparkContext.broadcast(tuple(embedding))

    def _with_broadcast(
        self, df: DataFrame, task: ShardTask, schema: Schema, batch_rows: int
    ) -> DataFrame:
        embedding_bc = self._broadcast

        def process_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for table in task(
                iter_table_chunks(batches, batch_rows), Embedding(*embedding_bc.value)
            ):
                yield from table.to_batches()

        return df.mapInArrow(process_partition, schema)

    def _vectors_of(self, words_df: DataFrame) -> DataFrame:
        """Look up the vector for each ``word`` in each ``block``. A null word maps to word 0, used for padding."""
        lookup_df = words_df.filter(~col("word").eqNullSafe(self._first_word)).fillna(
            {"word": self._first_word}
        )
        # Join each vector to a list of the blocks that need it, so it is replicated only after the join's shuffle.
        block_list = collect_list(
            struct(*(name for name in words_df.columns if name != "word"))
        ).alias("places")
        word_blocks_df = (
            lookup_df.groupBy("word", expr(f"block div {_MAX_LISTED_BLOCKS}"))
            .agg(block_list)
            .select("word", "places")
        )
        joined_df = word_blocks_df.join(
            self.vectors.select("word", "word_index", "vector"), "word"
        )
        exploded_df = joined_df.select("word", inline("places"), "word_index", "vector")
        # Re-alias the columns so that a cogroup can disambiguate two inputs with shared lineage.
        return exploded_df.toDF(*exploded_df.columns)

    @cached_property
    def _first_word(self) -> str:
        return self.vectors.agg(min_by("word", "word_index")).first()[0] or ""


def _build_embedding(vectors: pa.Table) -> Embedding:
    vectors = vectors.sort_by("word_index")
    return Embedding(vectors["word"].combine_chunks(), to_matrix(vectors["vector"]))

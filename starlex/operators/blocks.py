"""Group rows into blocks that fit in one task, and store the blocks in waves for repeated training passes."""

import math
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    col,
    explode_outer,
    expr,
    lit,
    pmod,
)

from starlex.functions.sql import constant
from starlex.runtime import ScratchSpace

# With this many candidate keys per bucket, the probability that a bucket gets none is about e^-64.
_CANDIDATE_KEYS_PER_BUCKET = 64
# Maximum number of blocks per task in one step. A task holds the word vectors of all its blocks in memory.
_BLOCKS_PER_TASK = 8


def get_tasks_per_wave(shards: int, num_cores: int) -> int:
    """Return the smallest number of tasks that spreads a wave's blocks evenly across all cores."""
    return min(shards, num_cores * math.ceil(shards / (num_cores * _BLOCKS_PER_TASK)))


def get_distinct_block_words(df: DataFrame, *key_cols: str) -> DataFrame:
    """Return the distinct words in each block's ``tokens``, plus one null word per block."""
    words_with_null = array_append(array_distinct("tokens"), lit(None).cast("string"))
    return df.select(*key_cols, explode_outer(words_with_null).alias("word")).distinct()


def _find_bucket_keys(spark: SparkSession, num_buckets: int) -> list[int]:
    """Return, for each bucket, an integer key that Spark hashes to that bucket."""
    by_bucket = spark.range(
        _CANDIDATE_KEYS_PER_BUCKET * num_buckets, numPartitions=1
    ).groupBy(pmod(F.hash("id"), lit(num_buckets)))
    return [key for _, key in sorted(by_bucket.min("id").collect())]


class TrainingWaves:
    """Training rows, partitioned by ``block_number`` into ``count`` waves of up to ``shards`` blocks each.

    The blocks of a wave are trained in parallel and merged before the next wave. The rows are written once, partitioned
    by wave with one bucket per task, so a step reads only its own blocks and never shuffles them. The caller assigns
    rows to blocks, so the assignment can be independent of the cluster. With fewer ``tasks`` than shards, several
    blocks go to the same task: they share one ``block`` key and are distinguished only by ``shard``.
    """

    def __init__(
        self,
        df: DataFrame,
        blocks: int,
        shards: int,
        scratch: ScratchSpace,
        tasks: int | None = None,
    ) -> None:
        self.shards = min(blocks, shards)
        self.tasks = min(self.shards, tasks or shards)
        self.count = math.ceil(blocks / shards)
        self._scratch = scratch
        self._vectors: dict[DataFrame, DataFrame] = {}
        shard = (col("block_number") % self.shards).cast("int")
        wave = expr(f"block_number div {self.shards}")
        bucket_keys = expr(
            constant(_find_bucket_keys(df.sparkSession, self.tasks), "array<bigint>")
        )
        task_index = shard % self.tasks
        partitioned = df.repartitionById(
            self.count * self.tasks, (wave * self.tasks + task_index).cast("int")
        )
        partitioned = partitioned.withColumns(
            {"shard": shard, "block": bucket_keys[task_index], "wave": wave}
        )
        self._rows = scratch.store_bucketed(partitioned, "wave", "block", self.tasks)

    def rows(self, wave_index: int) -> DataFrame:
        """Return the rows of one wave, with their ``shard`` and ``block`` key."""
        return self._rows.filter(col("wave") == wave_index)

    def vectors(
        self,
        wave_index: int,
        table: DataFrame,
        lookup_fn: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Return one wave's word vectors from ``lookup_fn``, stored once per ``table`` and bucketed like the rows."""
        if table not in self._vectors:
            word_vectors = lookup_fn(self._words).repartition(
                self.count * self.tasks, "wave", "block"
            )
            self._vectors[table] = self._scratch.store_bucketed(
                word_vectors, "wave", "block", self.tasks
            )
        return self._vectors[table].filter(col("wave") == wave_index).drop("wave")

    def words(self, wave_index: int) -> DataFrame:
        """Return the output of ``get_distinct_block_words`` for one wave."""
        return self._words.filter(col("wave") == wave_index).drop("wave")

    @cached_property
    def _words(self) -> DataFrame:
        return self._scratch.store_bucketed(
            get_distinct_block_words(self._rows, "wave", "block"),
            "wave",
            "block",
            self.tasks,
        )

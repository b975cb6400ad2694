"""Streaming Parquet sources, with helpers for deduplication and exactly-once micro-batch writes."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, lit
from pyspark.sql.streaming import StreamingQuery

from starlex.runtime import get_parallelism
from starlex.sources.files import get_size_bytes
from starlex.sources.tables import read_parquet_stream

# Duplicates and late data can arrive after any delay, so state never expires. RocksDB keeps it off-heap.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_BACKLOG_BYTES_PER_PARTITION = 4 << 30


@dataclass(frozen=True)
class FileStreamSource:
    """A stream's input path and the checkpoint location it resumes from after a restart.

    Without a trigger ``interval`` such as ``"1 minute"``, the stream processes the available files and then stops. A
    checkpoint is tied to its stream's output: to reprocess from scratch, use a new location for both.
    """

    source: str
    checkpoint: str
    files_per_batch: int = 1000
    interval: str | None = None

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """Read the source as a streaming DataFrame."""
        return read_parquet_stream(spark, self.source, schema, self.files_per_batch)

    def start(
        self, df: DataFrame, sink: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Start a query that passes each micro-batch's new or updated rows to ``sink``, which must be idempotent."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = df.writeStream.outputMode("update").option(
            "checkpointLocation", self.checkpoint
        )
        # A stream's shuffle partition count is fixed on its first run, so size it for the cluster and the backlog.
        spark = df.sparkSession
        num_partitions = max(
            get_parallelism(spark),
            get_size_bytes(spark, self.source) // _BACKLOG_BYTES_PER_PARTITION,
        )
        with _with_default_conf(
            spark,
            {**_STATE_STORE_CONF, "spark.sql.shuffle.partitions": str(num_partitions)},
        ):
            return writer.trigger(**trigger).foreachBatch(sink).start()


def deduplicate_within_arrow_batches(df: DataFrame, key: str) -> DataFrame:
    """Keep the first row for each ``key`` within each Arrow batch. Only the key column leaves the JVM."""

    @arrow_udf("boolean")
    def is_first(keys: pa.Array) -> pa.Array:
        mask = np.zeros(len(keys), bool)
        mask[
            np.unique(keys.dictionary_encode("encode").indices, return_index=True)[1]
        ] = True
        return pa.array(mask)

    return df.filter(is_first.asNondeterministic()(key))


def deduplicate_stream(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by ``key``, regardless of how far apart the duplicates arrive.

    A streaming ``dropDuplicates`` shuffles every row, so each task first deduplicates its rows locally.
    This prevents a hot key from skewing the shuffle onto one task.
    """
    return deduplicate_within_arrow_batches(df, key).dropDuplicates([key])


def append_batch(df: DataFrame, batch_id: int, path: str, *partition_by: str) -> None:
    """Append a micro-batch idempotently: each batch gets its own partitions, which a replay overwrites."""
    writer = df.withColumn("batch", lit(batch_id)).write.mode("overwrite")
    writer.option("partitionOverwriteMode", "dynamic").partitionBy(
        *partition_by, "batch"
    ).parquet(path)


@contextmanager
def _with_default_conf(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily set the Spark configs that the session leaves unset. A streaming query copies them on start."""
    unset_keys = [key for key in values if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, values[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)

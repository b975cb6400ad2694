"""Session-level utilities: shared storage, parallelism and configurable size limits."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


class ConfigurableLimit(NamedTuple):
    """A size limit that selects a query plan or bounds a task, and the Spark config key that overrides it."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the session's configured value, or the default if unset."""
        return int(spark.conf.get(self.setting, str(self.default)))


# Size of the vector shard held by each task in a large approximate nearest-neighbour search.
SHARD_BYTES = ConfigurableLimit("spark.starlex.shardBytes", 256 << 20)
# Lookup tables up to this size are inlined in the plan as literals; larger ones are joined.
INLINE_BYTES = ConfigurableLimit("spark.starlex.inlineBytes", 2 << 20)
# Vectors or changed keys are broadcast up to this size and shuffled above it.
BROADCAST_BYTES = ConfigurableLimit("spark.starlex.broadcastBytes", 128 << 20)
# Number of tokens a task holds in memory, with their vectors, when applying a model that is not broadcast.
BLOCK_TOKENS = ConfigurableLimit("spark.starlex.blockTokens", 2_000_000)
# Number of queries, and of candidates, compared per task in a nearest-neighbour search.
TILE_ROWS = ConfigurableLimit("spark.starlex.tileRows", 20_000)
# During training, every task scans the vectors from storage up to this size; above it they are shuffled.
SCAN_BYTES = ConfigurableLimit("spark.starlex.scanBytes", 2 << 30)

# Below this input size per core, a scan has too few splits to keep all cores busy.
_REPARTITION_BYTES_PER_CORE = 4 << 20
# A materialized table's shuffle files are never read again, so Spark can delete them right after the write.
_SHUFFLE_CLEANUP_CONF = (
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
    "true",
)
# Cap the Arrow batch size, since several copies of each batch are held off-heap and in the Python worker.
_ARROW_BATCH_BYTES_CONF = ("spark.sql.execution.arrow.maxBytesPerBatch", str(4 << 20))
# Temporary paths created inside the innermost ``temp_path_scope`` block.
_TEMP_PATHS: ContextVar[list[str]] = ContextVar("made")


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for a shuffle that adaptive query execution must not coalesce."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), get_parallelism(spark)
    )


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset. It then gets a temporary folder that lasts as long as the process.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="starlex-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_temp_path(spark: SparkSession, label: str) -> str:
    """Return a unique temporary path in the shared directory."""
    path = f"{get_shared_dir(spark)}/{label}-{uuid.uuid4().hex}"
    _TEMP_PATHS.get([]).append(path)
    return path


@contextmanager
def temp_path_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the temporary data this thread wrote to the shared directory inside the block.

    This includes the tables backing DataFrames returned by operators, so write or show results inside the block.
    """
    temp_paths: list[str] = []
    reset_token = _TEMP_PATHS.set(temp_paths)
    try:
        yield
    finally:
        _TEMP_PATHS.reset(reset_token)
        for path in temp_paths:
            _delete_path(spark, path)


def _delete_path(spark: SparkSession, path: str) -> None:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
        hadoop_path, True
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to storage that survives executor loss, preserving its partitions."""
    get_shared_dir(df.sparkSession)
    checkpointed_df = df.checkpoint()
    if (temp_paths := _TEMP_PATHS.get(None)) is not None:
        temp_paths.append(
            checkpointed_df._jdf.queryExecution()
            .analyzed()
            .rdd()
            .getCheckpointFile()
            .get()
        )
    return checkpointed_df


def parquet_writer(df: DataFrame) -> DataFrameWriter:
    """Return a Parquet writer with dictionary encoding disabled for the ``vector`` column."""
    return df.write.format("parquet").option(
        "parquet.enable.dictionary#vector.list.element", "false"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Like ``checkpoint``, but as Parquet, which is smaller, allows column pruning and provides size statistics."""
    return _store(df, new_temp_path(df.sparkSession, "table"))


def _store(df: DataFrame, path: str, **options: str) -> DataFrame:
    with _with_default_conf(df.sparkSession, *_SHUFFLE_CLEANUP_CONF):
        parquet_writer(df).options(**options).save(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def _with_default_conf(spark: SparkSession, setting: str, value: str) -> Iterator[None]:
    """Temporarily set a Spark config value, unless the session already sets it."""
    if spark.conf.get(setting, None) is not None:
        yield
        return
    spark.conf.set(setting, value)
    try:
        yield
    finally:
        spark.conf.unset(setting)


class ScratchSpace:
    """Context manager that stores a job's intermediate tables in the shared directory and deletes them on exit.

    A result that is read after the block must not depend on these tables: pass it through ``materialize``.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._paths: dict[DataFrame, str] = {}
        self._catalog_names: dict[DataFrame, str] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.release(*self._paths)

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame as an intermediate table that survives executor loss."""
        path = new_temp_path(self._spark, "scratch")
        with _with_default_conf(self._spark, *_ARROW_BATCH_BYTES_CONF):
            table = _store(df, path, compression="zstd")
        self._paths[table] = path
        return table

    def store_bucketed(
        self,
        df: DataFrame,
        partition_by: str | list[str],
        bucket_by: str,
        num_buckets: int,
    ) -> DataFrame:
        """Like ``store``, for data that is read one partition at a time and grouped by ``bucket_by`` without a shuffle.

        Spark keeps bucketing metadata only in its catalog, so the table is registered there until it is released.
        """
        table_name = f"starlex_{uuid.uuid4().hex}"
        path = new_temp_path(self._spark, "scratch")
        parquet_writer(df).partitionBy(partition_by).bucketBy(
            num_buckets, bucket_by
        ).saveAsTable(table_name, path=path)
        table = self._spark.table(table_name)
        self._paths[table], self._catalog_names[table] = path, table_name
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete the given intermediate tables without waiting for the block to exit."""
        for table in tables:
            if table in self._catalog_names:
                self._spark.sql(f"DROP TABLE {self._catalog_names.pop(table)}")
            _delete_path(self._spark, self._paths.pop(table))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work. Large inputs are returned as is."""
    num_cores = get_parallelism(df.sparkSession)
    leaf_nodes = df._jdf.queryExecution().analyzed().collectLeaves()
    size_bytes = sum(
        int(leaf_nodes.apply(index).computeStats().sizeInBytes())
        for index in range(leaf_nodes.size())
    )
    return (
        df.repartition(num_cores)
        if size_bytes < num_cores * _REPARTITION_BYTES_PER_CORE
        else df
    )

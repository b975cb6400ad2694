"""File system helpers for writing whole Parquet directories and detecting incomplete writes."""

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, lit, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starlex.runtime import parquet_writer

_SUCCESS_MARKER_CONF = ("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a file rather than a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def require_no_path_overlap(
    spark: SparkSession, output_path: str, *input_paths: str
) -> None:
    """Raise if the output path equals, contains or is inside an input path, since writing would corrupt that input."""

    def qualify_path(path: str) -> str:
        fs, hadoop_path = _get_fs_and_path(spark, path)
        return fs.makeQualified(hadoop_path).toString().rstrip("/") + "/"

    for path in input_paths:
        shorter_path, longer_path = sorted(
            (qualify_path(output_path), qualify_path(path)), key=len
        )
        if longer_path.startswith(shorter_path):
            raise ValueError(
                f"the output {output_path} needs a location of its own, apart from the input {path}"
            )


def children(spark: SparkSession, path: str) -> list[str]:
    """List the entry names in a directory, or return an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the last write to this directory completed, based on its ``_SUCCESS`` marker."""
    return is_file(spark, f"{path}/_SUCCESS")


def _list_partition_numbers(spark: SparkSession, path: str, prefix: str) -> list[int]:
    return sorted(
        int(name.partition("=")[2])
        for name in children(spark, path)
        if name.startswith(f"{prefix}=")
    )


def get_latest_complete_partition(
    spark: SparkSession, path: str, prefix: str
) -> int | None:
    """Return the highest N for which partition ``path/prefix=N`` is complete, or None if there is none."""
    return next(
        (
            n
            for n in _list_partition_numbers(spark, path, prefix)[::-1]
            if is_write_complete(spark, f"{path}/{prefix}={n}")
        ),
        None,
    )


def get_next_partition_number(spark: SparkSession, path: str, prefix: str) -> int:
    """Return the next N after all existing ``path/prefix=N`` partitions, including incomplete ones."""
    return max(_list_partition_numbers(spark, path, prefix), default=0) + 1


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under ``path``, which may be a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    matches = fs.globStatus(hadoop_path) or []
    return sum(fs.getContentSummary(match.getPath()).getLength() for match in matches)


def fingerprint_files(spark: SparkSession, *paths: str) -> str:
    """Return a fingerprint that changes when a data file under ``paths`` is added, removed, resized or rewritten."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(list(paths))
    )
    count, checksum = files_df.agg(
        F.count("*"), bit_xor(xxhash64("path", "length", "modificationTime"))
    ).first()
    return f"{count} files, checksum {checksum}"


def write_new_table(df: DataFrame, path: str) -> None:
    """Write ``df`` to ``path``, which must not already exist."""
    parquet_writer(df).option(*_SUCCESS_MARKER_CONF).save(path)


def replace(df: DataFrame, path: str, *partition_by: str) -> None:
    """Overwrite everything at ``path`` with ``df``, regardless of the session's partition overwrite mode."""
    writer = (
        parquet_writer(df).mode("overwrite").option("partitionOverwriteMode", "static")
    )
    writer.option(*_SUCCESS_MARKER_CONF).partitionBy(*partition_by).save(path)


def overwrite_table_bundle(tables: Mapping[str, DataFrame], path: str) -> None:
    """Overwrite a set of related tables in a single commit, so readers never see a mix of old and new tables."""
    tagged_dfs = (df.withColumn("part", lit(name)) for name, df in tables.items())
    replace(
        reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            tagged_dfs,
        ),
        path,
        "part",
    )


def read_bundled_table(
    spark: SparkSession, path: str, name: str, schema: str
) -> DataFrame:
    """Read one of the tables written by ``overwrite_table_bundle``."""
    return (
        spark.read.schema(f"{schema}, part string")
        .parquet(path)
        .where(col("part") == name)
        .drop("part")
    )


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as weights or losses. Missing fields are null."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema)), spark_schema
    )

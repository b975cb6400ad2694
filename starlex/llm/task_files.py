"""Direct file I/O from Spark tasks, for formats that have no Spark data source.

Tasks access files through pyarrow, so they can be on HDFS, S3, GCS, Azure or a mount shared by all executors.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from starlex.sources import files


def resolve_folder_uri(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified URI of ``folder``, using Spark's default filesystem if it has no scheme."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return (
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(hadoop_path)
        .toUri()
        .toASCIIString()
    )


def create_empty_folder(spark: SparkSession, folder: str) -> str:
    """Create ``folder`` and return its fully qualified URI. Raises ``FileExistsError`` if it is not empty."""
    if files.children(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    uri = resolve_folder_uri(spark, folder)
    file_system, path = _resolve_filesystem(uri)
    file_system.create_dir(path)
    return uri


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, path = _resolve_filesystem(uri)
    return file_system.open_input_file(path)


@contextmanager
def create_file_atomically(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it to ``uri`` on success.

    A failed task leaves no partial file visible to readers, and its retry writes to the same final path.
    """
    file_system, path = _resolve_filesystem(uri)
    temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    file_system.move(temp_path, path)

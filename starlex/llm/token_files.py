"""Store a corpus as binary token files with random access to individual documents.

A folder holds files in the Zstandard seekable format, each covering one range of ascending doc ids. Every document is
one frame of little-endian token ids. The last frame is the file's index: its doc ids as 64-bit integers. The Parquet
table ``manifest`` has one row per file and is written last, so a folder without it is incomplete.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, collect_list

from starlex.llm.batches import (
    split_batches_by_size,
    from_bytes,
    lengths_to_offsets,
    run_start_mask,
    to_list,
)
from starlex.llm.rows import deduplicate_by_id, text_or_empty
from starlex.llm.seekable import FrameReader, FrameWriter
from starlex.llm.task_files import (
    create_file_atomically,
    resolve_folder_uri,
    create_empty_folder,
    open_file,
)
from starlex.llm.tokenizer import TextEncoder
from starlex.runtime import get_shuffle_partitions

_MANIFEST_SCHEMA = "file string, id_type string, last_doc_id bigint, n_documents bigint, n_tokens bigint"
_DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint"
_BATCH_BYTES = 8 << 20
# Limits the size of the doc id index and the seek table, which a task holds entirely in memory.
_DOCUMENTS_PER_FILE = 500_000


def _write_file(
    folder: str,
    encoder: TextEncoder,
    ending: bytes,
    level: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    batches = split_batches_by_size(batches, "text", _BATCH_BYTES)
    first_batch = next(batches, None)
    if first_batch is None:
        return
    file_name = f"part-{TaskContext.get().partitionId():06d}.tokens.zst"
    doc_id_chunks, n_bytes = [], 0
    with create_file_atomically(f"{folder}/{file_name}") as stream:
        writer = FrameWriter(stream, level)
        for batch in chain([first_batch], batches):
            doc_id_chunks.append(batch["doc_id"].to_numpy().astype("<i8"))
            for token_bytes in to_list(encoder.encode(batch["text"])):
                writer.write(token_bytes + ending)
                n_bytes += len(token_bytes) + len(ending)
        doc_ids = np.concatenate(doc_id_chunks)
        writer.write(doc_ids.tobytes())
        writer.finish()
    yield pa.record_batch(
        {
            "file": [file_name],
            "id_type": [encoder.id_type.str],
            "last_doc_id": doc_ids[-1:],
            "n_documents": [len(doc_ids)],
            "n_tokens": [n_bytes // encoder.id_type.itemsize],
        }
    )


def write_token_files(
    docs: DataFrame, folder: str, encoder: TextEncoder, end_id: int, level: int = 1
) -> None:
    """Tokenize ``docs`` (doc_id, text) into a new ``folder`` in ascending id order, appending ``end_id`` to each.

    Writes one file per shuffle partition, or more if files would exceed half a million documents each. Null or empty
    text is encoded as ``end_id`` alone. Null and duplicate ids are handled by ``deduplicate_by_id``. Empty input
    produces an empty manifest.
    """
    spark = docs.sparkSession
    ending = np.array([end_id], encoder.id_type).tobytes()
    write_partition = partial(
        _write_file, create_empty_folder(spark, folder), encoder, ending, level
    )
    unique_docs = deduplicate_by_id(docs.select("doc_id", "text"), "doc_id")
    n_files = max(
        get_shuffle_partitions(spark),
        math.ceil(unique_docs.count() / _DOCUMENTS_PER_FILE),
    )
    partitioned = unique_docs.repartitionByRange(n_files, "doc_id")
    manifest = (
        partitioned.sortWithinPartitions("doc_id")
        .withColumn("text", text_or_empty())
        .mapInArrow(write_partition, _MANIFEST_SCHEMA)
    )
    # An unpartitioned window is safe here because there is only one row per file.
    start = F.sum("n_tokens").over(Window.orderBy("last_doc_id")) - col("n_tokens")
    manifest.withColumn("start", start).write.parquet(f"{folder}/manifest")


def _read_file(folder: str, entry: dict, packed: bool) -> Iterator[pa.RecordBatch]:
    """Read the documents of one manifest entry, filtered to its ``wanted`` doc ids if that field is present."""
    id_type = np.dtype(entry["id_type"])
    with open_file(f"{folder}/{entry['file']}") as file:
        reader = FrameReader(file, entry["file"])
        n_docs = len(reader.sizes) - 1
        doc_ids = np.frombuffer(next(reader.read(n_docs, n_docs)), "<i8")
        lengths = reader.sizes[:n_docs] // id_type.itemsize
        starts = entry["start"] + lengths_to_offsets(lengths)
        selected = (
            np.flatnonzero(np.isin(doc_ids, entry["wanted"]))
            if "wanted" in entry
            else np.arange(n_docs)
        )
        for indexes in _split_on_key_change(
            selected, lengths_to_offsets(4 * lengths[selected])[:-1] // _BATCH_BYTES
        ):
            runs = _split_on_key_change(indexes, indexes - np.arange(len(indexes)))
            ids = np.frombuffer(
                b"".join(
                    chain.from_iterable(reader.read(run[0], run[-1]) for run in runs)
                ),
                id_type,
            )
            columns = {
                "doc_id": doc_ids[indexes],
                "start": starts[indexes],
                "n_tokens": lengths[indexes],
            }
            yield pa.record_batch(
                columns
                | {
                    "ids": _ids_column(
                        ids, lengths_to_offsets(lengths[indexes]), packed
                    )
                }
            )


def _ids_column(ids: np.ndarray, offsets: np.ndarray, packed: bool) -> pa.Array:
    if packed:
        return from_bytes(ids.astype("<u4"), 4 * offsets)
    return pa.ListArray.from_arrays(offsets, ids.astype(np.int32))


def _split_on_key_change(values: np.ndarray, keys: np.ndarray) -> list[np.ndarray]:
    """Split ``values`` into runs of consecutive equal ``keys``."""
    return np.split(values, np.flatnonzero(run_start_mask(keys)))[1:]


def _filter_manifest_by_ids(manifest: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """Return the manifest rows whose id range contains any of ``doc_ids``, with those ids in a ``wanted`` column.

    Only one value per file is collected to the driver.
    """
    upper_bounds = np.sort(
        manifest.select("last_doc_id").toArrow()["last_doc_id"].to_numpy()
    )
    if not len(upper_bounds):
        return manifest

    @arrow_udf("bigint")
    def find_upper_bound(ids: pa.Array) -> pa.Array:
        return pa.array(
            upper_bounds.take(
                np.searchsorted(upper_bounds, ids.to_numpy()), mode="clip"
            )
        )

    requested = (
        doc_ids.select(col("doc_id").cast("bigint"))
        .filter(col("doc_id") <= int(upper_bounds[-1]))
        .distinct()
    )
    requested = requested.withColumn("last_doc_id", find_upper_bound("doc_id")).groupBy(
        "last_doc_id"
    )
    return manifest.join(
        requested.agg(collect_list("doc_id").alias("wanted")), "last_doc_id"
    )


def read_token_files(
    spark: SparkSession,
    folder: str,
    doc_ids: DataFrame | None = None,
    packed: bool = False,
) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (its token offset in the corpus), ``n_tokens`` and ``ids``.

    If ``doc_ids`` is given, only the matching frames are fetched and decompressed; null, duplicate and unknown ids add
    no rows. If ``packed`` is set, ``ids`` is a binary column of little-endian unsigned 32-bit integers instead of an
    array. A frame that fails its checksum raises ``DamagedFile``.
    """
    uri = resolve_folder_uri(spark, folder)
    manifest = spark.read.schema(f"{_MANIFEST_SCHEMA}, start bigint").parquet(
        f"{folder}/manifest"
    )
    entries = (
        manifest if doc_ids is None else _filter_manifest_by_ids(manifest, doc_ids)
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from _read_file(uri, entry, packed)

    schema = f"{_DOCUMENTS_SCHEMA}, ids {'binary' if packed else 'array<int>'}"
    return entries.repartition(max(manifest.count(), 1)).mapInArrow(
        read_partition, schema
    )

"""Compute the corpus-wide count of every document's hashes without exploding them into rows.

Documents are hash-partitioned into batches (the ``lot`` column). Each batch pre-aggregates its hashes and shuffles
them, packed as binary, by hash range. Each range sums the counts and sends the totals back. A range receives a hash at
most once per batch, so frequent hashes do not cause skew.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from starlex.kernels.arrays import Sequences, flatten_list_column, list_lengths
from starlex.llm.batches import from_bytes, run_start_mask, to_bytes
from starlex.runtime import get_parallelism

BatchTask = Callable[[np.ndarray, Sequences, np.ndarray], pa.Table]

_COUNTS_SCHEMA = "range int, sender int, counts binary"
_HASHES_PER_BATCH = 1 << 19


def map_with_hash_counts(
    docs: DataFrame, n_hashes: int, task: BatchTask, schema: str
) -> DataFrame:
    """Call ``task`` on each batch of ``docs`` (doc_id, hashes) with its ids, its hashes and each hash's global count.

    ``n_hashes`` estimates the total number of hashes in all documents. It only sizes the batches and does not affect
    the counts.
    """
    n_partitions = max(
        math.ceil(n_hashes / _HASHES_PER_BATCH), get_parallelism(docs.sparkSession)
    )

    def partition_and_group(df: DataFrame, key: str) -> GroupedData:
        return df.repartitionById(n_partitions, key).groupBy(key)

    def run_task(batch: pa.Table, range_totals: pa.Table) -> pa.Table:
        hashes = Sequences(
            flatten_list_column(batch["hashes"]), list_lengths(batch["hashes"])
        )
        totals, _ = _unpack_int64(range_totals.sort_by("range")["counts"])
        return task(
            batch["doc_id"].to_numpy(), hashes, totals[_dense_ranks(hashes.values)]
        )

    batches = partition_and_group(
        docs.select(
            "doc_id", "hashes", pmod(F.hash("doc_id"), lit(n_partitions)).alias("lot")
        ),
        "lot",
    )
    partial_counts = batches.applyInArrow(
        lambda batch: _count_batch_hashes(batch, n_partitions),
        f"{_COUNTS_SCHEMA}, hashes binary",
    )
    global_counts = partition_and_group(partial_counts, "range").applyInArrow(
        _sum_range_counts, _COUNTS_SCHEMA
    )
    return batches.cogroup(partition_and_group(global_counts, "sender")).applyInArrow(
        run_task, schema
    )


def _count_batch_hashes(batch: pa.Table, n_ranges: int) -> pa.Table:
    hashes = np.sort(flatten_list_column(batch["hashes"]))
    starts = np.flatnonzero(run_start_mask(hashes))
    hashes, counts = hashes[starts], np.diff(starts, append=len(hashes))
    range_ids = ((hashes >> 32) + (1 << 31)) * n_ranges >> 32
    offsets = np.append(np.flatnonzero(run_start_mask(range_ids)), len(hashes))
    return pa.table(
        {
            "range": range_ids[offsets[:-1]].astype(np.int32),
            "sender": pa.repeat(batch["lot"][0], len(offsets) - 1),
            "counts": _pack_int64(counts, offsets),
            "hashes": _pack_int64(hashes, offsets),
        }
    )


def _sum_range_counts(asked: pa.Table) -> pa.Table:
    (hashes, offsets), (counts, _) = _unpack_int64(asked["hashes"]), _unpack_int64(
        asked["counts"]
    )
    ranks = _dense_ranks(hashes)
    totals = np.bincount(ranks, counts).astype(np.int64)[ranks]
    return asked.select(["range", "sender"]).append_column(
        "counts", _pack_int64(totals, offsets)
    )


def _dense_ranks(hashes: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each hash in ascending order."""
    return np.unique(hashes, return_inverse=True)[1]


def _pack_int64(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return from_bytes(values, offsets * 8)


def _unpack_int64(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = to_bytes(column.combine_chunks())
    return data.view(np.int64), offsets // 8

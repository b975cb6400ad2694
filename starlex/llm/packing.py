"""Best-fit packing of documents into training sequences, subject to source and duplicate-cluster constraints."""

import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Hashable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    ceil,
    col,
    concat,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    split,
    when,
    xxhash64,
)

from starlex.llm.batches import to_list
from starlex.llm.jaccard import group_near_duplicates
from starlex.llm.rows import deduplicate_by_id, text_or_empty
from starlex.runtime import materialize, repartition_if_small

_PIECES_SCHEMA = "doc_id bigint, piece bigint, doc_offset bigint, n_tokens bigint, source string, cluster string"
PACKED_PIECES_SCHEMA = f"{_PIECES_SCHEMA}, sequence_id bigint, sequence_offset bigint"


class _Bin(NamedTuple):
    """A partially filled sequence. Bins sort by residual capacity, then by creation order."""

    residual: int
    number: int
    sources: int = 0
    clusters: int = 0


def _label_bitmasks(labels: Sequence[Hashable | None], field_width: int) -> list[int]:
    """Assign each label a field of ``field_width`` bits and return the mask of its lowest bit, or 0 for None."""
    mask_by_label: dict[Hashable | None, int] = {None: 0}
    return [
        mask_by_label.setdefault(label, 1 << field_width * len(mask_by_label))
        for label in labels
    ]


def best_fit(
    sizes: Sequence[int],
    sources: Sequence[Hashable | None],
    clusters: Sequence[Hashable | None],
    capacity: int,
    max_per_source: int = 1,
) -> list[tuple[int, int]]:
    """Pack items in the given order and return the bin number and offset of each.

    Each item goes into the fullest bin that has enough capacity, no item from the same cluster, and fewer than
    ``max_per_source`` items from the same source. A new bin is opened only if no existing bin qualifies.
    """
    bins: list[_Bin] = []
    placements = []
    num_bins = 0
    for size, source_bit, cluster_bit in zip(
        sizes, _label_bitmasks(sources, max_per_source), _label_bitmasks(clusters, 1)
    ):
        # Each item sets the lowest unset bit of its source's field, so the highest bit means the quota is reached.
        quota_bit = source_bit << max_per_source - 1
        for index in range(bisect_left(bins, (size,)), len(bins)):
            if not (
                bins[index].sources & quota_bit or bins[index].clusters & cluster_bit
            ):
                best_bin = bins.pop(index)
                break
        else:
            best_bin = _Bin(capacity, num_bins)
            num_bins += 1
        placements.append((best_bin.number, capacity - best_bin.residual))
        if residual := best_bin.residual - size:
            source_mask = best_bin.sources | (best_bin.sources + source_bit)
            insort(
                bins,
                _Bin(
                    residual,
                    best_bin.number,
                    source_mask,
                    best_bin.clusters | cluster_bit,
                ),
            )
    return placements


def _count_conflicts(labels: list[str | None]) -> np.ndarray:
    """Count, for each item, the other items with the same non-null label."""
    counts = Counter(labels)
    return np.array([0 if label is None else counts[label] - 1 for label in labels])


def _pack_shard(shard: pa.Table, capacity: int, max_per_source: int) -> pa.Table:
    """Pack one shard, prioritizing long pieces and those with many conflicts (Muritiba et al., 2010)."""
    conflicts = _count_conflicts(to_list(shard["source"])) + _count_conflicts(
        to_list(shard["cluster"])
    )
    priority = shard["n_tokens"].to_numpy() / capacity + conflicts / shard.num_rows
    shard = shard.take(np.lexsort((shard["draw"].to_numpy(), -priority)))
    item_columns = (to_list(shard[name]) for name in ("n_tokens", "source", "cluster"))
    bin_numbers, offsets = np.array(best_fit(*item_columns, capacity, max_per_source)).T
    sequence_ids = pa.array((shard["shard"].to_numpy() << 32) + bin_numbers)
    packed = shard.drop_columns(["draw", "shard"]).append_column(
        "sequence_id", sequence_ids
    )
    return packed.append_column("sequence_offset", pa.array(offsets))


def pack_documents(
    docs: DataFrame,
    n_tokens: Column,
    source: Column | None = None,
    cluster: Column | None = None,
    capacity: int = 2048,
    max_per_source: int = 1,
    shard_pieces: int = 4096,
) -> DataFrame:
    """Assign every token of every document to a sequence of at most ``capacity`` tokens.

    Only documents longer than ``capacity`` are split, into full-length pieces and a remainder. A sequence contains at
    most one piece per duplicate ``cluster`` and at most ``max_per_source`` pieces per ``source``. Null clusters and
    sources never conflict. A dominant source forces many sequences; raise ``max_per_source`` to improve utilization.

    Pieces are hash-partitioned into shards of about ``shard_pieces``, which spreads skewed sources and clusters evenly.
    Ties are broken by hash, so the result does not depend on the input partitioning.

    Returns one ``PACKED_PIECES_SCHEMA`` row per piece. Sequence ids are unique but not consecutive. Documents with null
    or non-positive ``n_tokens`` produce no pieces. Null and duplicate ids are handled by ``deduplicate_by_id``.
    """
    if min(capacity, max_per_source, shard_pieces) < 1:
        raise ValueError("capacity, per_source and shard_pieces must be positive")
    doc_lengths = repartition_if_small(deduplicate_by_id(docs, "doc_id")).select(
        "doc_id",
        n_tokens.cast("bigint").alias("length"),
        lit(source).cast("string").alias("source"),
        lit(cluster).cast("string").alias("cluster"),
    )
    doc_lengths = materialize(doc_lengths).filter("length > 0")
    num_pieces = doc_lengths.agg(F.sum(ceil(col("length") / capacity))).first()[0] or 1

    offsets = sequence(lit(0), col("length") - 1, lit(capacity))
    pieces = doc_lengths.select(
        "*", posexplode(offsets).alias("piece", "doc_offset")
    ).select(
        "doc_id",
        col("piece").cast("bigint"),
        "doc_offset",
        least(col("length") - col("doc_offset"), lit(capacity)).alias("n_tokens"),
        "source",
        "cluster",
        xxhash64("doc_id", "piece").alias("draw"),
    )
    sharded = pieces.withColumn(
        "shard", pmod("draw", lit(math.ceil(num_pieces / shard_pieces)))
    )
    return sharded.groupBy("shard").applyInArrow(
        lambda shard: _pack_shard(shard, capacity, max_per_source), PACKED_PIECES_SCHEMA
    )


def _token_count(text: Column) -> Column:
    return F.size(array_remove(split(text, r"\s+"), "")) + 1


def pack_texts(docs: DataFrame, capacity: int = 1024) -> DataFrame:
    """Pack ``docs`` (doc_id, text, source) without precomputed token counts or clusters.

    Each document counts as one token per whitespace-separated word plus an end-of-document token, so a null or empty
    text counts as one token. Exact duplicates form a cluster.
    """
    text = text_or_empty()
    return pack_documents(
        docs, _token_count(text), col("source"), F.hex(xxhash64(text)), capacity
    )


def pack_separating_near_duplicates(
    docs: DataFrame, capacity: int = 1024, shingle_size: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Pack documents like ``pack_texts``, treating each group from ``group_near_duplicates`` as a cluster.

    Clusters are identified by ``component_id``. Texts with no words have no such group and cluster by exact match.
    """
    deduplicated = deduplicate_by_id(docs.select("doc_id", "text", "source"), "doc_id")
    hashed = deduplicated.select(
        "doc_id", "source", xxhash64(text_or_empty()).alias("hash")
    )
    grouped = materialize(
        hashed.join(
            group_near_duplicates(
                deduplicated, shingle_size, threshold, count_words=True
            ),
            "doc_id",
        )
    )
    blank_cluster = concat(lit("blank "), F.hex("hash"))
    cluster = when(col("n_shingles") > 0, col("component_id").cast("string")).otherwise(
        blank_cluster
    )
    return pack_documents(grouped, col("n_words") + 1, col("source"), cluster, capacity)

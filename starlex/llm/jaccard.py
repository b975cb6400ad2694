"""Near-duplicate grouping by an exact, vertically partitioned Jaccard self-join of word n-gram sets.

The global n-gram order is partitioned into fragments (Rong et al., 2017). The overlap of a pair is counted separately
in each fragment and then summed. Three steps reduce the number of candidate pairs without losing any match:

1. Exact deduplication: documents with identical sets are represented by the first of them.
2. Signature filtering: a document that shares no whole segments with any other cannot match, and is skipped.
3. Prefix filtering: similar documents share one of their rarest n-grams, so the documents that contain such an n-gram
   are assigned to a candidate group with one leader.

Every member of a group is compared with its leader, which resolves a large cluster of near-duplicates in linear time.
Members that are still unconnected are compared with the rest of their group in tiles, which emit only a spanning forest.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bool_or,
    ceil,
    col,
    count,
    explode,
    flatten,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from starlex.kernels.arrays import Sequences, flatten_list_column, list_lengths
from starlex.llm.batches import split_batches_by_size, lengths_to_offsets
from starlex.llm.components import (
    EDGES_SCHEMA,
    connected_components,
    build_star_edges,
    with_component_id,
)
from starlex.llm.rows import (
    broadcast_if_small,
    all_columns,
    find_exact_duplicates,
    deduplicate_by_id,
    text_or_empty,
)
from starlex.llm.shingles import (
    MIN_SHARED_SIGNATURES,
    pairwise_overlaps,
    segment_sizes,
    shingle_sets,
    compute_signatures,
)
from starlex.llm.tallies import map_with_hash_counts
from starlex.operators.rows import salted_join_by_count
from starlex.runtime import ScratchSpace, materialize, repartition_if_small

_SKETCHES_SCHEMA = "doc_id bigint, n_shingles bigint, n_words bigint, digest binary, n_signatures bigint, signatures array<bigint>"
_SHINGLE_SETS_SCHEMA = "doc_id bigint, size bigint, segments array<array<bigint>>"
_PREFIXES_SCHEMA = (
    "doc_id bigint, size bigint, shingle bigint, as_smaller boolean, typicality double"
)
_FRAGMENT_BITS = 3
_BATCH_BYTES = 4 << 20
_TILE_SIZE = 512


def _to_list_array(arrays: list[np.ndarray], lengths: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths), np.concatenate(arrays).view(np.int64)
    )


def _compute_sketches(
    width: int, threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, "text", _BATCH_BYTES):
        sets, n_words = shingle_sets(batch["text"], width)
        signatures = [compute_signatures(shingles, threshold) for shingles in sets]
        n_signatures = np.array([len(hashes) for hashes in signatures])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": [len(shingles) for shingles in sets],
                "n_words": n_words,
                "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
                "n_signatures": n_signatures,
                "signatures": _to_list_array(signatures, n_signatures),
            }
        )


def _segment_shingle_sets(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, "text", _BATCH_BYTES):
        sets, _ = shingle_sets(batch["text"], width)
        sizes = np.array([segment_sizes(shingles, _FRAGMENT_BITS) for shingles in sets])
        segments = pa.ListArray.from_arrays(
            np.arange(len(sets) + 1) << _FRAGMENT_BITS,
            _to_list_array(sets, sizes.ravel()),
        )
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "size": sizes.sum(axis=1), "segments": segments}
        )


def _is_similar(overlap, size, other_size, threshold: Fraction):
    """Test the Jaccard threshold using integer arithmetic. Accepts NumPy arrays or Spark columns."""
    return (
        overlap * threshold.denominator
        >= (size + other_size - overlap) * threshold.numerator
    )


def _filter_by_shared_signatures(
    doc_ids: np.ndarray, signed: Sequences, counts: np.ndarray
) -> pa.Table:
    return pa.table(
        {"doc_id": doc_ids[signed.keep(counts > 1).lengths >= MIN_SHARED_SIGNATURES]}
    )


def _find_candidate_ids(sketches: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return the ids of documents that share enough signatures with others to be near-duplicate candidates."""
    total_signatures = sketches.agg(F.sum("n_signatures")).first()[0] or 0
    signatures = sketches.select("doc_id", col("signatures").alias("hashes"))
    return scratch.store(
        map_with_hash_counts(
            signatures, total_signatures, _filter_by_shared_signatures, "doc_id bigint"
        )
    )


def _select_prefix_shingles(
    threshold: Fraction, doc_ids: np.ndarray, sets: Sequences, counts: np.ndarray
) -> pa.Table:
    """Select each set's prefix: its rarest shingles, at least one of which it shares with any similar set."""

    def in_prefix(min_overlap_ratio: Fraction) -> np.ndarray:
        """Return a mask of the shingles at which the set can still reach this overlap without any rarer shingle."""
        return (
            suffix_lengths * min_overlap_ratio.denominator
            >= sets.lengths[doc_indices] * min_overlap_ratio.numerator
        )

    # Shingles unique to one document sort first in frequency order, and are dropped.
    shared_shingles = sets.keep(counts > 1)
    counts = counts[counts > 1]
    doc_indices = shared_shingles.owners
    # Sets are sorted, so the stable sort breaks frequency ties the same way in all of them.
    frequency_order = np.argsort(
        doc_indices * (counts.max(initial=0) + 1) + counts, kind="stable"
    )
    suffix_lengths = shared_shingles.lengths[doc_indices] - shared_shingles.positions
    prefix_mask = in_prefix(threshold)
    prefix_doc_indices = doc_indices[prefix_mask]
    return pa.table(
        {
            "doc_id": doc_ids[prefix_doc_indices],
            "size": sets.lengths[prefix_doc_indices],
            "shingle": shared_shingles.values[frequency_order[prefix_mask]],
            "as_smaller": in_prefix(2 * threshold / (1 + threshold))[prefix_mask],
            "typicality": np.bincount(doc_indices, counts)[prefix_doc_indices]
            / sets.lengths[prefix_doc_indices],
        }
    )


def _build_candidate_groups(
    sets: DataFrame, threshold: Fraction, scratch: ScratchSpace
) -> DataFrame:
    """Return (leader, doc_id, size) rows such that every similar pair is a leader and its member, or shares a leader."""
    total_shingles = sets.agg(F.sum("size")).first()[0] or 0
    shingles = sets.select("doc_id", flatten("segments").alias("hashes"))
    prefixes = scratch.store(
        map_with_hash_counts(
            shingles,
            total_shingles,
            partial(_select_prefix_shingles, threshold),
            _PREFIXES_SCHEMA,
        )
    )
    # Pick the document with the highest typicality as leader, since it is the most likely to match all the others.
    leaders = prefixes.groupBy("shingle").agg(
        F.max(struct("typicality", "doc_id"))["doc_id"].alias("leader"),
        count("*").alias("count"),
        bool_or("as_smaller").alias("may_link"),
    )
    leaders = scratch.store(leaders.filter("count > 1 AND may_link"))
    members = salted_join_by_count(prefixes, leaders, ["shingle"], ["doc_id"]).filter(
        "doc_id != leader"
    )
    return scratch.store(members.select("leader", "doc_id", "size").distinct())


def _links_to_leaders(
    circles: DataFrame, sets: DataFrame, threshold: Fraction, scratch: ScratchSpace
) -> DataFrame:
    """Return edges from members to similar leaders, joining their segments by fragment and summing the overlaps."""
    segments = sets.select(
        "doc_id", "size", posexplode("segments").alias("fragment", "segment")
    )
    leader_segments = segments.toDF(
        "leader", "leader_size", "fragment", "leader_segment"
    )
    leader_segments = scratch.store(
        leader_segments.join(circles.groupBy("leader").count(), "leader")
    )
    segment_pairs = salted_join_by_count(
        circles.drop("size").join(segments, "doc_id"),
        leader_segments,
        ["leader", "fragment"],
        ["doc_id"],
    )
    partial_overlap = F.size(array_intersect("segment", "leader_segment"))
    pairs = segment_pairs.groupBy("doc_id", "leader", "size", "leader_size").agg(
        F.sum(partial_overlap).alias("overlap")
    )
    edges = pairs.filter(
        _is_similar(col("overlap"), col("size"), col("leader_size"), threshold)
    )
    return edges.select(col("doc_id").alias("node"), col("leader").alias("parent"))


def _link_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    sets = Sequences(
        flatten_list_column(tile["shingles"]), list_lengths(tile["shingles"])
    )
    components = tile["component_id"].to_numpy()
    blocks = tile["block"].to_numpy()
    left, right = (
        np.flatnonzero(blocks == tile[side][0].as_py()) for side in ("left", "right")
    )
    overlap = pairwise_overlaps(sets.take(left), sets.take(right))
    rows, columns = np.nonzero(
        _is_similar(overlap, sets.lengths[left, None], sets.lengths[right], threshold)
    )
    return build_star_edges(components[left[rows]], components[right[columns]])


def _link_candidate_groups(
    members: DataFrame,
    sets: DataFrame,
    threshold: Fraction,
    block_shingles: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return edges between the current components of each candidate group's ``members``.

    Members of a group's largest component (``settled``) are already connected and need no comparison with each other.
    They and the remaining (open) members are hash-partitioned into separate blocks, and each tile pairs an open block
    with any block.
    """
    weight = greatest("size", lit(block_shingles // _TILE_SIZE))
    component_stats = members.groupBy("leader", "component_id").agg(
        count("*").alias("count"), F.sum(weight).alias("weight")
    )
    block_plans = component_stats.groupBy("leader").agg(
        F.sum("count").alias("count"),
        F.max(struct("weight", "component_id"))["component_id"].alias("settled"),
        ceil(F.max("weight") / block_shingles).alias("settled_blocks"),
        ceil((F.sum("weight") - F.max("weight")) / block_shingles).alias("open_blocks"),
    )
    members_with_plan = salted_join_by_count(
        members,
        scratch.store(block_plans.filter("open_blocks > 0")),
        ["leader"],
        ["doc_id"],
    )

    is_open = col("component_id") != col("settled")
    block_hash = xxhash64("doc_id", "leader")
    n_open_blocks = col("open_blocks")
    n_settled_blocks = col("settled_blocks")
    tiles = members_with_plan.join(sets.drop("size"), "doc_id").select(
        "leader",
        "component_id",
        flatten("segments").alias("shingles"),
        when(is_open, pmod(block_hash, n_open_blocks))
        .otherwise(n_open_blocks + pmod(block_hash, n_settled_blocks))
        .alias("block"),
        explode(
            sequence(
                lit(0),
                when(is_open, n_open_blocks + n_settled_blocks).otherwise(n_open_blocks)
                - 1,
            )
        ).alias("partner"),
    )
    tiles = tiles.withColumns(
        {"left": least("block", "partner"), "right": greatest("block", "partner")}
    )
    return tiles.groupBy("leader", "left", "right").applyInArrow(
        lambda tile: _link_tile(tile, threshold), EDGES_SCHEMA
    )


def group_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    block_shingles: int = 1 << 19,
    count_words: bool = False,
) -> DataFrame:
    """Group ``docs`` (doc_id, text) whose ``width``-word shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns ``doc_id``, its shingle set size ``n_shingles``, and ``component_id``, the smallest id in its connected
    component. Text is split on ASCII whitespace, and only A to Z are case-folded. Shingles are compared by a 64-bit
    hash. A text with fewer than ``width`` words is a single shingle. Null, empty or blank text matches nothing. Null
    and duplicate ids are handled by ``deduplicate_by_id``. ``block_shingles`` bounds one side of a tile and does not
    affect the result. ``count_words`` adds an ``n_words`` column.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError("width must be positive, and threshold above 0 and at most 1")
    min_similarity = Fraction(threshold).limit_denominator(1_000_000)
    texts = deduplicate_by_id(docs.select("doc_id", "text"), "doc_id").withColumn(
        "text", text_or_empty()
    )
    with ScratchSpace(docs.sparkSession) as scratch:
        sketches = scratch.store(
            repartition_if_small(texts).mapInArrow(
                partial(_compute_sketches, width, min_similarity), _SKETCHES_SCHEMA
            )
        )
        digests = sketches.filter("n_shingles > 0").select("doc_id", "digest")
        exact_duplicates = scratch.store(
            find_exact_duplicates(digests, "doc_id", "digest", scratch).select(
                "doc_id", "original"
            )
        )
        unique_sketches = sketches.join(
            broadcast_if_small(exact_duplicates.select("doc_id")), "doc_id", "left_anti"
        )
        candidate_ids = broadcast_if_small(
            _find_candidate_ids(unique_sketches, scratch)
        )
        sets = scratch.store(
            texts.join(candidate_ids, "doc_id", "left_semi").mapInArrow(
                partial(_segment_shingle_sets, width), _SHINGLE_SETS_SCHEMA
            )
        )

        candidate_groups = _build_candidate_groups(sets, min_similarity, scratch)
        initial_components = connected_components(
            _links_to_leaders(candidate_groups, sets, min_similarity, scratch), scratch
        )
        members = scratch.store(
            with_component_id(candidate_groups, "doc_id", initial_components)
        )
        edges = initial_components.union(exact_duplicates).union(
            _link_candidate_groups(
                members, sets, min_similarity, block_shingles, scratch
            )
        )
        components = connected_components(edges, scratch)
        sizes = sketches.select(
            "doc_id", "n_shingles", *(["n_words"] if count_words else [])
        )
        return materialize(with_component_id(sizes, "doc_id", components))


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id in each ``group_near_duplicates`` group, preserving all columns."""
    unique_docs = deduplicate_by_id(docs, "doc_id")
    duplicate_ids = (
        group_near_duplicates(unique_docs, width, threshold)
        .filter("doc_id != component_id")
        .select("doc_id")
    )
    return unique_docs.join(
        broadcast_if_small(duplicate_ids), "doc_id", "left_anti"
    ).select(*all_columns(docs))

"""Exact substring deduplication, using one suffix array per shard of the corpus.

A byte window is a repeat if the same bytes start earlier in the corpus. Windows are sharded by a content-defined
anchor, so all occurrences of a window end up in the same suffix array regardless of how documents are partitioned.
Hashes are used only for partitioning, never to test equality. Text whose anchor occurs only once cannot be a repeat
and is filtered out before sharding.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    get,
    inline_outer,
    length,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from starlex.llm.anchors import split_into_segments
from starlex.llm.batches import split_batches_by_size, run_start_mask, to_bytes
from starlex.llm.rows import all_columns, concat_bytes, bind_once, deduplicate_by_id
from starlex.llm.suffix_array import find_repeated_windows
from starlex.operators.rows import salted_join_by_count
from starlex.runtime import (
    ScratchSpace,
    materialize,
    get_shuffle_partitions,
    repartition_if_small,
)

# A run of consecutive windows in one document: the offset of the first window and the number of windows.
_RUNS_SCHEMA = "doc_id bigint, start int, windows int"
_SEGMENTS_SCHEMA = (
    "doc_id bigint, base int, start int, windows int, anchor bigint, occurrences int"
)
_BATCH_BYTES = 4 << 20
# An anchor is a hot key if its distinct segments would fill more than this many shards.
_HOT_ANCHOR_SHARDS = 8


def _anchor_batches(
    window: int, anchor_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, "data", _BATCH_BYTES):
        segments = split_into_segments(*to_bytes(batch["data"]), window, anchor_bytes)
        base_offsets = batch["base"].to_numpy()[segments.owner]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(segments.owner),
                "base": base_offsets,
                "start": base_offsets + segments.start.astype(np.int32),
                "windows": segments.windows.astype(np.int32),
                "anchor": segments.anchor,
                "occurrences": segments.occurrences.astype(np.int32),
            }
        )


def _search_shard(shard: pa.Table, window: int) -> pa.Table:
    """Find runs of repeated windows in a shard's segments, concatenated in corpus order.

    The remaining windows of a hot anchor may still repeat windows in another shard. Their runs are returned with
    non-null ``data`` for another pass.
    """
    shard = shard.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    data, offsets = to_bytes(shard["data"].combine_chunks())
    row_indices = np.repeat(np.arange(shard.num_rows), np.diff(offsets))
    is_window_start = np.arange(len(data)) + window <= offsets[row_indices + 1]
    is_repeat = find_repeated_windows(data, is_window_start, window)

    positions = np.flatnonzero(
        is_repeat | (is_window_start & shard["is_crowded"].to_numpy()[row_indices])
    )
    run_indices = np.flatnonzero(
        run_start_mask(
            row_indices[positions],
            is_repeat[positions],
            positions - np.arange(len(positions)),
        )
    )
    starts = positions[run_indices]
    run_lengths = np.diff(np.append(run_indices, len(positions)))
    unresolved_data = (
        None if is_repeat[pos] else data[pos : pos + n + window - 1].tobytes()
        for pos, n in zip(starts, run_lengths)
    )
    return pa.table(
        {
            "doc_id": shard["doc_id"].take(row_indices[starts]),
            "start": (
                starts + (shard["start"].to_numpy() - offsets[:-1])[row_indices[starts]]
            ).astype(np.int32),
            "windows": run_lengths.astype(np.int32),
            "data": pa.array(unresolved_data, pa.binary()),
        }
    )


def _find_candidate_segments(
    passages: DataFrame, window: int, anchor_bytes: int, scratch: ScratchSpace
) -> DataFrame:
    """Return the segments of ``passages`` (doc_id, base, data) whose anchor occurs more than once, without bytes."""
    segments = scratch.store(
        repartition_if_small(passages).mapInArrow(
            partial(_anchor_batches, window, anchor_bytes), _SEGMENTS_SCHEMA
        )
    )
    repeated_anchors = scratch.store(
        segments.groupBy("anchor")
        .agg(F.sum("occurrences").alias("count"))
        .filter("count > 1")
    )
    candidates = scratch.store(
        salted_join_by_count(
            segments, repeated_anchors, ["anchor"], ["doc_id", "start"]
        ).drop("count")
    )
    scratch.release(segments, repeated_anchors)
    return candidates


def _with_segment_bytes(
    candidates: DataFrame, passages: DataFrame, window: int
) -> DataFrame:
    """Add each candidate's bytes as ``data``. Segments stay in text order so their overlapping bytes compress well."""
    segment_struct = struct("start", "windows", "anchor", "occurrences")
    segments_by_passage = candidates.groupBy("doc_id", "base").agg(
        sort_array(collect_list(segment_struct)).alias("wanted")
    )

    def slice_segments(data: Column) -> Column:
        def slice_segment(segment: Column) -> Column:
            return segment.withField(
                "bytes",
                data.substr(
                    segment["start"] - col("base") + 1, segment["windows"] + window - 1
                ),
            )

        return transform("wanted", slice_segment)

    segments = passages.join(segments_by_passage, ["doc_id", "base"]).select(
        "doc_id", inline_outer(bind_once(col("data"), slice_segments))
    )
    return segments.withColumnRenamed("bytes", "data")


def _find_repeated_runs(
    passages: DataFrame,
    window: int,
    anchor_sizes: Sequence[int],
    shard_bytes: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return the runs (``_RUNS_SCHEMA``) of windows in ``passages`` that also occur earlier. No window is listed twice.

    A hot anchor, such as a boilerplate line that appears in many contexts, is salted across several shards. Its windows
    that are the first occurrence in their shard are searched again with the next anchor size. The last anchor size
    equals the window size, which leaves no hot anchors.
    """
    anchor_bytes, *remaining_sizes = anchor_sizes
    candidates = _find_candidate_segments(passages, window, anchor_bytes, scratch)
    segments = scratch.store(_with_segment_bytes(candidates, passages, window))
    # With partial aggregation, each task shuffles only the earliest of any identical segments.
    # All windows in the later duplicates are repeats.
    first_occurrence = F.min(struct("doc_id", "start", "occurrences")).alias("first")
    distinct_segments = scratch.store(
        segments.groupBy("anchor", "data")
        .agg(first_occurrence)
        .select("anchor", "data", "first.*")
    )
    scratch.release(segments)
    duplicate_runs = candidates.join(
        distinct_segments, ["doc_id", "start"], "left_anti"
    ).select("doc_id", "start", "windows")

    anchor_stats = distinct_segments.groupBy("anchor").agg(
        F.sum("occurrences").alias("count"), F.sum(length("data")).alias("load")
    )
    anchor_stats = scratch.store(anchor_stats.filter("count > 1"))
    is_hot = (col("load") > _HOT_ANCHOR_SHARDS * shard_bytes) & lit(
        bool(remaining_sizes)
    )
    total_bytes, num_hot_anchors = anchor_stats.agg(
        coalesce(F.sum("load"), lit(1)), count_if(is_hot)
    ).first()
    salt = when(
        is_hot, pmod(xxhash64("doc_id", "start"), ceil(col("load") / shard_bytes))
    )
    shard_id = pmod(xxhash64("anchor", salt), lit(math.ceil(total_bytes / shard_bytes)))
    sharded = salted_join_by_count(
        distinct_segments, anchor_stats, ["anchor"], ["doc_id", "start"]
    )
    sharded = sharded.select(
        "doc_id", "start", "data", is_hot.alias("is_crowded"), shard_id.alias("shard")
    )
    shards = sharded.repartition(
        get_shuffle_partitions(passages.sparkSession), "shard"
    ).groupBy("shard")
    runs = shards.applyInArrow(
        lambda shard: _search_shard(shard, window), f"{_RUNS_SCHEMA}, data binary"
    )
    runs = scratch.store(runs.unionByName(duplicate_runs, allowMissingColumns=True))
    scratch.release(candidates, distinct_segments)

    repeated_runs = runs.filter(col("data").isNull()).drop("data")
    if not num_hot_anchors:
        return repeated_runs
    unresolved = runs.filter(col("data").isNotNull()).select(
        "doc_id", col("start").alias("base"), "data"
    )
    return repeated_runs.unionByName(
        _find_repeated_runs(unresolved, window, remaining_sizes, shard_bytes, scratch)
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans, sorted by start. Their ends are also sorted, since no two share a window."""
    first_spans = F.filter(
        spans,
        lambda span, index: ~(get(spans, index - 1)["end"] >= span["start"]).eqNullSafe(
            True
        ),
    )
    last_spans = F.filter(
        spans,
        lambda span, index: ~(get(spans, index + 1)["start"] <= span["end"]).eqNullSafe(
            True
        ),
    )
    return zip_with(
        first_spans, last_spans, lambda first, last: first.withField("end", last["end"])
    )


def mark_repeats(
    docs: DataFrame, window: int = 100, shard_bytes: int = 1 << 15
) -> DataFrame:
    """Add a ``spans`` column to ``docs`` (doc_id, text, ...) with the byte ranges that duplicate earlier text.

    A byte is in a span if it lies in a substring of ``window`` UTF-8 bytes that also starts earlier, either in a
    document with a smaller id or in the same document. Occurrences may overlap but never cross document boundaries.
    A document's spans are sorted, maximal, half-open intervals [``start``, ``end``).

    Null, empty and short texts have no spans. An existing ``spans`` column is replaced. Null and duplicate ids are
    handled by ``deduplicate_by_id``. Each suffix array covers about ``shard_bytes``. This does not affect the result,
    but a small value keeps the array in the CPU cache.
    """
    if window < 1 or shard_bytes < 1:
        raise ValueError("window and shard_bytes must be positive")
    docs = deduplicate_by_id(docs.drop("spans"), "doc_id")
    passages = docs.select(
        "doc_id", lit(0).alias("base"), col("text").cast("binary").alias("data")
    )
    anchor_sizes = (max(2 * window // 5, 1), window)
    with ScratchSpace(docs.sparkSession) as scratch:
        runs = _find_repeated_runs(
            passages.filter(length("data") >= window),
            window,
            anchor_sizes,
            shard_bytes,
            scratch,
        )
        run_span = struct(
            "start", (col("start") + col("windows") + (window - 1)).alias("end")
        )
        merged_spans = bind_once(sort_array(collect_list(run_span)), _merge_spans)
        spans = materialize(runs.groupBy("doc_id").agg(merged_spans.alias("spans")))
    return docs.join(spans, "doc_id", "left").withColumn(
        "spans", coalesce("spans", array())
    )


def bytes_outside_spans(
    text: Column | str = "text",
    spans: Column | str = "spans",
    whole_characters: bool = False,
) -> Column:
    """Return the bytes of ``text`` outside ``spans``. With ``whole_characters``, drop partially covered characters."""
    spans = col(spans) if isinstance(spans, str) else spans

    def remove_spans(data: Column) -> Column:
        def align_offset(offset: Column, step: int) -> Column:
            def is_char_boundary(position: Column) -> Column:
                return ~data.substr(position + 1, lit(1)).between(
                    lit(b"\x80"), lit(b"\xbf")
                )

            nearest_boundary = get(
                F.filter(sequence(offset, offset + 3 * step), is_char_boundary), 0
            )
            return coalesce(nearest_boundary, offset) if whole_characters else offset

        starts = transform(
            array_prepend(spans["end"], 0), lambda offset: align_offset(offset, 1)
        )
        ends = transform(
            array_append(spans["start"], length(data)),
            lambda offset: align_offset(offset, -1),
        )
        return concat_bytes(
            zip_with(
                starts, ends, lambda start, end: data.substr(start + 1, end - start)
            )
        )

    return bind_once(coalesce(text, lit("")).cast("binary"), remove_spans)


def remove_repeats(docs: DataFrame, window: int = 100) -> DataFrame:
    """Remove the spans found by ``mark_repeats`` from each ``text``, which remains valid UTF-8 or null.

    A document is dropped if removing its spans leaves it empty or whitespace-only.
    """
    marked = mark_repeats(
        docs.select("doc_id", "text", struct("*").dropFields("text").alias("others")),
        window,
    )
    non_blank_texts = F.filter(
        array(bytes_outside_spans(whole_characters=True).cast("string")),
        lambda text: text.rlike(r"\S"),
    )
    output_texts = when(size("spans") > 0, non_blank_texts).otherwise(array("text"))
    cleaned = marked.select("others", explode(output_texts).alias("text"))
    return cleaned.select("text", "others.*").select(*all_columns(docs))

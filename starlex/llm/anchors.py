"""Content-defined segmentation of texts, so that identical windows fall into segments with the same key.

A window is a fixed number of consecutive bytes. Its anchor is a shorter substring, selected by minimum hash as in
winnowing (Schleimer, Wilkerson and Aiken, 2003), so it depends only on the window's own bytes. A segment is a run of
consecutive windows with the same anchor.
"""

from typing import NamedTuple

import numpy as np

from starlex.llm.batches import splitmix64, run_start_mask

_BLOCK_WINDOWS = 1 << 15
# Periodic text can keep the same anchor indefinitely, so segments are capped at about this many windows.
_SEGMENT_WINDOWS = 1024
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_HIGH_BITS_MASK = np.uint64(0xFFFFFFFF00000000)


class Segments(NamedTuple):
    """Per-segment arrays: text index, start offset in that text, window count, anchor hash and anchor occurrence count."""

    owner: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    occurrences: np.ndarray


def _find_anchor_changes(
    words: np.ndarray, mask: np.uint64, n_windows: int, n_candidates: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the windows at which the anchor changes, and the new anchor positions.

    A window's anchor is the leftmost of its ``n_candidates`` positions with the minimum hash.
    """
    window_starts, anchor_positions = [], []
    local_positions = np.arange(_BLOCK_WINDOWS + n_candidates, dtype=np.uint64)
    for block_start in range(0, n_windows, _BLOCK_WINDOWS):
        keys = (
            words[
                block_start : min(block_start + _BLOCK_WINDOWS, n_windows)
                + n_candidates
                - 1
            ]
            & mask
        )
        keys = keys * _GOLDEN_RATIO & _HIGH_BITS_MASK | local_positions[: len(keys)]
        span = 1
        while span < n_candidates:
            step = min(span, n_candidates - span)
            keys = np.minimum(keys[:-step], keys[step:])
            span += step
        changes = np.flatnonzero(run_start_mask(keys))
        window_starts.append(block_start + changes)
        anchor_positions.append(
            block_start + (keys[changes] & ~_HIGH_BITS_MASK).astype(np.int64)
        )
    return np.concatenate(window_starts), np.concatenate(anchor_positions)


def split_into_segments(
    data: np.ndarray, offsets: np.ndarray, window: int, anchor_bytes: int
) -> Segments:
    """Assign each window of the texts delimited by ``offsets`` to exactly one segment.

    Every text must be at least ``window`` bytes long.
    """
    # Strided view of the eight bytes at every position as one uint64.
    words = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    mask = np.uint64((1 << 8 * min(anchor_bytes, 8)) - 1)
    changes, anchor_positions = _find_anchor_changes(
        words, mask, len(data) - window + 1, window - anchor_bytes + 1
    )

    start_limits = offsets[1:] - window + 1
    boundaries = np.sort(np.concatenate([changes, offsets[:-1], start_limits]))
    text_indexes = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    is_valid = (boundaries[:-1] < boundaries[1:]) & (
        boundaries[:-1] < start_limits[text_indexes]
    )
    starts = boundaries[:-1][is_valid]
    lengths = np.diff(boundaries)[is_valid]
    text_indexes = text_indexes[is_valid]
    anchor_positions = anchor_positions[np.searchsorted(changes, starts, "right") - 1]

    anchor_hashes = np.zeros(len(anchor_positions), np.uint64)
    for shift in [*range(0, anchor_bytes - 8, 8), max(anchor_bytes - 8, 0)]:
        anchor_hashes = splitmix64(
            anchor_hashes + (words[anchor_positions + shift] & mask)
        )
    starts = starts - offsets[text_indexes]
    is_segment_start = run_start_mask(
        text_indexes, anchor_hashes, starts // _SEGMENT_WINDOWS
    )
    first_runs = np.flatnonzero(is_segment_start)
    occurrences = np.add.reduceat(
        is_segment_start | run_start_mask(anchor_positions), first_runs
    )
    window_counts = np.add.reduceat(lengths, first_runs)
    return Segments(
        text_indexes[first_runs],
        starts[first_runs],
        window_counts,
        anchor_hashes[first_runs].view(np.int64),
        occurrences,
    )

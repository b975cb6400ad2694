"""Linear-time, non-recursive suffix array construction by grouping (GSACA; Baier, 2016)."""

import gc
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import accumulate, chain

import numpy as np


@contextmanager
def _gc_disabled() -> Iterator[None]:
    """Temporarily disable the garbage collector, which would repeatedly scan the many small group lists for cycles."""
    was_enabled = gc.isenabled()
    gc.disable()
    try:
        yield
    finally:
        if was_enabled:
            gc.enable()


def _group_by_lyndon_prefix(text: bytes) -> tuple[list[int], list[int], list[int]]:
    """Group the suffixes by their longest Lyndon prefix.

    Suffixes are initially grouped by first byte, and groups are processed in descending order. A group's prefix is
    final by the time it is processed. Each member then extends the prefix of its previous smaller suffix, which moves
    to a new group directly above its old one.

    Returns each suffix's group, each suffix's previous smaller suffix (or -1), and each group's first rank.
    """
    size = len(text)
    data = np.frombuffer(text, np.uint8)
    by_first_byte = np.argsort(data, kind="stable").tolist()
    ends = list(accumulate(np.bincount(data, minlength=256).tolist()))
    members = [
        by_first_byte[start:end] for start, end in zip([0, *ends], [*ends, size])
    ]
    prefix_length = [1] * len(members)
    # The groups form a doubly linked list, with an empty sentinel group above the largest byte value.
    lower = list(range(-1, 256))
    higher = list(range(1, 258))
    first_rank = [0] * len(members)
    group_of = list(text)
    prev_smaller = list(range(-1, size))

    n_unranked, group = size, 255
    while group >= 0:
        length, old_to_new = prefix_length[group], {}
        for suffix in members[group]:
            if group_of[suffix] != group:
                continue
            n_unranked -= 1
            smaller = prev_smaller[suffix + length] = prev_smaller[suffix]
            if smaller < 0:
                continue
            old_group = group_of[smaller]
            if old_group in old_to_new:
                new_group = group_of[smaller] = old_to_new[old_group]
                members[new_group].append(smaller)
            else:
                new_group = group_of[smaller] = old_to_new[old_group] = len(members)
                members.append([smaller])
                prefix_length.append(prefix_length[old_group] + length)
                first_rank.append(0)
                lower.append(old_group)
                higher.append(higher[old_group])
                lower[higher[old_group]] = new_group
                higher[old_group] = new_group
        members[group] = None
        first_rank[group] = n_unranked
        group = lower[group]
    return group_of, prev_smaller, first_rank


def suffix_array(text: bytes) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order.

    Suffixes in a group differ only in what follows their common prefix, which is itself a smaller suffix. The array
    can therefore be scanned as it is filled: each suffix assigns the next free ranks to the suffixes whose prefix ends
    just before it.
    """
    with _gc_disabled():
        group_of, prev_smaller, next_rank = _group_by_lyndon_prefix(text)
    order = [0] * len(text)
    # Sentinel: index -1 counts as already ranked, which terminates every pointer chain.
    group_of.append(None)
    for position in chain([len(text)], order):
        suffix = position - 1
        while (group := group_of[suffix]) is not None:
            order[next_rank[group]] = suffix
            next_rank[group] += 1
            group_of[suffix] = None
            suffix = prev_smaller[suffix]
    return np.array(order, np.int64)


def find_repeated_windows(
    data: np.ndarray, is_start: np.ndarray, window: int
) -> np.ndarray:
    """Return a mask of the ``is_start`` positions whose next ``window`` bytes also occur at an earlier such position.

    Equal windows are adjacent in the suffix array. All but the first occurrence in the text are marked as repeats.
    """
    order = suffix_array(data.tobytes())
    order = order[is_start[order]]
    windows = np.ndarray(len(data) - window + 1, f"V{window}", data, strides=(1,))[
        order
    ]
    run_starts = np.flatnonzero(np.append(True, windows[1:] != windows[:-1]))
    is_repeat = is_start.copy()
    is_repeat[np.minimum.reduceat(order, run_starts)] = False
    return is_repeat

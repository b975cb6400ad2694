r"""Pre-tokenization and per-pre-token merging for byte-level BPE.

Pre-tokens are the matches of the GPT-2 regex:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

The matches cover the text without gaps, so a whole batch is split in one vectorized pass by marking their starts.
"""

from collections.abc import Mapping
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starlex.llm.batches import from_bytes, to_bytes

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
# Arrow treats the four information separators as whitespace. Unicode, and therefore the regex, does not.
_INFORMATION_SEPARATORS = slice(0x1C, 0x20)


def _is_continuation_byte(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 == 0x80


def character_classes() -> np.ndarray:
    """Build a lookup table that classifies every code point as letter, number, whitespace or other."""
    code_points = np.concatenate([np.arange(0xD800), np.arange(0xE000, 0x110000)])
    data = np.frombuffer(
        code_points.astype("<u4").tobytes().decode("utf-32-le").encode(), np.uint8
    )
    characters = from_bytes(
        data, np.append(np.flatnonzero(~_is_continuation_byte(data)), len(data))
    ).cast(pa.string())
    char_classes = np.full(0x110000, _OTHER, np.uint8)
    for char_class, predicate in (
        (_LETTER, pc.utf8_is_alpha),
        (_NUMBER, pc.utf8_is_numeric),
        (_SPACE, pc.utf8_is_space),
    ):
        char_classes[
            code_points[predicate(characters).to_numpy(zero_copy_only=False)]
        ] = char_class
    char_classes[_INFORMATION_SEPARATORS] = _OTHER
    return char_classes


def _classify_bytes(data: np.ndarray, char_classes: np.ndarray) -> np.ndarray:
    """Return the class of the character each byte belongs to. ``data`` must be valid UTF-8."""
    byte_classes = np.frombuffer(
        bytearray(data).translate(char_classes[:256].tobytes()), np.uint8
    )
    lead_positions = np.flatnonzero(data >= 0xC0)
    widths = 2 + (data[lead_positions] >= 0xE0) + (data[lead_positions] >= 0xF0)
    for width in (2, 3, 4):
        starts = lead_positions[widths == width]
        code_points = data[starts].astype(np.int64) & (0x7F >> width)
        for i in range(1, width):
            code_points = code_points << 6 | data[starts + i] & 0x3F
        byte_classes[starts[:, None] + np.arange(width)] = char_classes[code_points][
            :, None
        ]
    return byte_classes


def split_pretokens(
    texts: pa.Array, char_classes: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return the pre-tokens of all texts in order as a flat binary array, and each text's offset into that array."""
    data, offsets = to_bytes(texts)
    byte_classes = _classify_bytes(data, char_classes)
    is_text_boundary = np.zeros(len(data) + 1, bool)
    is_text_boundary[offsets] = True
    is_start = is_text_boundary.copy()
    is_start[1:-1] |= byte_classes[1:] != byte_classes[:-1]

    # Split the last whitespace character before a word from its run. An ASCII space becomes the word's prefix;
    # any other whitespace character becomes its own pre-token.
    is_last_space = (
        (byte_classes[:-1] == _SPACE)
        & (byte_classes[1:] != _SPACE)
        & ~is_text_boundary[1:-1]
    )
    is_prefix_space = is_last_space & (data[:-1] == ord(" "))
    is_start[:-2] |= is_prefix_space
    is_start[1:-1] &= ~is_prefix_space
    standalone_positions = np.flatnonzero(is_last_space & ~is_prefix_space)
    for _ in range(2):
        standalone_positions -= _is_continuation_byte(data[standalone_positions])
    is_start[standalone_positions] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_start[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for i, letter in enumerate(suffix, 1):
            matches = matches[~is_text_boundary[matches + i]]
            matches = matches[data[matches + i] == letter]
        is_start[matches + 1] = False
        is_start[matches + 1 + len(suffix)] = True

    token_offsets = np.flatnonzero(is_start)
    return from_bytes(data, token_offsets), np.searchsorted(token_offsets, offsets)


def merge_bytes(pretoken: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode a pre-token as token ids by repeatedly merging the lowest-ranked adjacent pair, leftmost first on ties.

    Candidate merges are kept in a heap, so a pre-token of n bytes takes O(n log n) time.
    """
    if pretoken in ranks:
        return [ranks[pretoken]]
    size, get_rank = len(pretoken), ranks.get
    # Doubly linked list indexed by start offset: each part's end (0 once merged away) and the previous part's start.
    ends = list(range(1, size + 2))
    prev_starts = list(range(-1, size))
    heap = [
        (rank, i, i + 1, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(pretoken[i : i + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, middle, end = heappop(heap)
        if ends[start] == middle and ends[middle] == end:
            ends[start], ends[middle], prev_starts[end] = end, 0, start
            if (
                start
                and (rank := get_rank(pretoken[prev_starts[start] : end])) is not None
            ):
                heappush(heap, (rank, prev_starts[start], start, end))
            if (
                end < size
                and (rank := get_rank(pretoken[start : ends[end]])) is not None
            ):
                heappush(heap, (rank, start, end, ends[end]))
    token_ids, start = [], 0
    while start < size:
        token_ids.append(ranks[pretoken[start : ends[start]]])
        start = ends[start]
    return token_ids

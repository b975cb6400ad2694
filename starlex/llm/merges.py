"""Vectorized BPE merging: the equivalent of ``pretokens.merge_bytes`` for a whole column of pre-tokens."""

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from starlex.kernels.arrays import to_list_array
from starlex.llm.batches import to_bytes, to_list
from starlex.llm.pretokens import merge_bytes

# Each merge rewrites a word's entire row, so longer words fall back to the heap-based ``merge_bytes``.
_MAX_ROW_LENGTH = 48
_NO_MERGE = np.iinfo(np.int32).max


class Merges(NamedTuple):
    """A BPE merge table: the token ``ranks``, all mergeable id ``pairs``, and the ``merged`` token id of each pair."""

    ranks: Mapping[bytes, int]
    pairs: pd.Index
    merged: np.ndarray

    @classmethod
    def of(cls, ranks: Mapping[bytes, int]) -> "Merges":
        """Build the merge table from a mapping of token bytes to rank."""
        rank_by_pair = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        return cls(
            ranks,
            pd.Index(list(rank_by_pair), np.int64),
            np.array([*rank_by_pair.values(), _NO_MERGE], np.int32),
        )

    def spell(self, words: pa.Array) -> pa.Array:
        """Encode each word as a list of token ids.

        Words with the same number of tokens are batched into a matrix, which loses one column per merge step.
        """
        data, offsets = to_bytes(words)
        lengths = np.diff(offsets)
        is_token = np.fromiter(
            map(self.ranks.__contains__, to_list(words)), bool, len(words)
        )
        lengths[is_token | (lengths > _MAX_ROW_LENGTH)] = 0
        index_chunks = [np.flatnonzero(lengths == 0)]
        fallback_ids = [
            merge_bytes(word, self.ranks)
            for word in to_list(words.take(index_chunks[0]))
        ]
        encoded_chunks = [pa.array(fallback_ids, pa.list_(pa.int32()))]

        byte_ids = np.array(
            [self.ranks[bytes([value])] for value in range(256)], np.int32
        )
        max_width = lengths.max(initial=1)
        rows = np.empty(0, int)
        ids = np.empty((0, max_width), np.int32)
        ranks = np.empty((0, max_width - 1), np.int32)
        for width in range(max_width, 1, -1):
            new_rows = np.flatnonzero(lengths == width)
            new_ids = byte_ids[data[offsets[new_rows, None] + np.arange(width)]]
            rows = np.append(rows, new_rows)
            ids = np.vstack([ids, new_ids])
            ranks = np.vstack([ranks, self._rank_of(new_ids[:, :-1], new_ids[:, 1:])])
            is_done = ranks.min(axis=1) == _NO_MERGE
            index_chunks.append(rows[is_done])
            encoded_chunks.append(to_list_array(ids[is_done]))
            rows, (ids, ranks) = rows[~is_done], self._merge_lowest(
                ids[~is_done], ranks[~is_done]
            )
        order = pc.sort_indices(np.concatenate([*index_chunks, rows]))
        return pa.concat_arrays([*encoded_chunks, to_list_array(ids)]).take(order)

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.merged[
            self.pairs.get_indexer((left.astype(np.int64) << 32 | right).ravel())
        ].reshape(left.shape)

    def _merge_lowest(
        self, ids: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the leftmost lowest-ranked pair in each row, and return the updated ids and adjacent-pair ranks."""
        rows = np.arange(len(ids))
        merge_positions = ranks.argmin(axis=1)
        width = ranks.shape[1]
        is_before = np.arange(width) < merge_positions[:, None]
        ids = np.where(is_before, ids[:, :-1], ids[:, 1:])
        ids[rows, merge_positions] = ranks[rows, merge_positions]
        ranks = np.where(is_before[:, :-1], ranks[:, :-1], ranks[:, 1:])
        for pair_positions in (merge_positions - 1, merge_positions):
            changed_rows = np.flatnonzero(
                (pair_positions >= 0) & (pair_positions < width - 1)
            )
            left = pair_positions[changed_rows]
            ranks[changed_rows, left] = self._rank_of(
                ids[changed_rows, left], ids[changed_rows, left + 1]
            )
        return ids, ranks

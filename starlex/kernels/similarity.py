"""Top-k similarity search for a batch of queries against a block of candidates.

Every matcher returns the columns ``query``, ``place`` (the 1-based rank), ``neighbour`` and ``score``.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starlex.kernels.arrays import (
    ArrowColumn,
    Sequences,
    list_lengths,
    iter_table_chunks,
    to_matrix,
    normalize_rows,
)

# Round cosine similarities so that identical vectors tie regardless of their position in a matrix product.
COSINE_DECIMALS = 12
# Prevents division by zero in the multiplicative analogy score (3CosMul) of Levy and Goldberg (2014).
ANALOGY_EPSILON = 1e-6
# Target limit on the number of scores that a task holds in memory at once.
MAX_SCORE_MATRIX_SIZE = 1 << 20


class Candidates(NamedTuple):
    """Candidate keys and their unit vectors, sorted by code point so that ties resolve to the smallest key."""

    keys: pa.Array
    units: np.ndarray

    @classmethod
    def of(cls, embeddings: pa.Table) -> "Candidates":
        """Build candidates from a table with ``key`` and ``vector`` columns."""
        embeddings = embeddings.sort_by("key")
        return cls(
            embeddings["key"].combine_chunks(),
            normalize_rows(to_matrix(embeddings["vector"])),
        )

    def cosines(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cosine similarity matrix, with one row per vector and one column per candidate."""
        cosines = normalize_rows(vectors) @ self.units.T
        return np.round(cosines, COSINE_DECIMALS, out=cosines)

    def rule_out(self, scores: np.ndarray, rows: np.ndarray, keys: ArrowColumn) -> None:
        """Exclude each of ``keys`` from the corresponding row of ``scores`` by setting its score to ``-inf``."""
        columns = pc.index_in(keys, value_set=self.keys).fill_null(-1).to_numpy()
        scores[rows[columns >= 0], columns[columns >= 0]] = -np.inf

    def best(self, queries: ArrowColumn, scores: np.ndarray, places: int) -> pa.Table:
        """Return the top ``places`` matches for each query. Modifies ``scores`` in place."""
        rows = np.arange(len(scores))
        top_columns = np.empty((len(rows), places), np.int64)
        top_scores = np.empty((len(rows), places))
        for rank in range(places):
            top_columns[:, rank] = scores.argmax(axis=1)
            top_scores[:, rank] = scores[rows, top_columns[:, rank]]
            scores[rows, top_columns[:, rank]] = -np.inf
        is_match = top_scores > -np.inf
        match_rows, match_ranks = np.nonzero(is_match)
        return pa.table(
            {
                "query": queries.take(match_rows),
                "place": pa.array(match_ranks + 1, pa.int32()),
                "neighbour": self.keys.take(top_columns[is_match]),
                "score": top_scores[is_match],
            }
        )

    def queries_at_once(self) -> int:
        """Return the number of queries to score per batch."""
        return max(MAX_SCORE_MATRIX_SIZE // len(self.keys), 32)


def match_nearest(queries: pa.Table, candidates: Candidates, places: int) -> pa.Table:
    """Find the nearest neighbours of ``queries`` (key, vector) by cosine similarity, excluding self-matches."""
    matches = []
    for chunk in iter_table_chunks([queries], candidates.queries_at_once()):
        scores = candidates.cosines(to_matrix(chunk["vector"]))
        candidates.rule_out(scores, np.arange(len(scores)), chunk["key"])
        matches.append(candidates.best(chunk["key"], scores, places))
    return pa.concat_tables(matches)


def _row_products(matrix: np.ndarray, sequences: Sequences) -> np.ndarray:
    """Return the element-wise product of the matrix rows indexed by each sequence."""
    order, indexes, steps = sequences.by_step()
    products = np.ones((len(order), matrix.shape[1]))
    for step in steps:
        products[: step.stop - step.start] *= matrix[sequences.values[indexes[step]]]
    return products[np.argsort(order)]


def match_analogies(
    requests: pa.Table, candidates: Candidates, places: int
) -> pa.Table:
    """Rank candidates by the product of their similarities to the positive words, divided by that to the negative words.

    ``requests`` has the columns ``key``, ``words``, ``vectors`` and ``positives`` (the count of leading positive words).
    """
    matches = []
    for chunk in iter_table_chunks([requests], candidates.queries_at_once()):
        words = pc.list_flatten(chunk["words"])
        _, first_indexes, word_rows = np.unique(
            words.to_numpy(), return_index=True, return_inverse=True
        )
        similarity = (
            1
            + candidates.cosines(
                to_matrix(pc.list_flatten(chunk["vectors"]))[first_indexes]
            )
        ) / 2
        terms = Sequences(word_rows, list_lengths(chunk["words"]))
        is_positive = terms.positions < chunk["positives"].to_numpy()[terms.owners]
        scores = _row_products(similarity, terms.keep(is_positive))
        scores /= _row_products(similarity, terms.keep(~is_positive)) + ANALOGY_EPSILON
        candidates.rule_out(scores, terms.owners, words)
        matches.append(candidates.best(chunk["key"], scores, places))
    return pa.concat_tables(matches)


def centroid_distances(unit_vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the squared Euclidean distance from each unit vector to each centroid."""
    return np.round(
        1 - 2 * unit_vectors @ centroids.T + (centroids**2).sum(axis=1), COSINE_DECIMALS
    )

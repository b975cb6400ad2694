"""Inverted file (IVF) index kernels: k-means cell assignment and batched top-k search over probed cells."""

from collections.abc import Sequence

import numpy as np

from starlex.kernels.arrays import Sequences, normalize_rows
from starlex.kernels.similarity import MAX_SCORE_MATRIX_SIZE

_KMEANS_ITERATIONS = 6
# Cells larger than this may be skewed by many duplicates of one vector.
_LARGE_CELL_THRESHOLD = 2048


def centroid_scores(unit_vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Score each vector against each centroid. A higher score means a smaller Euclidean distance."""
    scores = unit_vectors @ centroids.T
    scores -= np.einsum("ij,ij->i", centroids, centroids) / 2
    return scores


def assign_cells(unit_vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of each vector's nearest centroid."""
    chunks = np.array_split(
        unit_vectors, len(unit_vectors) * len(centroids) // MAX_SCORE_MATRIX_SIZE + 1
    )
    return np.concatenate(
        [centroid_scores(chunk, centroids).argmax(axis=1) for chunk in chunks]
    )


def fit_centroids(unit_vectors: np.ndarray, max_centroids: int) -> np.ndarray:
    """Fit up to ``max_centroids`` centroids with a few k-means iterations. Empty clusters are dropped."""
    centroids = np.unique(
        unit_vectors[
            np.random.default_rng(0).permutation(len(unit_vectors))[:max_centroids]
        ],
        axis=0,
    )
    for _ in range(_KMEANS_ITERATIONS):
        cell_ids = assign_cells(unit_vectors, centroids)
        clusters = np.split(
            np.argsort(cell_ids, kind="stable"), np.cumsum(np.bincount(cell_ids))
        )
        centroids = np.array(
            [unit_vectors[rows].mean(axis=0) for rows in clusters if len(rows)]
        )
    return centroids


def search_cells(
    queries: np.ndarray,
    probes: Sequences,
    blocks: Sequence[tuple[np.ndarray, np.ndarray]],
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find up to ``k`` nearest neighbors per query among the cells in its ``probes``.

    Each of ``blocks`` holds ascending cell ids and their unit vectors. Vectors are indexed consecutively across blocks.
    Returns the query index, neighbor index and cosine similarity of each match.
    """
    order = np.argsort(probes.values, kind="stable")
    probe_cells = probes.values[order]
    probe_queries = probes.owners[order]
    top_scores = np.full((len(queries), k), -np.inf, np.float32)
    top_ids = np.full((len(queries), k), -1)
    offsets = np.cumsum([0, *(len(cell_ids) for cell_ids, _ in blocks)])
    for offset, (cell_ids, unit_vectors) in zip(offsets, blocks):
        unique_cells, starts, sizes = np.unique(
            cell_ids.astype(probe_cells.dtype), return_index=True, return_counts=True
        )
        probe_bounds = np.searchsorted(probe_cells, unique_cells), np.searchsorted(
            probe_cells, unique_cells, "right"
        )
        for start, size, low, high in zip(starts, sizes, *probe_bounds):
            if low < high:
                rows = start + _cap_duplicate_vectors(
                    unit_vectors[start : start + size], k
                )
                for chunk in np.array_split(
                    probe_queries[low:high],
                    (high - low) * len(rows) // MAX_SCORE_MATRIX_SIZE + 1,
                ):
                    _update_top_k(
                        top_scores,
                        top_ids,
                        chunk,
                        queries[chunk] @ unit_vectors[rows].T,
                        offset + rows,
                    )

    query_ids = np.nonzero(top_ids >= 0)[0]
    neighbor_ids = top_ids[top_ids >= 0]
    cosines = np.empty(len(neighbor_ids))
    for offset, (_, unit_vectors) in zip(offsets, blocks):
        block_matches = np.flatnonzero(
            (neighbor_ids >= offset) & (neighbor_ids < offset + len(unit_vectors))
        )
        for chunk in np.array_split(
            block_matches,
            len(block_matches) * unit_vectors.shape[1] // MAX_SCORE_MATRIX_SIZE + 1,
        ):
            operands = normalize_rows(queries[query_ids[chunk]]), normalize_rows(
                unit_vectors[neighbor_ids[chunk] - offset]
            )
            cosines[chunk] = np.einsum("ij,ij->i", *operands)
    return query_ids, neighbor_ids, cosines


def _cap_duplicate_vectors(unit_vectors: np.ndarray, k: int) -> np.ndarray:
    """Return a cell's candidate rows. Large cells keep only the first ``k`` copies of a vector, as no more can match."""
    if len(unit_vectors) <= _LARGE_CELL_THRESHOLD:
        return np.arange(len(unit_vectors))
    row_bytes = unit_vectors.view(f"V{unit_vectors[0].nbytes}").ravel()
    order = np.argsort(row_bytes, kind="stable")
    return np.sort(
        np.append(order[:k], order[k:][row_bytes[order[k:]] != row_bytes[order[:-k]]])
    )


def _update_top_k(
    top_scores: np.ndarray,
    top_ids: np.ndarray,
    query_ids: np.ndarray,
    scores: np.ndarray,
    candidate_ids: np.ndarray,
) -> None:
    """Merge candidate ``scores`` into each query's ``top_scores`` and ``top_ids`` in place. Overwrites ``scores``."""
    while len(query_ids):
        rows = np.arange(len(query_ids))
        columns = scores.argmax(axis=1)
        slots = top_scores[query_ids].argmin(axis=1)
        max_scores = scores[rows, columns]
        scores[rows, columns] = -np.inf
        improved = max_scores > top_scores[query_ids, slots]
        query_ids = query_ids[improved]
        slots = slots[improved]
        scores = scores[improved]
        top_scores[query_ids, slots], top_ids[query_ids, slots] = (
            max_scores[improved],
            candidate_ids[columns[improved]],
        )

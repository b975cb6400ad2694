"""Cosine similarity range search over a shard's HNSW graph, with recall checked against brute force."""

from collections.abc import Iterator

import numpy as np

from starlex.kernels.arrays import normalize_rows
from starlex.llm.components import label_components
from starlex.llm.hnsw import SEARCH_BATCH_SIZE, HnswGraph

# The graph uses float32, so candidates are selected with a slightly lower threshold and then verified in float64.
_FLOAT32_TOLERANCE = 1e-4
_RECALL_SAMPLE_SIZE = 256
# A graph search costs about beam**2. This is a high estimate of the cost of scanning one vector, in the same units.
_SCAN_COST = 8


class RangeSearch:
    """A range search index over a shard's unit vectors and their HNSW graph.

    Graph edges above the threshold define connected components. If a query's beam contains any node of a component,
    the query is checked against the whole component, so the beam can be narrower than a cluster of near-duplicates.

    A loose cluster forms no such components, because its members can be up to twice the threshold angle apart. A query
    that has a hit and whose entire beam lies within that angle may have any number of further matches, so it falls
    back to a full scan of the shard.
    """

    def __init__(
        self, vectors: np.ndarray, layers: list[np.ndarray], threshold: float, beam: int
    ) -> None:
        self.beam = beam
        self._vectors = vectors
        self._graph = HnswGraph(vectors.astype(np.float32), layers)
        self._threshold = threshold
        self._crowd_cosine = 2 * (threshold - _FLOAT32_TOLERANCE) ** 2 - 1
        cosines = [
            self._graph.cosines(self._graph.vectors[batch], layers[0][batch])
            for batch in _batch_slices(vectors)
        ]
        is_close = self._is_close(np.vstack(cosines))
        self._clumps = label_components(
            len(vectors), np.nonzero(is_close)[0], layers[0][is_close]
        )

    def audit(self, queries: np.ndarray, min_recall: float) -> float:
        """Double the beam width until recall against brute force reaches ``min_recall``, and return that recall.

        Recall is the lower of two measurements. One uses a sample of the queries. Since few of those may have matches,
        the other uses synthetic probes just within the threshold of a node, which is the hardest case. Once the beam
        would cost more than a full scan of the shard, the scan is used instead, so the target is always reached.
        """
        rng = np.random.default_rng(0)
        targets = rng.choice(self._vectors, _RECALL_SAMPLE_SIZE)
        noise = rng.normal(size=targets.shape)
        orthogonal = normalize_rows(
            noise - targets * np.sum(noise * targets, axis=1, keepdims=True)
        )
        cosine = min(self._threshold + _FLOAT32_TOLERANCE, 1)
        probes = normalize_rows(cosine * targets + np.sqrt(1 - cosine**2) * orthogonal)
        samples = (probes, queries[rng.permutation(len(queries))[:_RECALL_SAMPLE_SIZE]])
        true_counts = [
            np.count_nonzero(sample @ self._vectors.T >= self._threshold, axis=1)
            for sample in samples
        ]
        while (
            recall := min(map(self._recall, samples, true_counts))
        ) < min_recall and self.beam is not None:
            self.beam = (
                2 * self.beam
                if self.beam**2 < _SCAN_COST * len(self._vectors)
                else None
            )
        return recall

    def links(
        self, queries: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield the slice, candidate nodes and query-by-candidate match mask for each batch of queries."""
        for batch in _batch_slices(queries):
            rows, nodes = self._hits(queries[batch])
            yield batch, *self._verify(
                queries[batch], rows, self._clumps[nodes], self._clumps
            )

    def own_links(self) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield ``links`` among the shard's own vectors. A match found in either direction is reported in both."""
        components = self._clumps
        for batch, nodes, is_match in self.links(self._vectors):
            rows, columns = np.nonzero(
                is_match & (components[batch, None] != components[nodes])
            )
            components = label_components(
                len(components), components[batch][rows], components[nodes[columns]]
            )[components]
        for batch in _batch_slices(self._vectors):
            rows = np.arange(len(components[batch]))
            nodes, is_match = self._verify(
                self._vectors[batch], rows, components[batch], components
            )
            yield batch, nodes, is_match & (nodes != batch.start + rows[:, None])

    def _is_close(self, cosines: np.ndarray) -> np.ndarray:
        return cosines >= self._threshold - _FLOAT32_TOLERANCE

    def _scan(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.nonzero(self._is_close(queries @ self._vectors.T))

    def _hits(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate (query, node) pairs from the graph search, plus full-scan hits for saturated beams."""
        if self.beam is None:
            return self._scan(queries)
        nodes, cosines = self._graph.search(queries.astype(np.float32), self.beam)
        saturated_rows = np.flatnonzero(
            self._is_close(cosines.max(axis=1))
            & (cosines.min(axis=1) >= self._crowd_cosine)
        )
        scan_rows, scan_nodes = self._scan(queries[saturated_rows])
        return np.append(
            np.nonzero(nodes >= 0)[0], saturated_rows[scan_rows]
        ), np.append(nodes[nodes >= 0], scan_nodes)

    def _verify(
        self,
        queries: np.ndarray,
        rows: np.ndarray,
        hit_components: np.ndarray,
        components: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the nodes in ``hit_components`` and a mask of each query's true matches in the components it hit.

        ``rows`` holds the query index for each entry of ``hit_components``.
        """
        is_hit = np.zeros((len(queries), len(components)), bool)
        is_hit[rows, hit_components] = True
        nodes = np.flatnonzero(np.isin(components, hit_components))
        return nodes, is_hit[:, components[nodes]] & (
            queries @ self._vectors[nodes].T >= self._threshold
        )

    def _recall(self, queries: np.ndarray, true_counts: np.ndarray) -> float:
        """Return the lower of micro-averaged recall (over all matches) and macro-averaged recall (per query)."""
        if not true_counts.any():
            return 1.0
        found_counts = np.concatenate(
            [is_match.sum(axis=1) for _, _, is_match in self.links(queries)]
        )
        return float(
            min(
                found_counts.sum() / true_counts.sum(),
                np.mean(found_counts[true_counts > 0] / true_counts[true_counts > 0]),
            )
        )


def _batch_slices(rows: np.ndarray) -> Iterator[slice]:
    return (
        slice(start, start + SEARCH_BATCH_SIZE)
        for start in range(0, len(rows), SEARCH_BATCH_SIZE)
    )

"""A hierarchical navigable small-world graph (Malkov and Yashunin, 2018) over the unit vectors of one shard.

Searches are batched, so each step is a few vectorized operations. Empty link and beam slots are padded with -1.
"""

from typing import NamedTuple

import numpy as np

from starlex.llm.batches import run_start_mask

SEARCH_BATCH_SIZE = 256


def _top_k(
    nodes: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``k`` highest-scoring nodes of each row and their scores, in descending order."""
    order = np.argsort(-scores, axis=1, kind="stable")[:, :k]
    scores = np.take_along_axis(scores, order, 1)
    return np.where(scores > -np.inf, np.take_along_axis(nodes, order, 1), -1), scores


class HnswGraph(NamedTuple):
    """Vectors in random order and one adjacency list per layer, bottom first. Each layer holds a prefix of the nodes."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``beam`` approximate nearest neighbours of each query and their cosine similarities."""
        nodes = np.zeros((len(queries), 1), np.int32)
        for links in self.layers[:0:-1]:
            nodes, _ = self.search_layer(links, queries, nodes, max(beam // 8, 1))
        return self.search_layer(self.layers[0], queries, nodes, beam)

    def cosines(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Compute the cosine similarity of each query to its row of ``nodes``. Missing nodes score ``-inf``."""
        return np.where(
            nodes >= 0,
            (self.vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0],
            -np.inf,
        )

    def search_layer(
        self,
        links: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Beam-search one layer, expanding each query's best unexpanded node until its whole beam is expanded."""
        beam = min(beam, len(links))
        nodes = np.pad(
            entry_points,
            ((0, 0), (0, beam - entry_points.shape[1])),
            constant_values=-1,
        )
        scores = self.cosines(queries, nodes)
        frontier_scores = scores.copy()
        visited = np.zeros((len(queries), len(links) + 1), bool)
        visited[:, -1] = True
        np.put_along_axis(visited, nodes, True, 1)
        while len(active := np.flatnonzero(frontier_scores.max(axis=1) > -np.inf)):
            best = frontier_scores[active].argmax(axis=1)
            frontier_scores[active, best] = -np.inf
            neighbours = links[nodes[active, best]]
            neighbours[visited[active[:, None], neighbours]] = -1
            visited[active[:, None], neighbours] = True
            neighbour_scores = self.cosines(queries[active], neighbours)
            top_indices = np.argpartition(
                np.hstack([scores[active], neighbour_scores]), -beam, axis=1
            )[:, -beam:]
            top_indices += np.arange(len(active))[:, None] * (beam + links.shape[1])
            for current, new in (
                (nodes, neighbours),
                (scores, neighbour_scores),
                (frontier_scores, neighbour_scores),
            ):
                current[active] = np.hstack([current[active], new]).take(top_indices)
        return nodes, scores

    def choose_links(
        self,
        nodes: np.ndarray,
        candidates: np.ndarray,
        max_candidates: int,
        max_links: int,
    ) -> np.ndarray:
        """Select up to ``max_links`` neighbours for each node from its ``max_candidates`` nearest candidates.

        A candidate is pruned if it is closer to an already selected neighbour than to the node, which preserves the
        links that lead out of a dense cluster.
        """
        candidates, scores = _top_k(
            candidates, self.cosines(self.vectors[nodes], candidates), max_candidates
        )
        vectors = self.vectors.take(candidates, axis=0)
        dominates = vectors @ vectors.transpose(0, 2, 1) > scores[:, None, :]
        is_pruned = candidates < 0
        for rank in range(candidates.shape[1]):
            is_pruned[:, rank + 1 :] |= (
                dominates[:, rank, rank + 1 :] & ~is_pruned[:, rank, None]
            )
        selected, _ = _top_k(
            candidates, np.where(is_pruned, -np.inf, scores), max_links
        )
        return np.pad(
            selected, ((0, 0), (0, max_links - selected.shape[1])), constant_values=-1
        )

    def link_back(self, links: np.ndarray, new_nodes: np.ndarray) -> None:
        """Add reverse links to ``new_nodes`` in place, reselecting the neighbours of any node that overflows."""
        max_links = links.shape[1]
        rows, columns = np.nonzero(links[new_nodes] >= 0)
        sources = new_nodes[rows]
        targets = links[new_nodes[rows], columns]
        order = np.lexsort((columns, targets))
        sources, targets = sources[order], targets[order]
        is_first = run_start_mask(targets)
        unique_targets = targets[is_first]
        rows = np.cumsum(is_first) - 1
        slots = np.arange(len(targets)) - np.flatnonzero(is_first)[rows]
        reverse_links = np.full(
            (len(unique_targets), min(slots.max(initial=0) + 1, max_links)),
            -1,
            np.int32,
        )
        reverse_links[rows[slots < max_links], slots[slots < max_links]] = sources[
            slots < max_links
        ]

        merged = -np.sort(-np.hstack([links[unique_targets], reverse_links]), axis=1)
        links[unique_targets] = merged[:, :max_links]
        overflow_rows = np.flatnonzero(merged[:, max_links] >= 0)
        for start in range(0, len(overflow_rows), SEARCH_BATCH_SIZE):
            batch = overflow_rows[start : start + SEARCH_BATCH_SIZE]
            links[unique_targets[batch]] = self.choose_links(
                unique_targets[batch], merged[batch], merged.shape[1], max_links
            )


def build_graph(vectors: np.ndarray, degree: int, beam: int) -> HnswGraph:
    """Build an HNSW graph by inserting unit vectors in batches of increasing size.

    Each node gets up to ``degree`` links, with capacity for twice that in the bottom layer. Each layer holds
    ``1 / degree`` of the nodes in the layer below. A new node's candidate neighbours are the results of a search of
    width ``beam``, plus the nearest of the preceding nodes in its own batch.
    """
    layers = [np.full((len(vectors), 2 * degree), -1, np.int32)]
    while len(layers[-1]) > degree:
        layers.append(np.full((len(layers[-1]) // degree, degree), -1, np.int32))
    graph = HnswGraph(vectors, layers)
    n_inserted = 1
    while n_inserted < len(vectors):
        batch = np.arange(
            n_inserted,
            min(2 * n_inserted, n_inserted + SEARCH_BATCH_SIZE, len(vectors)),
            dtype=np.int32,
        )
        batch_scores = np.where(
            batch < batch[:, None], vectors[batch] @ vectors[batch].T, -np.inf
        )
        batch_neighbours, _ = _top_k(
            np.broadcast_to(batch, batch_scores.shape), batch_scores, degree
        )
        nodes = np.zeros((len(batch), 1), np.int32)
        for links in reversed(layers):
            in_layer = batch < len(links)
            nodes, _ = graph.search_layer(
                links, vectors[batch], nodes, beam if in_layer.any() else 1
            )
            if in_layer.any():
                candidates = np.hstack([nodes, batch_neighbours])[in_layer]
                links[batch[in_layer], :degree] = graph.choose_links(
                    batch[in_layer], candidates, beam, degree
                )
                graph.link_back(links, batch[in_layer])
        n_inserted += len(batch)
    return graph

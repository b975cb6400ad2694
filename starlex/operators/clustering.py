"""K-means on L2-normalized vectors, with deterministic initialization for reproducible results."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, min_by

from starlex.functions.columns import is_nonzero_vector
from starlex.kernels.arrays import iter_table_chunks, to_matrix, normalize_rows
from starlex.kernels.similarity import MAX_SCORE_MATRIX_SIZE, centroid_distances
from starlex.operators.vector_sums import grand_total
from starlex.runtime import checkpoint, repartition_if_small


class LloydStepResult(NamedTuple):
    """The result of assigning every point to its nearest centroid."""

    means: np.ndarray
    sizes: np.ndarray
    moved: int


def run_lloyd_step(
    points: DataFrame, centroids: np.ndarray, prev_centroids: np.ndarray | None = None
) -> LloydStepResult:
    """Run one Lloyd iteration over checkpointed points. Each task keeps only one running sum per centroid.

    ``moved`` counts the points whose cluster differs from their assignment under ``prev_centroids``.
    The centroid of an empty cluster is left unchanged.
    """

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(centroids), centroids.shape[1] + 1))
        num_moved = 0
        for batch in iter_table_chunks(
            batches, MAX_SCORE_MATRIX_SIZE // len(centroids)
        ):
            unit_vectors = normalize_rows(to_matrix(batch["vector"]))
            labels = centroid_distances(unit_vectors, centroids).argmin(axis=1)
            order = np.argsort(labels, kind="stable")
            unique_labels, group_starts = np.unique(labels[order], return_index=True)
            totals[unique_labels] += np.add.reduceat(
                np.column_stack([unit_vectors[order], np.ones(len(unit_vectors))]),
                group_starts,
            )
            num_moved += (
                len(unit_vectors)
                if prev_centroids is None
                else (
                    labels != centroid_distances(unit_vectors, prev_centroids).argmin(1)
                ).sum()
            )
        yield pa.record_batch(
            {"weight": [float(num_moved)], "vector": [totals.reshape(-1)]}
        )

    partial_sums = points.select("vector").mapInArrow(
        sum_partition, "weight double, vector array<double>"
    )
    num_moved, totals = grand_total(partial_sums, points.rdd.getNumPartitions())
    sums, sizes = np.hsplit(totals.reshape(len(centroids), -1), [-1])
    return LloydStepResult(
        np.where(sizes > 0, sums / np.maximum(sizes, 1), centroids),
        sizes[:, 0],
        int(num_moved),
    )


def cluster_words(
    vectors: DataFrame, clusters: int, tolerance: float = 0.005, max_steps: int = 100
) -> DataFrame:
    """Cluster normalized word vectors, seeding the centroids with the most frequent words (lowest ``word_index``).

    Converges once the fraction of words that would change cluster is at most ``tolerance``, and raises if that takes
    more than ``max_steps``. Returns each word with the ``cluster_word`` that labels its cluster and its squared
    ``distance`` to the cluster mean.
    """
    points = checkpoint(
        repartition_if_small(
            vectors.filter(is_nonzero_vector()).select("word", "word_index", "vector")
        )
    )
    centroids = normalize_rows(
        to_matrix(points.orderBy("word_index").limit(clusters).toArrow()["vector"])
    )
    means = centroids
    if len(centroids):
        centroids, means = _fit_kmeans(points, centroids, tolerance, max_steps)
    assignments = _assign_clusters(points, centroids, means)
    cluster_names = assignments.groupBy("cluster").agg(
        min_by("word", "word_index").alias("cluster_word")
    )
    return assignments.join(broadcast(cluster_names), "cluster").select(
        "word", "cluster_word", "distance"
    )


def _fit_kmeans(
    points: DataFrame, centroids: np.ndarray, tolerance: float, max_steps: int
) -> tuple[np.ndarray, ...]:
    """Iterate to convergence. Return the centroids used for assignment and the means of the resulting clusters."""
    step = run_lloyd_step(points, centroids)
    for _ in range(max_steps):
        empty_clusters = np.flatnonzero(step.sizes == 0)
        outlier = (
            _find_farthest_point(points, step.means) if len(empty_clusters) else None
        )
        if outlier is not None:
            centroids = step.means.copy()
            centroids[empty_clusters[0]] = outlier
            step = run_lloyd_step(points, centroids)
            continue
        next_step = run_lloyd_step(points, step.means, centroids)
        if next_step.moved <= (
            0 if len(empty_clusters) else tolerance * step.sizes.sum()
        ):
            return centroids, step.means
        centroids, step = step.means, next_step
    raise RuntimeError(
        f"the clusters have not settled after {max_steps} steps; allow more, or raise the tolerance"
    )


def _find_farthest_point(points: DataFrame, centroids: np.ndarray) -> np.ndarray | None:
    """Return the point farthest from its nearest centroid, or None if every point coincides with a centroid."""
    candidates = _assign_clusters(points, centroids, centroids).filter(
        col("distance") > 0
    )
    farthest = points.join(
        candidates.orderBy(desc("distance"), "word_index").limit(1), "word", "left_semi"
    ).toArrow()
    return (
        normalize_rows(to_matrix(farthest["vector"]))[0] if farthest.num_rows else None
    )


def _assign_clusters(
    points: DataFrame, centroids: np.ndarray, means: np.ndarray
) -> DataFrame:
    def assign_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit_vectors = normalize_rows(to_matrix(batch["vector"]))
            labels = centroid_distances(unit_vectors, centroids).argmin(axis=1)
            distances = np.abs(
                centroid_distances(unit_vectors, means)[
                    np.arange(len(unit_vectors)), labels
                ]
            )
            yield batch.drop_columns("vector").append_column(
                "cluster", labels
            ).append_column("distance", distances)

    return points.mapInArrow(
        assign_batches,
        "word string, word_index bigint, cluster bigint, distance double",
    )

"""Approximate nearest neighbour search using random hyperplane locality-sensitive hashing (Charikar, 2002).

Each ordering sorts the points by a random hyperplane hash, which tends to place neighbours next to each other. The
sorted points are split into cells of bounded size and compared only within a cell, so the cost per ordering is linear.
The number of orderings depends on the data: more are added until a sample of queries reaches the target recall.

Each ordering shuffles all vectors, and larger datasets need more orderings. Large datasets therefore use a
``CellIndex`` instead, with the same recall check.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, expr, xxhash64

from starlex.functions.draws import random_long
from starlex.kernels.arrays import to_matrix, normalize_rows
from starlex.kernels.similarity import Candidates, match_nearest
from starlex.operators.cell_index import CellIndex
from starlex.operators.neighbours import (
    merge_top_matches,
    get_result_schema,
    find_query_neighbours,
)
from starlex.operators.rows import add_global_row_number
from starlex.runtime import (
    ScratchSpace,
    materialize,
    get_shuffle_partitions,
    repartition_if_small,
)

CELL_POINTS = 1024
# Up to this many points, each ordering has so few cells that a few orderings are enough.
ORDERED_POINTS = 16 * CELL_POINTS
_INITIAL_ORDERINGS = 4
_NUM_HYPERPLANES = 62
# Number of sampled queries whose exact neighbours are used to estimate recall.
_RECALL_SAMPLE_QUERIES = 256
# A neighbour counts as a hit if its cosine similarity is at most this far below that of the last true neighbour.
_COSINE_TOLERANCE = 1e-6


def find_approximate_neighbours(
    points: DataFrame, places: int, recall: float = 0.9
) -> DataFrame:
    """Approximate ``find_exact_neighbours``, finding about ``recall`` of the true neighbours. Scores are exact."""
    if not 0 <= recall < 1:
        raise ValueError(f"recall must be at least 0 and below 1, not {recall}")
    with ScratchSpace(points.sparkSession) as scratch:
        points = scratch.store(repartition_if_small(points))
        sample_keys = (
            points.select("key")
            .orderBy(random_long("key", seed=0), "key")
            .limit(_RECALL_SAMPLE_QUERIES)
        )
        sample_queries = (
            points.join(broadcast(sample_keys), "key").toArrow().sort_by("key")
        )
        ground_truth = find_query_neighbours(sample_queries, points, places)
        if not sample_queries.num_rows:
            return materialize(ground_truth)
        ground_truth = scratch.store(ground_truth)
        score_thresholds = broadcast(
            ground_truth.groupBy("query").agg(F.min("score").alias("bar"))
        )
        is_hit = col("score") >= col("bar") - _COSINE_TOLERANCE
        if (num_points := points.count()) <= ORDERED_POINTS:
            refinements = _refine_by_orderings(
                points, sample_queries, ground_truth.limit(0), places, scratch
            )
        else:
            refinements = _refine_by_index(
                CellIndex(points, num_points),
                sample_queries,
                ground_truth.toArrow(),
                places,
                recall,
                scratch,
            )
        for top_matches in refinements:
            sample_recall = (
                top_matches.join(score_thresholds, "query")
                .agg(avg(is_hit.cast("int")))
                .first()[0]
            )
            if sample_recall is None or sample_recall >= recall:
                break
        return materialize(top_matches)


def _refine_by_orderings(
    points: DataFrame,
    sample_queries: pa.Table,
    top_matches: DataFrame,
    places: int,
    scratch: ScratchSpace,
) -> Iterator[DataFrame]:
    """Yield successively refined ``top_matches``, doubling the total number of orderings each iteration."""
    centroid = normalize_rows(to_matrix(sample_queries["vector"])).mean(axis=0)
    orderings = range(_INITIAL_ORDERINGS)
    while True:
        assignments = deal_into_cells(
            points, centroid, orderings, max(CELL_POINTS, 2 * (places + 1))
        )
        pairs = top_matches.union(
            _search_cells(assignments.join(points, "key"), places)
        ).groupBy("query", "neighbour")
        top_matches = scratch.store(
            merge_top_matches(pairs.agg(F.max("score").alias("score")), places)
        )
        yield top_matches
        orderings = range(orderings.stop, 2 * orderings.stop)


def _refine_by_index(
    index: CellIndex,
    sample_queries: pa.Table,
    ground_truth: pa.Table,
    places: int,
    recall: float,
    scratch: ScratchSpace,
) -> Iterator[DataFrame]:
    """Yield top matches, starting from the probe count estimated on the sample and doubling it up to all cells."""
    # The sample is small, so aim for a higher recall on it. No cell is empty, so places + 1 probes give enough matches.
    num_probes = max(
        index.probes_for(sample_queries, ground_truth, recall + (1 - recall) / 3),
        places + 1,
    )
    while True:
        yield scratch.store(merge_top_matches(index.search(num_probes, places), places))
        if num_probes >= len(index.centres):
            return
        num_probes *= 2


def deal_into_cells(
    points: DataFrame, centroid: np.ndarray, orderings: range, max_cell_size: int
) -> DataFrame:
    """Assign each ``key`` to one ``cell`` per ordering. Cells are evenly sized, with at most ``max_cell_size`` points.

    The hyperplanes pass through ``centroid`` so that they still separate points concentrated in a narrow cone.
    """

    def hash_vectors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            centred = normalize_rows(to_matrix(batch["vector"])) - centroid
            for ordering in orderings:
                sign_bits = (
                    centred
                    @ np.random.default_rng(ordering).normal(
                        size=(len(centroid), _NUM_HYPERPLANES)
                    )
                    > 0
                )
                codes = sign_bits @ (1 << np.arange(_NUM_HYPERPLANES))
                yield pa.record_batch(
                    {
                        "key": batch["key"],
                        "ordering": np.full(len(codes), ordering),
                        "code": codes,
                    }
                )

    num_points = points.count()
    num_cells = math.ceil(num_points / max_cell_size)
    codes = points.mapInArrow(hash_vectors, "key string, ordering bigint, code bigint")
    # Break ties differently in each ordering so that any two points with equal codes eventually share a cell.
    numbered = add_global_row_number(
        codes, ["ordering", "code", xxhash64("key", "ordering"), "key"], "number"
    )
    return numbered.select(
        "key",
        expr(f"cast(number AS decimal(19, 0)) * {num_cells} div {num_points}").alias(
            "cell"
        ),
    )


def _search_cells(members: DataFrame, places: int) -> DataFrame:
    # Cells are compute-heavy for their size, so fix the partition count to stop AQE from coalescing partitions.
    cells = members.repartition(
        get_shuffle_partitions(members.sparkSession), "cell"
    ).groupBy("cell")
    return cells.applyInArrow(
        lambda cell: match_nearest(cell, Candidates.of(cell), places),
        get_result_schema(members),
    )

"""Approximate nearest neighbour search for large datasets, using an inverted file (IVF) index (Jégou et al., 2011).

Each point is assigned to the cell of its nearest centroid and compared with the members of its nearest cells.
The cells are concatenated and split into shards that fit in one task. A query is sent once to each shard in which it
probes a cell, so probing more cells adds computation rather than more shuffled copies of the vectors.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from starlex.functions.draws import uniform
from starlex.kernels.arrays import (
    Sequences,
    flatten_list_column,
    list_lengths,
    iter_table_chunks,
    to_matrix,
    normalize_rows,
)
from starlex.kernels.cells import (
    search_cells,
    centroid_scores,
    fit_centroids,
    assign_cells,
)
from starlex.kernels.similarity import COSINE_DECIMALS
from starlex.runtime import SHARD_BYTES, get_parallelism

# Approximate cap on the sample used to fit the centroids. All points are still indexed and searched.
_MAX_FIT_POINTS = 50_000
_MAX_CELLS = 4096
_POINTS_PER_CELL = 128
_ROUTING_BATCH_ROWS = 1024
_ROUTED_SCHEMA = "tile int, is_query boolean, cell int, key string, probes array<smallint>, unit binary"


class CellIndex:
    """IVF index holding the centroids and cell sizes for a materialized table of ``num_points`` points."""

    def __init__(self, points: DataFrame, num_points: int) -> None:
        self._points, self._count = points, num_points
        sample = (
            points.filter(uniform("key", seed=1) < _MAX_FIT_POINTS / num_points)
            .toArrow()
            .sort_by("key")
        )
        centroids = fit_centroids(
            _collect_unit_vectors(sample),
            min(math.ceil(num_points / _POINTS_PER_CELL), _MAX_CELLS),
        )

        def assign_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in iter_table_chunks(batches, _ROUTING_BATCH_ROWS):
                yield pa.record_batch(
                    {"cell": assign_cells(_collect_unit_vectors(batch), centroids)}
                )

        cell_counts = (
            points.mapInArrow(assign_batches, "cell bigint")
            .groupBy("cell")
            .count()
            .toArrow()
            .sort_by("cell")
        )
        self.centres = centroids[cell_counts["cell"].to_numpy()]
        self._sizes = cell_counts["count"].to_numpy()

    def probes_for(
        self, queries: pa.Table, ground_truth: pa.Table, recall: float
    ) -> int:
        """Return how many cells a small sample of ``queries`` must probe to reach ``recall`` on ``ground_truth``."""
        neighbours = self._points.filter(
            col("key").isin(ground_truth["neighbour"].to_pylist())
        ).toArrow()
        cell_by_key = dict(
            zip(
                neighbours["key"].to_pylist(),
                assign_cells(_collect_unit_vectors(neighbours), self.centres),
            )
        )
        cell_scores = dict(
            zip(
                queries["key"].to_pylist(),
                centroid_scores(_collect_unit_vectors(queries), self.centres),
            )
        )
        pairs = zip(
            ground_truth["query"].to_pylist(), ground_truth["neighbour"].to_pylist()
        )
        required_probes = [
            np.sum(cell_scores[query] >= cell_scores[query][cell_by_key[neighbour]])
            for query, neighbour in pairs
        ]
        return int(np.quantile(required_probes, recall, method="higher"))

    def search(self, num_probes: int, k: int) -> DataFrame:
        """Return each point as a ``query``, with its top ``k`` matches per shard in its nearest ``num_probes`` cells."""
        spark = self._points.sparkSession
        centroids = self.centres
        cell_sizes = self._sizes
        num_points = self._count
        num_probes = min(num_probes, len(centroids))
        num_shards = min(
            math.ceil(num_points * centroids[0].nbytes / SHARD_BYTES.of(spark)),
            num_points,
        )
        # With fewer shards than cores, replicate each shard and split its queries across the replicas (tiles).
        num_replicas = math.ceil(get_parallelism(spark) / num_shards)
        cell_offsets = np.cumsum(cell_sizes) - cell_sizes
        first_shards = cell_offsets * num_shards // num_points
        last_shards = (cell_offsets + cell_sizes - 1) * num_shards // num_points

        def route_to_tiles(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in iter_table_chunks(batches, _ROUTING_BATCH_ROWS):
                unit_vectors, key_hashes = (
                    _collect_unit_vectors(batch),
                    batch["draw"].to_numpy(),
                )
                cell_scores = centroid_scores(unit_vectors, centroids)
                cells = cell_scores.argmax(axis=1)
                probed_cells = np.argpartition(-cell_scores, num_probes - 1, axis=1)[
                    :, :num_probes
                ]
                payload = batch["key"].combine_chunks(), pa.array(
                    [vector.tobytes() for vector in unit_vectors]
                )
                member_shards = (
                    (cell_offsets[cells] + key_hashes % cell_sizes[cells])
                    * num_shards
                    // num_points
                )
                for replica in range(num_replicas):
                    yield _build_routed_batch(
                        member_shards * num_replicas + replica,
                        cells,
                        probed_cells,
                        np.zeros(probed_cells.shape, bool),
                        *payload,
                    )
                first_probed_shards = first_shards[probed_cells]
                last_probed_shards = last_shards[probed_cells]
                for shard in range(num_shards):
                    in_shard = (first_probed_shards <= shard) & (
                        shard <= last_probed_shards
                    )
                    query_batch = _build_routed_batch(
                        shard * num_replicas + key_hashes % num_replicas,
                        cells,
                        probed_cells,
                        in_shard,
                        *payload,
                    )
                    yield query_batch.filter(query_batch["is_query"])

        routed = self._points.withColumn("draw", xxhash64("key")).mapInArrow(
            route_to_tiles, _ROUTED_SCHEMA
        )
        tiles = routed.repartitionById(
            num_shards * num_replicas, "tile"
        ).sortWithinPartitions("tile", "is_query", "cell")
        return tiles.mapInArrow(
            lambda batches: _search_tile_batches(batches, k),
            "query string, neighbour string, score double",
        )


def _collect_unit_vectors(points: pa.Table) -> np.ndarray:
    chunks = iter_table_chunks([points], _ROUTING_BATCH_ROWS)
    return np.concatenate(
        [
            normalize_rows(to_matrix(chunk["vector"])).astype(np.float32)
            for chunk in chunks
        ]
    )


def _build_routed_batch(
    tiles: np.ndarray,
    cells: np.ndarray,
    probed_cells: np.ndarray,
    probe_mask: np.ndarray,
    keys: pa.Array,
    unit_vectors: pa.Array,
) -> pa.RecordBatch:
    """Build a ``_ROUTED_SCHEMA`` batch. Rows with no cell selected by ``probe_mask`` are tile members, not queries."""
    probe_counts = probe_mask.sum(axis=1)
    probes = pa.ListArray.from_arrays(
        np.append(0, np.cumsum(probe_counts)), probed_cells[probe_mask].astype(np.int16)
    )
    columns = [
        tiles.astype(np.int32),
        probe_counts > 0,
        cells.astype(np.int32),
        keys,
        probes,
        unit_vectors,
    ]
    return pa.record_batch(
        columns, ["tile", "is_query", "cell", "key", "probes", "unit"]
    )


def _decode_unit_vectors(batch: pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(b"".join(batch["unit"].to_pylist()), np.float32).reshape(
        batch.num_rows, -1
    )


def _search_tile_batches(
    batches: Iterable[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    """Buffer each tile's members, which are sorted first, then search them for each batch of the tile's queries."""

    def split_into_runs() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group_ids = 2 * batch["tile"].to_numpy() + batch["is_query"].to_numpy(
                zero_copy_only=False
            )
            _, starts, lengths = np.unique(
                group_ids, return_index=True, return_counts=True
            )
            yield from map(batch.slice, starts, lengths)

    for _, tile_runs in groupby(split_into_runs(), lambda run: run["tile"][0].as_py()):
        member_keys, members = [], []
        for run in tile_runs:
            if not run["is_query"][0].as_py():
                member_keys.append(pa.concat_arrays([run["key"]]))
                members.append(
                    (run["cell"].to_numpy().copy(), _decode_unit_vectors(run))
                )
            elif members:
                probes = Sequences(
                    flatten_list_column(run["probes"]), list_lengths(run["probes"])
                )
                query_indices, neighbour_indices, scores = search_cells(
                    _decode_unit_vectors(run), probes, members, k + 1
                )
                member_keys = [pa.concat_arrays(member_keys)]
                columns = [
                    run["key"].take(query_indices),
                    member_keys[0].take(neighbour_indices),
                    np.round(scores, COSINE_DECIMALS),
                ]
                matches = pa.record_batch(columns, ["query", "neighbour", "score"])
                yield matches.filter(
                    pc.not_equal(matches["query"], matches["neighbour"])
                )

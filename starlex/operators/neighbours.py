"""Exact cosine nearest-neighbour search over points: rows with a unique string ``key`` and a ``vector``.

Each task computes scores by matrix multiplication and emits only the top matches per query, so the cross join is
never materialized. Every search returns ``query``, ``place``, ``neighbour`` and ``score``, with ties broken by
the neighbour's code point order.
"""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, desc, lit, octet_length
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starlex.functions.columns import is_nonzero_vector
from starlex.kernels.similarity import Candidates, match_nearest
from starlex.operators.rows import get_top_n_per_key
from starlex.operators.tiles import cogroup_in_tiles
from starlex.runtime import BROADCAST_BYTES, checkpoint, repartition_if_small

Matcher = Callable[[pa.Table, Candidates, int], pa.Table]


def to_points(df: DataFrame, key_column: str) -> DataFrame:
    """Convert rows to points, dropping all-zero vectors because their cosine similarity is undefined."""
    return df.where(is_nonzero_vector()).select(col(key_column).alias("key"), "vector")


def find_exact_neighbours(points: DataFrame, places: int) -> DataFrame:
    """Find the nearest neighbours of every point. Unlike ``find_approximate_neighbours``, this takes quadratic time."""
    return searcher(points, places)(repartition_if_small(points))


def searcher(
    points: DataFrame, places: int, match: Matcher = match_nearest
) -> Callable[[DataFrame], DataFrame]:
    """Build a function that finds the top matches for any number of queries, preparing the points once for all calls.

    Points that fit within ``BROADCAST_BYTES`` are broadcast to avoid a shuffle. Larger sets are compared tile by tile.
    """
    spark = points.sparkSession
    size_bytes = (
        points.agg(F.sum(8 * array_size("vector") + octet_length("key"))).first()[0]
        or 0
    )
    if size_bytes > BROADCAST_BYTES.of(spark):
        checkpointed = checkpoint(points).withColumn("cell", lit(0))
        return lambda queries: _search_tiles(
            checkpoint(queries).withColumn("cell", lit(0)), checkpointed, places, match
        )
    broadcast_candidates = spark.sparkContext.broadcast(
        tuple(Candidates.of(points.toArrow()))
    )

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if size_bytes:
                yield from match(
                    pa.table(batch), Candidates(*broadcast_candidates.value), places
                ).to_batches()

    return lambda queries: queries.mapInArrow(
        search_partition, get_result_schema(queries)
    )


def find_query_neighbours(
    queries: pa.Table, points: DataFrame, places: int
) -> DataFrame:
    """Find the nearest neighbours of a small set of queries in a single scan over any number of points."""

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if queries.num_rows:
                yield from match_nearest(
                    queries, Candidates.of(pa.table(batch)), places
                ).to_batches()

    return merge_top_matches(
        points.mapInArrow(search_partition, get_result_schema(points)), places
    )


def _search_tiles(
    queries: DataFrame, points: DataFrame, places: int, match: Matcher
) -> DataFrame:
    """Find the top matches for each query among the points of every ``cell`` it is assigned to."""
    schema = get_result_schema(queries)
    empty_result = to_arrow_schema(schema).empty_table()

    def search_tile(tile_queries: pa.Table, tile_points: pa.Table) -> pa.Table:
        return (
            match(tile_queries, Candidates.of(tile_points), places)
            if tile_queries.num_rows and tile_points.num_rows
            else empty_result
        )

    return merge_top_matches(
        cogroup_in_tiles(queries, points).applyInArrow(search_tile, schema), places
    )


def merge_top_matches(matches: DataFrame, places: int) -> DataFrame:
    """Merge partial results from multiple tasks, keeping the top ``places`` matches per query."""
    top_matches = get_top_n_per_key(
        matches, ["query"], [desc("score"), "neighbour"], places
    )
    return top_matches.select("query", "place", "neighbour", "score")


def get_result_schema(queries: DataFrame) -> StructType:
    """Return the schema of the search results for the given queries."""
    return StructType.fromDDL(
        f"query {dict(queries.dtypes)['key']}, place int, neighbour string, score double"
    )

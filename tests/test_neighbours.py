"""Tests for approximate nearest neighbours, clustering and word expansion, using brute force as the reference."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import array, col, lit, randn, when
from starlex.operators import approximate, expansion
from starlex.operators.approximate import (
    CELL_POINTS,
    find_approximate_neighbours,
    deal_into_cells,
)
from starlex.operators.clustering import cluster_words
from starlex.operators.neighbours import find_exact_neighbours, to_points
from starlex.runtime import SHARD_BYTES
from starlex.sources.tables import WORD_VECTORS_SCHEMA, read_table
from tests import brute_force
from tests.support import count_calls, read_rows, rows_of


def read_word_vectors(folder):
    return brute_force.vectors_by_word(read_rows(folder, "word_vectors"))


def create_points_df(spark, vectors_by_key):
    rows = [
        (key, [float(value) for value in vector])
        for key, vector in vectors_by_key.items()
    ]
    return to_points(
        spark.createDataFrame(rows, "name string, vector array<double>"), "name"
    )


def assert_neighbour_recall(actual_rows, vectors_by_key):
    """Assert that at least 80% of (query, rank, neighbour, cosine) rows are as close as the exact fifth neighbour."""
    expected = brute_force.find_nearest_neighbours(vectors_by_key)
    unit_vectors = dict(zip(*brute_force.unit_vectors(vectors_by_key)))
    neighbours_by_query = defaultdict(list)
    for query, rank, neighbour, cosine in sorted(actual_rows):
        assert rank == len(neighbours_by_query[query]) + 1
        assert abs(cosine - unit_vectors[query] @ unit_vectors[neighbour]) <= 1e-5
        neighbours_by_query[query].append((-cosine, neighbour))
    assert {key: len(top_k) for key, top_k in neighbours_by_query.items()} == {
        key: len(top_k) for key, top_k in expected.items()
    }
    for query, top_k in neighbours_by_query.items():
        assert (
            top_k == sorted(top_k)
            and len({query, *(neighbour for _, neighbour in top_k)}) == len(top_k) + 1
        )
    assert (
        np.mean(
            [
                cosine >= expected[query][-1][1] - 1e-5
                for query, _, _, cosine in actual_rows
            ]
        )
        >= 0.8
    )


def test_approximate_search_handles_unclustered_data_with_many_duplicates(spark):
    matrix = np.random.default_rng(0).normal(size=(3000, 24))
    matrix[::3], matrix[1] = matrix[0], 0
    vectors_by_key = {f"p{index}": vector for index, vector in enumerate(matrix)}
    assert_neighbour_recall(
        find_approximate_neighbours(
            create_points_df(spark, vectors_by_key), 5
        ).collect(),
        vectors_by_key,
    )


@pytest.mark.parametrize("count", [3000, 30_000])
def test_cell_sizes_stay_bounded_as_point_count_grows(spark, count):
    vector_col = when(col("id") % 3 == 0, lit([1.0, 1.0])).otherwise(
        array(randn(1), randn(2))
    )
    points_df = spark.range(count).select(
        col("id").cast("string").alias("key"), vector_col.alias("vector")
    )
    cells_df = deal_into_cells(points_df, np.zeros(2), range(2), CELL_POINTS)
    sizes = [size for _, size in cells_df.groupBy("cell").count().collect()]
    assert (
        sum(sizes) == 2 * count
        and CELL_POINTS / 2 <= min(sizes) <= max(sizes) <= CELL_POINTS
    )


@pytest.mark.parametrize(
    ("flood", "shard_bytes"), [(2500, SHARD_BYTES.default), (1500, 80_000)]
)
def test_large_input_is_shuffled_for_only_one_search(
    spark, configure, monkeypatch, flood, shard_bytes
):
    configure(SHARD_BYTES.setting, shard_bytes)
    monkeypatch.setattr(approximate, "ORDERED_POINTS", 1000)
    cell_assignment_calls = count_calls(monkeypatch, approximate, "deal_into_cells")
    search_calls = count_calls(monkeypatch, approximate.CellIndex, "search")
    matrix = np.random.default_rng(0).normal(size=(4500, 24))
    matrix[:flood], matrix[-1] = matrix[0], 0
    vectors_by_key = {f"p{index}": vector for index, vector in enumerate(matrix)}
    assert_neighbour_recall(
        find_approximate_neighbours(
            create_points_df(spark, vectors_by_key), 5
        ).collect(),
        vectors_by_key,
    )
    assert (len(cell_assignment_calls), len(search_calls)) == (0, 1)


def test_approximate_search_handles_identical_vectors_with_one_outlier(spark):
    vectors_by_key = {f"p{index}": [1, 2] for index in range(600)} | {"odd": [2, -1]}
    assert_neighbour_recall(
        find_approximate_neighbours(
            create_points_df(spark, vectors_by_key), 5
        ).collect(),
        vectors_by_key,
    )


@pytest.mark.parametrize("search", [find_exact_neighbours, find_approximate_neighbours])
def test_returns_fewer_than_k_neighbours_for_small_inputs(spark, search):
    assert search(create_points_df(spark, {"zero": [0, 0]}), 5).collect() == []
    assert search(create_points_df(spark, {"a": [1, 0]}), 5).collect() == []
    actual_rows = search(
        create_points_df(spark, {"a": [1, 0], "b": [-3, 0], "zero": [0, 0]}), 5
    ).collect()
    assert sorted(map(tuple, actual_rows)) == [("a", 1, "b", -1.0), ("b", 1, "a", -1.0)]


def test_cluster_count_is_capped_by_distinct_unit_vectors(spark):
    rows = [
        (f"w{index}", index, [index + 1.0, 0.0] if index < 6 else [0.0, 2.0])
        for index in range(9)
    ]
    clustered_rows = cluster_words(
        spark.createDataFrame(rows, WORD_VECTORS_SCHEMA), clusters=4
    ).collect()
    assert Counter(
        (row["cluster_word"], row["distance"]) for row in clustered_rows
    ) == {("w0", 0): 6, ("w6", 0): 3}
    assert (
        cluster_words(
            spark.createDataFrame([("zero", 0, [0.0])], WORD_VECTORS_SCHEMA), clusters=4
        ).collect()
        == []
    )


def test_clustering_raises_when_it_does_not_converge(spark, odd_folder):
    with pytest.raises(RuntimeError, match="not settled"):
        cluster_words(
            read_table(spark, odd_folder, "word_vectors"),
            clusters=4,
            tolerance=-1,
            max_steps=2,
        )


def test_expansion_queries_only_reachable_words(spark, monkeypatch):
    queried_words = []
    original_searcher = expansion.searcher

    def spy_searcher(*args):
        search = original_searcher(*args)
        return lambda queries_df: queried_words.extend(
            row.key for row in queries_df.collect()
        ) or search(queries_df)

    monkeypatch.setattr(expansion, "searcher", spy_searcher)
    rows = [
        ("a", 0, [1.0, 0.0]),
        ("b", 1, [1.0, 0.1]),
        ("c", 2, [0.0, 1.0]),
        ("d", 3, [0.1, 1.0]),
    ]
    assert (
        expansion.expand_words(
            spark.createDataFrame(rows, WORD_VECTORS_SCHEMA), ["a"], places=1
        ).count()
        == 2
    )
    assert queried_words == ["a", "b"]

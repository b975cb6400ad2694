"""Tests for embedding deduplication and its HNSW index, checked against an all-pairs reference."""

import numpy as np
import pytest

from starlex.kernels.arrays import normalize_rows
from starlex.llm import queries
from starlex.llm.embedding_dedup import IndexSettings, group_similar_embeddings
from starlex.llm.hnsw import build_graph
from starlex.llm.range_search import RangeSearch
from tests.llm.brute_force import components
from tests.llm.samples import with_conflicting_columns
from tests.support import read_rows

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>, label int"


def planted_vectors():
    """Generate isolated vectors, pairs near the threshold, a loose and a tight cluster, exact duplicates, and a chain."""
    rng = np.random.default_rng(0)
    base_vectors = rng.normal(size=(1500, 32))
    angles = np.linspace(0, 3, 12)[:, None]
    groups = [
        base_vectors[:400]
        + rng.uniform(0.2, 0.5, (400, 1)) * rng.normal(size=(400, 32)),
        base_vectors[400] + 0.28 * rng.normal(size=(300, 32)),
        base_vectors[401] + 0.01 * rng.normal(size=(700, 32)),
        np.repeat(base_vectors[:1], 600, axis=0),
        np.cos(angles) * np.eye(32)[0] + np.sin(angles) * np.eye(32)[1],
    ]
    return rng.permutation(np.vstack([base_vectors, *groups])).astype(np.float32)


def make_vectors_at_cosines(center, cosines, rng):
    """Generate unit vectors with the given cosine similarities to the unit vector ``center``, each in a random direction."""
    noise = rng.normal(size=(len(cosines), len(center)))
    orthogonal = normalize_rows(noise - np.outer(noise @ center, center))
    return np.outer(cosines, center) + np.sqrt(1 - cosines**2)[:, None] * orthogonal


def expected_adjacency_matrix(vectors, labels):
    normalized = normalize_rows(vectors)
    return (
        (normalized @ normalized.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(normalized), dtype=bool)
    )


def test_graph_search_finds_nearest_neighbours():
    rng = np.random.default_rng(1)
    vectors, query_vectors = (
        normalize_rows(rng.normal(size=(size, 24))).astype(np.float32)
        for size in (3000, 200)
    )
    graph = build_graph(vectors, degree=12, beam=48)
    assert [len(layer) for layer in graph.layers] == [3000, 250, 20, 1]
    nodes, _ = graph.search(query_vectors, 48)
    assert (
        np.mean(
            (nodes == (query_vectors @ vectors.T).argmax(axis=1)[:, None]).any(axis=1)
        )
        > 0.95
    )


def test_failed_recall_audit_increases_beam_width():
    vectors = normalize_rows(np.random.default_rng(2).normal(size=(1500, 48)))
    search = RangeSearch(
        vectors,
        build_graph(vectors.astype(np.float32), degree=6, beam=12).layers,
        0.93,
        beam=1,
    )
    assert search.audit(vectors, 0.95) >= 0.95
    assert 1 < search.beam < len(vectors)


def test_dense_cluster_does_not_require_wide_beam():
    rng = np.random.default_rng(4)
    base_vectors = rng.normal(size=(900, 64))
    vectors = normalize_rows(
        np.vstack(
            [
                base_vectors[:1],
                rng.permutation(
                    [*base_vectors[1:], *(base_vectors[0] + 0.12 * base_vectors[1:500])]
                ),
            ]
        )
    )
    search = RangeSearch(
        vectors,
        build_graph(vectors.astype(np.float32), degree=16, beam=48).layers,
        0.93,
        beam=16,
    )
    assert search.audit(vectors, 0.99) >= 0.99 and search.beam in (16, 32, 64)


@pytest.mark.parametrize("partners", [12, 40, 1000])
def test_range_search_finds_all_matches_in_loose_cluster(partners):
    rng = np.random.default_rng(5)
    base_vectors = normalize_rows(rng.normal(size=(500, 64)))
    cluster = make_vectors_at_cosines(
        base_vectors[0], np.where(np.arange(1000) < partners, 0.94, 0.92), rng
    )
    vectors = rng.permutation(np.vstack([base_vectors[1:], cluster]))
    search = RangeSearch(
        vectors,
        build_graph(vectors.astype(np.float32), degree=16, beam=48).layers,
        0.93,
        beam=16,
    )
    assert (
        sum(is_linked.sum() for _, _, is_linked in search.links(base_vectors[:1]))
        == partners
    )


def test_links_centers_to_loose_clusters_across_shards(spark):
    rng = np.random.default_rng(6)
    base_vectors = normalize_rows(rng.normal(size=(10_000, 64)))
    clusters = [
        make_vectors_at_cosines(center, np.full(300, 0.935), rng)
        for center in base_vectors[:6]
    ]
    rows = [
        (vec_id, vector, 0)
        for vec_id, vector in enumerate(np.vstack([base_vectors, *clusters]).tolist())
    ]
    result_df = group_similar_embeddings(
        spark.createDataFrame(rows, EMBEDDINGS_SCHEMA),
        settings=IndexSettings(shard_rows=6000),
    )
    expected = [(300 * (vec_id < 6), vec_id) for vec_id in range(len(base_vectors))]
    for center_id, cluster in enumerate(clusters):
        intra_cluster_degrees = expected_adjacency_matrix(
            cluster.astype(np.float32).astype(float), np.zeros(len(cluster))
        ).sum(axis=1)
        expected += [(1 + n_links, center_id) for n_links in intra_cluster_degrees]
    assert [
        (row.n_links, row.component_id) for row in sorted(result_df.collect())
    ] == expected


def test_graph_without_edges_falls_back_to_full_scan():
    vectors = normalize_rows(np.random.default_rng(3).normal(size=(50, 8)))
    search = RangeSearch(vectors, [np.full((50, 4), -1, np.int32)], 0.93, beam=4)
    assert search.audit(vectors, 0.99) == 1 and search.beam is None


@pytest.mark.parametrize("shard_rows", [700, 20_000])
def test_high_recall_and_no_false_positives(spark, shard_rows):
    vectors = planted_vectors()
    labels = (np.arange(len(vectors)) % 5 == 0).astype(int)
    embeddings_df = spark.createDataFrame(
        list(zip(range(len(vectors)), vectors.tolist(), labels.tolist())),
        EMBEDDINGS_SCHEMA,
    )
    actual = (
        group_similar_embeddings(
            embeddings_df, settings=IndexSettings(shard_rows=shard_rows)
        )
        .toArrow()
        .sort_by("vec_id")
    )
    n_links = actual["n_links"].to_numpy()
    component_ids = actual["component_id"].to_numpy()

    adjacency = expected_adjacency_matrix(vectors, labels)
    degrees = adjacency.sum(axis=1)
    roots = np.array(
        list(
            components(
                range(len(vectors)), zip(*np.nonzero(np.triu(adjacency)))
            ).values()
        )
    )
    assert (n_links <= degrees).all() and (roots[component_ids] == roots).all()
    assert np.mean(n_links[degrees > 0] / degrees[degrees > 0]) > 0.99
    assert (
        np.mean(n_links[degrees == 1]) > 0.97 and np.mean(component_ids == roots) > 0.99
    )
    assert (
        actual["kept"].to_numpy() == (component_ids == np.arange(len(vectors)))
    ).all()
    assert actual["audited_recall"].to_numpy().min() >= 0.99


def test_edge_case_rows(spark):
    nan, infinity = float("nan"), float("inf")
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, nan],
        [infinity, 1.0],
        [-infinity, 1.0],
    ] * 2
    rows = [
        (1, [1.0, 0.0], 0),
        (1, [1.0, 0.0], 0),
        (2, [3e38, 1e30], 0),
        (3, [1e-40, 0.0], 0),
        (4, [1.0, 0.0], 0),
    ]
    rows += [
        (5, [1.0, 0.0], 1),
        (6, [1.0, 0.0], None),
        (7, [1.0, 0.0], None),
        (8, [1.0], 0),
        (9, [-1.0, 0.0], 0),
    ]
    rows += [
        (None, [1.0, 0.0], 0),
        *((10 + index, vector, 0) for index, vector in enumerate(invalid_vectors)),
    ]
    result_df = group_similar_embeddings(
        with_conflicting_columns(spark.createDataFrame(rows, EMBEDDINGS_SCHEMA))
    ).drop("audited_recall")
    expected_linked = [(vec_id, 3, 1, vec_id == 1) for vec_id in range(1, 5)]
    assert sorted(result_df.collect()) == expected_linked + [
        (vec_id, 0, vec_id, True) for vec_id in range(5, 10 + len(invalid_vectors))
    ]


def test_empty_table(spark):
    assert (
        group_similar_embeddings(spark.createDataFrame([], EMBEDDINGS_SCHEMA)).collect()
        == []
    )


def test_query_matches_brute_force(spark, small_folder):
    rows = sorted(read_rows(small_folder, "embeddings"), key=lambda row: row["vec_id"])
    adjacency = expected_adjacency_matrix(
        np.array([row["embedding"] for row in rows]),
        np.array([row["label"] for row in rows]),
    )
    actual = sorted(queries.embedding_duplicates(spark, small_folder).collect())
    assert [row.n_links for row in actual] == adjacency.sum(axis=1).tolist()

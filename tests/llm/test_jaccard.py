"""Tests for the n-gram Jaccard similarity join and connected components, checked against an all-pairs reference."""

import random
from collections import Counter
from fractions import Fraction

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starlex.kernels.arrays import Sequences
from starlex.llm import jaccard, queries
from starlex.llm.components import EDGES_SCHEMA, connected_components
from starlex.llm.jaccard import drop_near_duplicates, group_near_duplicates
from starlex.llm.queries_sql import TRIGRAM_GROUPS_SQL
from starlex.llm.shingles import (
    MIN_SHARED_SIGNATURES,
    pairwise_overlaps,
    compute_signatures,
)
from starlex.llm.tallies import map_with_hash_counts
from starlex.runtime import ScratchSpace
from starlex.sources.tables import table_path
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS_BY_ID,
    create_documents_df,
    replace_random_words,
    generate_text,
)
from tests.support import assert_same_table, count_calls, get_physical_plan


def collect_groups(df):
    return {row.doc_id: (row.n_shingles, row.component_id) for row in df.collect()}


@settings(max_examples=300, deadline=None)
@given(
    st.integers(1, 600),
    st.sampled_from([50, 80, 90, 100]),
    st.floats(0, 1),
    st.integers(0, 1 << 30),
)
def test_sets_at_threshold_share_minimum_signatures(
    n_shared, percent, left_fraction, seed
):
    n_differing = n_shared * (100 - percent) // percent
    hashes = np.random.default_rng(seed).integers(
        0, 1 << 64, n_shared + n_differing, np.uint64
    )
    n_left_only = round(left_fraction * n_differing)
    left, right = (
        compute_signatures(np.sort(subset), Fraction(percent, 100))
        for subset in (hashes[: n_left_only + n_shared], hashes[n_left_only:])
    )
    assert len(np.intersect1d(left, right)) >= MIN_SHARED_SIGNATURES


def test_pairwise_overlaps_match_intersection_sizes():
    rng = np.random.default_rng(0)
    sets = [rng.choice(9000, size, replace=False) for size in (1, 5000, 7000, 30, 6000)]
    sequences = Sequences(
        np.concatenate(sets), np.array([len(values) for values in sets])
    )
    expected = [
        [len(np.intersect1d(left, right)) for right in sets[2:]] for left in sets[:3]
    ]
    assert (
        pairwise_overlaps(
            sequences.take(np.arange(3)), sequences.take(np.arange(2, 5))
        ).tolist()
        == expected
    )


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80)])
def test_groups_near_threshold_match_brute_force(spark, width, percent):
    rng = random.Random(width)
    texts = [
        replace_random_words(
            generate_text(base_seed, 150), rng.randint(1, 3), rng.random()
        )
        for base_seed in range(4)
        for _ in range(40)
    ]
    words = generate_text(5, 400).split()
    texts += [
        " ".join(words[start : start + 100]) for start in rng.sample(range(300), 60)
    ]
    texts += [
        f"{generate_text(6, 80)} {generate_text(100 + index, index % 25)}"
        for index in range(50)
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randint(0, 30))) for _ in range(100)]
    texts = dict(zip(rng.sample(range(1000), len(texts)), texts))
    groups_df = group_near_duplicates(
        create_documents_df(spark, texts.items()),
        width,
        percent / 100,
        block_shingles=1000,
    )
    assert collect_groups(groups_df) == brute_force.jaccard_groups(
        texts, width, percent
    )


def test_large_near_duplicate_cluster_avoids_quadratic_comparisons(spark, monkeypatch):
    candidate_counts = []
    original_verify = jaccard._links_to_leaders

    def count_and_verify(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_verify(candidates_df, *args)

    monkeypatch.setattr(jaccard, "_links_to_leaders", count_and_verify)
    base_text = generate_text(0, 200)
    groups_df = group_near_duplicates(
        create_documents_df(
            spark,
            [
                (doc_id, replace_random_words(base_text, 1, doc_id))
                for doc_id in range(1500)
            ],
        )
    )
    assert {row.component_id for row in groups_df.collect()} == {0}
    assert candidate_counts[0] < 10 * 1500


def test_edge_case_rows(odd_docs):
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.dtypes == odd_docs.dtypes
    expected_ids = {
        root
        for _, root in brute_force.jaccard_groups(EDGE_CASE_TEXTS_BY_ID, 5, 80).values()
    }
    assert sorted((row.doc_id, row.text) for row in deduplicated_df.collect()) == [
        (doc_id, EDGE_CASE_TEXTS_BY_ID[doc_id]) for doc_id in sorted(expected_ids)
    ]


def test_empty_table(no_docs):
    assert group_near_duplicates(no_docs).collect() == []


def test_query_matches_sql(spark, medium_folder):
    expected = duckdb.read_parquet(table_path(medium_folder, "documents")).query(
        "documents", TRIGRAM_GROUPS_SQL
    )
    assert_same_table(
        queries.trigram_duplicates(spark, medium_folder).toArrow(), pa.table(expected)
    )


def test_connected_components_across_multiple_edge_groups(spark):
    rng = random.Random(0)
    chain = rng.sample(range(120), 120)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(200, 300)),
        (5000, 5000),
    ]
    edges += [(rng.randrange(400, 600), rng.randrange(400, 600)) for _ in range(80)]
    roots = brute_force.components({node for edge in edges for node in edge}, edges)
    with ScratchSpace(spark) as scratch:
        actual = connected_components(
            spark.createDataFrame(edges, EDGES_SCHEMA), scratch, group_edges=60
        ).collect()
    assert sorted(actual) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


def test_counting_does_not_explode_signatures_or_shingles(spark, monkeypatch):
    store_calls = count_calls(monkeypatch, ScratchSpace, "store")
    texts = {
        doc_id: replace_random_words(generate_text(doc_id // 2, 3000), 3, doc_id)
        for doc_id in range(60)
    }
    assert collect_groups(
        group_near_duplicates(create_documents_df(spark, texts.items()))
    ) == brute_force.jaccard_groups(texts, 5, 80)
    plans = "".join(get_physical_plan(df) for _, df in store_calls)
    assert "explode(signatures" not in plans and "explode(flatten(segments" not in plans


@pytest.mark.parametrize("n_hashes", [0, 10_000_000])
def test_global_hash_counts_are_independent_of_bucket_count(spark, n_hashes):
    rng = random.Random(0)
    hash_pool = [
        -(1 << 63),
        (1 << 63) - 1,
        -1,
        *(rng.getrandbits(64) - (1 << 63) for _ in range(300)),
    ]
    hash_lists = [
        [],
        [],
        hash_pool,
        *([0, *rng.choices(hash_pool, k=size)] for size in range(20)),
    ]

    def build_counts_table(doc_ids, hashes, counts):
        return pa.table(
            {"doc_id": doc_ids[hashes.owners], "hash": hashes.values, "total": counts}
        )

    docs_df = spark.createDataFrame(
        list(enumerate(hash_lists)), "doc_id bigint, hashes array<bigint>"
    )
    actual = map_with_hash_counts(
        docs_df,
        n_hashes,
        build_counts_table,
        "doc_id bigint, hash bigint, total bigint",
    ).collect()
    totals = Counter(value for hashes in hash_lists for value in hashes)
    expected = [
        (doc_id, value, totals[value])
        for doc_id, hashes in enumerate(hash_lists)
        for value in hashes
    ]
    assert sorted(actual) == sorted(expected)

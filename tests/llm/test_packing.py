"""Tests for best-fit packing, checked against a brute-force bin search and the packed table's invariants."""

import random
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from starlex.llm import queries
from starlex.llm.packing import (
    best_fit,
    pack_documents,
    pack_separating_near_duplicates,
    pack_texts,
)
from tests.llm.brute_force import assert_packed, jaccard_groups, token_count
from tests.llm.samples import (
    EDGE_CASE_TEXTS_BY_ID,
    create_documents_df,
    replace_random_words,
    generate_text,
)
from tests.support import read_rows

LABELS = st.one_of(st.none(), st.integers(0, 3))


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.tuples(st.integers(1, 10), LABELS, LABELS), min_size=1, max_size=40),
    st.integers(1, 3),
)
def test_best_fit_assigns_each_item_to_fullest_compatible_bin(items, max_per_source):
    def satisfies_constraints(bin_items):
        sizes, sources, clusters = zip(*bin_items)
        counts = (
            Counter(label for label in labels if label is not None)
            for labels in (sources, clusters)
        )
        max_source_count, max_cluster_count = (
            max(count.values(), default=0) for count in counts
        )
        return (
            sum(sizes) <= 10
            and max_source_count <= max_per_source
            and max_cluster_count <= 1
        )

    bins, expected = [[] for _ in items], []
    for item in items:
        candidate_bins = (
            bin_id
            for bin_id, bin_items in enumerate(bins)
            if satisfies_constraints([*bin_items, item])
        )
        used_capacity = {
            bin_id: sum(size for size, _, _ in bins[bin_id])
            for bin_id in candidate_bins
        }
        bin_id = max(used_capacity, key=used_capacity.get)
        bins[bin_id].append(item)
        expected.append((bin_id, used_capacity[bin_id]))
    assert best_fit(*zip(*items), 10, max_per_source) == expected


def test_packing_handles_skewed_source_and_cluster_across_shards(spark):
    rng = random.Random(0)
    rows = [
        (
            doc_id,
            rng.randint(1, 150),
            rng.choice([0, *rng.sample(range(1, 30), 2)]),
            doc_id if doc_id % 3 else 0,
        )
        for doc_id in range(6000)
    ]
    docs = spark.createDataFrame(rows, "doc_id long, n int, origin int, copy_of int")

    def pack(df):
        return sorted(
            pack_documents(
                df, df.n, df.origin, df.copy_of, 100, shard_pieces=1000
            ).collect()
        )

    pieces = pack(docs)
    assert_packed(pieces, {doc_id: size for doc_id, size, _, _ in rows}, 100)
    assert sum(piece.n_tokens for piece in pieces) > 0.97 * 100 * len(
        {piece.sequence_id for piece in pieces}
    )
    assert pack(docs.repartition(3)) == pieces


def test_skips_documents_without_tokens(spark):
    docs = spark.createDataFrame(
        [(1, None), (2, 0), (3, -4), (4, 3), (5, 3)], "doc_id int, n int"
    )
    pieces = pack_documents(docs, col("n"), capacity=6).collect()
    assert sorted((piece.doc_id, piece.sequence_id) for piece in pieces) == [
        (4, 0),
        (5, 0),
    ]


def test_packs_edge_case_rows(odd_docs):
    assert_packed(
        pack_texts(odd_docs, 512).collect(),
        {doc_id: token_count(text) for doc_id, text in EDGE_CASE_TEXTS_BY_ID.items()},
        512,
    )


def test_empty_table(no_docs):
    assert pack_texts(no_docs).collect() == []
    assert pack_separating_near_duplicates(no_docs).collect() == []


def test_clusters_edge_case_rows_by_similarity_and_blank_texts_by_equality(odd_docs):
    pieces = pack_separating_near_duplicates(odd_docs, 512).collect()
    assert_packed(
        pieces,
        {doc_id: token_count(text) for doc_id, text in EDGE_CASE_TEXTS_BY_ID.items()},
        512,
    )
    groups = jaccard_groups(EDGE_CASE_TEXTS_BY_ID, 5, 80)
    expected = {
        doc_id: root if size else EDGE_CASE_TEXTS_BY_ID[doc_id] or ""
        for doc_id, (size, root) in groups.items()
    }
    cluster_pairs = {(piece.cluster, expected[piece.doc_id]) for piece in pieces}
    assert (
        len(cluster_pairs)
        == len({piece.cluster for piece in pieces})
        == len(set(expected.values()))
    )


def test_query_separates_near_duplicates_from_different_sources(spark, tmp_path):
    # Synthetic data: one text and near-duplicates that differ by a word, by case and by whitespace.
    text = generate_text(5, 150)
    texts = [
        text,
        replace_random_words(text, 1, 0),
        text.upper(),
        text.replace(" ", "  "),
        generate_text(6, 150),
    ]
    rows = [(doc_id, text, f"source{doc_id}") for doc_id, text in enumerate(texts)]
    create_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    pieces = sorted(queries.packed_sequences(spark, str(tmp_path)).collect())
    assert_packed(pieces, dict.fromkeys(range(5), 151), 1024)
    *duplicate_sequence_ids, unrelated_sequence_id = (
        piece.sequence_id for piece in pieces
    )
    assert (
        len(set(duplicate_sequence_ids)) == 4
        and unrelated_sequence_id in duplicate_sequence_ids
    )


def test_query_packs_every_token(spark, small_folder):
    token_counts = {
        row["doc_id"]: token_count(row["text"])
        for row in read_rows(small_folder, "documents")
    }
    assert_packed(
        queries.packed_sequences(spark, small_folder).collect(), token_counts, 1024
    )

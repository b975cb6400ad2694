"""Tests for suffix array construction and repeated passage removal, checked against brute force."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starlex.llm import queries
from starlex.llm.anchors import split_into_segments
from starlex.llm.batches import to_bytes
from starlex.llm.repeats import bytes_outside_spans, mark_repeats, remove_repeats
from starlex.llm.suffix_array import suffix_array
from tests.llm.brute_force import repeated_spans, remove_spans
from tests.llm.samples import (
    EDGE_CASE_TEXTS_BY_ID,
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import read_rows


def get_spans_by_doc_id(rows):
    return {row.doc_id: [tuple(span) for span in row.spans] for row in rows}


@settings(max_examples=400, deadline=None)
@given(
    st.one_of(st.binary(max_size=60), st.text("ab", max_size=120).map(str.encode)),
    st.integers(1, 4),
)
def test_suffix_array_sorts_suffixes(text, repetitions):
    text *= repetitions
    assert suffix_array(text).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


@pytest.mark.parametrize(
    "window, anchor_bytes", [(1, 1), (9, 3), (20, 8), (30, 13), (12, 12)]
)
def test_segments_cover_each_window_once_and_equal_windows_share_an_anchor(
    window, anchor_bytes
):
    rng = random.Random(window)
    texts = [
        "".join(rng.choices("ab", k=size)) for size in (window, 40_000, window + 1, 90)
    ] + ["ab" * 2000] * 2
    anchor_by_window, window_starts = {}, []
    for text_index, start, num_windows, anchor, _ in zip(
        *split_into_segments(*to_bytes(pa.array(texts)), window, anchor_bytes)
    ):
        for offset in range(start, start + num_windows):
            window_starts.append((text_index, offset))
            assert (
                anchor_by_window.setdefault(
                    texts[text_index][offset : offset + window], anchor
                )
                == anchor
            )
    assert window_starts == [
        (text_index, offset)
        for text_index, text in enumerate(texts)
        for offset in range(len(text) - window + 1)
    ]


@pytest.mark.parametrize("shard_bytes", [20, 1 << 15])
def test_marks_dense_overlapping_repeats_regardless_of_shard_size(spark, shard_bytes):
    rng = np.random.default_rng(0)
    texts = {
        doc_id: "".join(rng.choice(list("aab"), rng.integers(0, 120)))
        for doc_id in rng.permutation(80).tolist()
    }
    marked_df = mark_repeats(create_documents_df(spark, texts.items()), 14, shard_bytes)
    assert get_spans_by_doc_id(marked_df.collect()) == repeated_spans(texts, 14)


def test_edge_case_rows_match_brute_force(odd_docs):
    rows = mark_repeats(odd_docs).withColumn("kept", bytes_outside_spans()).collect()
    expected = repeated_spans(EDGE_CASE_TEXTS_BY_ID, 100)
    assert len(rows) == len(expected) and get_spans_by_doc_id(rows) == expected
    assert all(
        row.kept == b"".join(remove_spans(row.text, expected[row.doc_id]))
        for row in rows
    )


def test_removal_preserves_schema_utf8_boundaries_and_clean_documents(spark):
    passage = generate_text(9, 60)
    # In UTF-8, "é" and "©" share their last byte, and "é" and "è" share their first.
    texts = {
        100: f"é{passage}é",
        101: f"before ©{passage}è after",
        102: passage[:99],
        103: passage[:100],
    }
    docs = with_conflicting_columns(
        create_documents_df(spark, [*EDGE_CASE_ROWS, *texts.items()])
    )
    cleaned_df = remove_repeats(docs)
    assert cleaned_df.dtypes == docs.dtypes
    rows_by_doc_id = {row.doc_id: row for row in cleaned_df.collect()}
    assert set(EDGE_CASE_TEXTS_BY_ID) | set(texts) == set(rows_by_doc_id) | {9, 103}
    assert [rows_by_doc_id[doc_id].text for doc_id in (-2, -1, 100, 101, 102)] == [
        None,
        "",
        texts[100],
        "before  after",
        texts[102],
    ]
    assert (
        rows_by_doc_id[101].spans == "spans"
        and rows_by_doc_id[101]["odd.name"] == "odd.name"
    )


def test_empty_table(no_docs):
    assert remove_repeats(no_docs).collect() == []


def test_query_matches_brute_force(spark, small_folder):
    texts = {row["doc_id"]: row["text"] for row in read_rows(small_folder, "documents")}
    expected = []
    for doc_id, spans in repeated_spans(texts, 100).items():
        original_size = len(texts[doc_id].encode())
        remaining_bytes = b"".join(remove_spans(texts[doc_id], spans))
        expected.append(
            (
                doc_id,
                original_size,
                original_size - len(remaining_bytes),
                len(spans),
                hashlib.sha256(remaining_bytes).hexdigest(),
            )
        )
    assert sorted(queries.repeated_passages(spark, small_folder).collect()) == expected

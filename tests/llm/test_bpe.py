"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import base64
import hashlib
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from starlex.llm import bpe, queries, varints
from starlex.llm.batches import lengths_to_offsets
from starlex.llm.merges import Merges
from starlex.llm.pretokens import character_classes, merge_bytes, split_pretokens
from tests.llm.samples import EDGE_CASE_TEXTS_BY_ID
from tests.support import get_physical_plan, read_rows

# GPT-2's pre-tokenization regex.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CLASSES = character_classes()


@pytest.fixture(scope="module")
def ranks(tokenizer_folder):
    lines = (tokenizer_folder / queries.BYTE_RANKS_FILE).read_bytes().splitlines()
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding(
        "test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def tokens(spark, tokenizer_folder):
    return bpe.read_token_table(spark, tokenizer_folder / queries.BYTE_RANKS_FILE)


@settings(max_examples=1500, deadline=None)
@given(
    st.lists(
        st.text("  ''strevmldS1½.\n\t\u00a0\u3000\x1cé東🙂", max_size=14),
        min_size=1,
        max_size=5,
    )
)
def test_pretokens_match_gpt2_regex(texts):
    words, offsets = split_pretokens(pa.array(texts), CLASSES)
    actual = pa.ListArray.from_arrays(offsets, words.cast(pa.string())).to_pylist()
    assert actual == [regex.findall(PATTERN, text) for text in texts]


@settings(max_examples=500, deadline=None)
@given(text=st.one_of(st.text(max_size=40), st.text("ae ht", max_size=300)))
def test_token_ids_match_tiktoken(ranks, library, text):
    words, _ = split_pretokens(pa.array([text]), CLASSES)
    assert [
        rank for word in words.to_pylist() for rank in merge_bytes(word, ranks)
    ] == library.encode_ordinary(text)


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, (1 << 31) - 1))))
def test_varints_round_trip(lists):
    values = np.array([value for values in lists for value in values], np.int32)
    offsets = lengths_to_offsets(np.array([len(values) for values in lists], np.int64))
    decoded = varints.decode_varints(varints.encode_varints(values, offsets))
    assert [part.tolist() for part in decoded] == [values.tolist(), offsets.tolist()]


@pytest.mark.parametrize("common_words", [0, 40, 500_000])
def test_edge_case_rows_round_trip_for_any_broadcast_size(
    odd_docs, tokens, library, common_words
):
    encoded_df = bpe.encode(odd_docs, tokens, common_words)
    rows = bpe.decode(encoded_df.withColumn("copy", encoded_df.ids), tokens).collect()
    texts = sorted(
        (doc_id, text or "") for doc_id, text in EDGE_CASE_TEXTS_BY_ID.items()
    )
    assert sorted(rows) == [
        (doc_id, library.encode_ordinary(text), text.encode()) for doc_id, text in texts
    ]


def test_decode_handles_edge_case_ids_without_shuffle(
    spark, tokens, library, configure
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    token_ids = library.encode_ordinary("several tokens that span batches")
    rows = [
        (1, token_ids),
        (1, token_ids),
        (2, []),
        (3, None),
        (4, [1, None]),
        (5, [-1]),
        (6, [10**6]),
    ]
    decoded_df = bpe.decode(
        spark.createDataFrame(rows, "position int, ids array<int>").coalesce(1), tokens
    )
    assert "Exchange hashpartitioning" not in get_physical_plan(decoded_df)
    assert [row.decoded for row in decoded_df.collect()] == [
        library.decode_bytes(token_ids)
    ] * 2 + [b"", b"", None, None, None]


def test_empty_table(no_docs, tokens):
    assert bpe.decode(bpe.encode(no_docs, tokens), tokens).collect() == []


def test_encode_rejects_token_table_with_missing_byte(odd_docs, tokens):
    with pytest.raises(ValueError, match="every single byte"):
        bpe.encode(odd_docs, tokens.filter("token_id > 0"))


def test_query_matches_tiktoken(spark, small_folder, library):
    expected = []
    for row in read_rows(small_folder, "documents"):
        ids = library.encode_ordinary(row["text"])
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), row["text"])
        )
        expected.append((row["doc_id"], len(ids), *digests))
    assert sorted(queries.bpe_round_trip(spark, small_folder).collect()) == sorted(
        expected
    )


def test_vectorized_merge_matches_per_word_merge(ranks):
    rng = np.random.default_rng(0)
    alphabets = (b"a", b"ae ht", "é東🙂".encode(), bytes(range(256)))
    words = [
        bytes(rng.choice(list(alphabet), size).tolist())
        for alphabet in alphabets * 10
        for size in range(1, 70)
    ]
    merges = Merges.of(ranks)
    for column in ([*words, *ranks], [b"a"], []):
        assert merges.spell(pa.array(column, pa.binary())).to_pylist() == [
            merge_bytes(word, ranks) for word in column
        ]


def test_decode_does_not_explode_ids(spark, tokens, library):
    id_lists = [list(range(start, 50_000)) for start in range(7)]
    decoded_df = bpe.decode(
        spark.createDataFrame(
            [(ids,) for ids in id_lists], "ids array<bigint>"
        ).coalesce(1),
        tokens,
    )
    assert "Generate" not in get_physical_plan(decoded_df)
    assert [row.decoded for row in decoded_df.collect()] == [
        library.decode_bytes(ids) for ids in id_lists
    ]


def test_word_lookup_limits_default_arrow_pool_allocations():
    words = [f" {number}" for number in range(200_000)]
    common_words_broadcast = SimpleNamespace(
        value=pa.table({"word": pa.array(words, pa.binary())})
    )
    batch = pa.record_batch({"doc_id": [1], "text": ["".join(words)]})
    pool = pa.default_memory_pool()
    allocated_before = pool.total_bytes_allocated()
    (templates,) = bpe._build_document_templates(
        SimpleNamespace(value=CLASSES), common_words_broadcast, iter([batch])
    )
    assert pool.total_bytes_allocated() - allocated_before < 4 * batch.nbytes
    assert pa.default_memory_pool().backend_name == pool.backend_name
    assert varints.decode_varints(templates["outline"])[0].tolist() == list(
        range(1, len(words) + 1)
    )

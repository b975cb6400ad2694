"""Tests for Order MinHash: parity with a reference implementation and sensitivity to edits, reordering and repetition."""

import random
import struct
from collections import Counter

import pytest
import xxhash
from pyspark.sql.functions import col, lit

from starlex.llm.fingerprints import OrderMinHash, fingerprint_similarity
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    create_documents_df,
    replace_random_words,
    generate_text,
)
from tests.support import get_physical_plan


def spark_xxhash64(*parts):
    """Reproduce Spark's ``xxhash64``, which hashes each part with the previous hash as the seed."""
    value = 42
    for part in parts:
        value = xxhash.xxh64_intdigest(part, value)
    return struct.pack("<Q", value)


def upper_32_bits(digest):
    return struct.unpack("<q", digest)[0] >> 32


def rehash(digest, salt):
    return spark_xxhash64(
        struct.pack("<q", upper_32_bits(digest)), struct.pack("<i", salt)
    )


def reference_fingerprint(text, sketch):
    word_hashes = [spark_xxhash64(word) for word in text.encode().split()]
    kmers = [
        spark_xxhash64(*word_hashes[pos : pos + sketch.k])
        for pos in range(max(len(word_hashes) - sketch.k, 0) + 1)
    ]
    kmer_counts, occurrence_hashes = Counter(), []
    for kmer in kmers:
        kmer_counts[kmer] += 1
        occurrence_hashes.append(rehash(kmer, kmer_counts[kmer]))
    entries = []
    for seed in range(1, sketch.permutations + 1):
        ranked = sorted(
            (upper_32_bits(rehash(digest, seed)), pos)
            for pos, digest in enumerate(occurrence_hashes)
        )
        for bin_index in range(1 << sketch.bin_bits):
            bin_positions = [
                pos
                for rank, pos in ranked
                if rank % (1 << 32) >> 32 - sketch.bin_bits == bin_index
            ]
            ordered_kmers = [
                kmers[pos] for pos in sorted(bin_positions[: sketch.tuple_size])
            ]
            entries.append(
                spark_xxhash64(*ordered_kmers, struct.pack("<i", seed))[:3:-1].hex()
                if bin_positions
                else "-" * 8
            )
    return "".join(entries)


def compute_similarities(spark, text, other_texts, sketch=OrderMinHash()):
    similarity = fingerprint_similarity(
        sketch.fingerprint(), sketch.fingerprint(lit(text))
    )
    similarities_df = create_documents_df(spark, enumerate(other_texts)).select(
        "doc_id", similarity
    )
    return [value for _, value in sorted(similarities_df.collect())]


@pytest.mark.parametrize(
    "sketch",
    [OrderMinHash(), OrderMinHash(k=2, tuple_size=3, permutations=7, bin_bits=0)],
)
def test_fingerprints_match_reference(spark, sketch):
    texts = [
        "",
        "one",
        "a b c d e",
        "ha " * 90,
        " ".join(random.Random(0).choices("ab", k=400)),
        generate_text(0, 700),
    ]
    actual = (
        create_documents_df(spark, enumerate(texts))
        .select("doc_id", sketch.fingerprint())
        .collect()
    )
    assert sorted(actual) == [
        (index, reference_fingerprint(text, sketch)) for index, text in enumerate(texts)
    ]


def test_similarity_decreases_with_edit_distance(spark):
    text = generate_text(0, 1000)
    similarities = compute_similarities(
        spark,
        text,
        [
            *(replace_random_words(text, n_edits, 0) for n_edits in (0, 5, 30, 120)),
            generate_text(1, 1000),
        ],
    )
    assert similarities == sorted(set(similarities), reverse=True) and (
        similarities[0],
        similarities[-1],
    ) == (1, 0)


def test_reordered_and_repeated_passages_reduce_similarity_despite_shared_kmers(spark):
    passages = [generate_text(index, 400) for index in range(4)]
    text = " ".join(passages)
    reordered_similarity, repeated_similarity = compute_similarities(
        spark, text, [" ".join(passages[::-1]), " ".join([text] * 4)]
    )
    assert reordered_similarity < 0.5 and repeated_similarity < 0.3


def test_text_without_spaces_stays_similar_after_small_edit(spark):
    text = "".join(chr(0x4E00 + index * 37 % 5000) for index in range(800))
    assert 0.8 < compute_similarities(spark, text, [text[:300] + text[310:]])[0] < 1


def test_handles_edge_case_rows_without_udf_or_shuffle(spark, odd_docs, no_docs):
    fingerprint = OrderMinHash().fingerprint()
    plan = get_physical_plan(
        spark.range(1)
        .select(col("id").cast("string").alias("text"))
        .select(fingerprint)
    )
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))
    rows = (
        odd_docs.select("text", fingerprint.alias("own"))
        .withColumn("alike", fingerprint_similarity("own", "own"))
        .collect()
    )
    assert len(rows) == len(EDGE_CASE_ROWS) and {row.alike for row in rows} == {1}
    assert len({row.own for row in rows}) == len(
        {(row.text or "").strip() for row in rows}
    )
    assert no_docs.select(fingerprint).collect() == []

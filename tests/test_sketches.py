"""Tests that sketch-based profiles stay within their error bounds."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import array, col, concat, floor, lit, log2

from starlex.operators.profiles import estimate_frequent_words
from starlex.queries import sequences, vocabulary
from tests import brute_force
from tests.support import read_rows, rows_of


def assert_frequent_words(actual_rows, exact_counts, top_k):
    total = exact_counts.total()
    assert [row["place"] for row in actual_rows] == list(
        range(1, min(top_k, len(exact_counts)) + 1)
    )
    assert actual_rows == sorted(
        actual_rows, key=lambda row: (-row["estimate"], row["word"])
    )
    assert all(
        row["tokens"] == total
        and abs(row["estimate"] - exact_counts[row["word"]]) <= total / 2000
        for row in actual_rows
    )
    top_words = {row["word"] for row in actual_rows}
    min_count = min(exact_counts[word] for word in top_words)
    assert min_count > 0 and all(
        count <= min_count + total / 1000
        for word, count in exact_counts.items()
        if word not in top_words
    )


def test_vocabulary_size(spark, folder):
    review_rows = read_rows(folder, "token_reviews")
    rows = rows_of(vocabulary.approx_vocabulary_size(spark, folder))
    assert {(row["overall"], row["split"]) for row in rows} == {
        (True, "all"),
        *((False, r["split"]) for r in review_rows),
    }
    for row in rows:
        exact_counts = brute_force.word_counts(
            review
            for review in review_rows
            if row["overall"] or review["split"] == row["split"]
        )
        assert row["tokens"] == exact_counts.total()
        assert abs(row["distinct_words"] - len(exact_counts)) <= max(
            0.05 * len(exact_counts), 2
        )


def test_frequent_words(spark, folder):
    review_rows = read_rows(folder, "token_reviews")
    rows = rows_of(vocabulary.approx_frequent_words(spark, folder), "place")
    for rating in range(1, 6):
        exact_counts = brute_force.word_counts(
            row for row in review_rows if row["star_rating"] == rating
        )
        assert_frequent_words(
            [row for row in rows if row["star_rating"] == rating], exact_counts, 50
        )


@pytest.mark.parametrize("places", [10, 50])
def test_frequent_words_when_vocabulary_exceeds_sketch_capacity(spark, places):
    tokens_col = array(
        concat(lit("rare"), "id"), concat(lit("w"), floor(log2(col("id") % 4096 + 1)))
    )
    reviews_df = spark.range(200_000).select(
        lit(5).alias("star_rating"), tokens_col.alias("review_body_clean")
    )
    actual_rows = rows_of(estimate_frequent_words(reviews_df, places), "place")
    assert_frequent_words(
        actual_rows, brute_force.word_counts(rows_of(reviews_df)), places
    )


def test_length_quantiles(spark, folder):
    review_rows = read_rows(folder, "token_reviews")
    rows = rows_of(sequences.approx_length_quantiles(spark, folder))
    assert len(rows) == 15
    for row in rows:
        lengths = sorted(
            len(brute_force.get_token_sequence(review))
            for review in review_rows
            if review["split"] == row["split"]
        )
        quantile = row["pct"] / 100
        estimate = row["review_length"]
        assert row["reviews"] == len(lengths) and estimate in lengths
        assert bisect_right(lengths, estimate) >= (quantile - 0.001) * len(lengths) - 1
        assert bisect_left(lengths, estimate) <= (quantile + 0.001) * len(lengths) + 1

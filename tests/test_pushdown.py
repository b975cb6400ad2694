"""Tests for column pruning and predicate pushdown in Parquet scans."""

import re

import pytest

from starlex.queries import reviews, sampling, scores, sequences, vocabulary
from tests.support import get_physical_plan


@pytest.mark.parametrize(
    ("query", "columns", "pushed"),
    [
        (reviews.random_split, "review_id star_rating", ""),
        (
            reviews.split_summary,
            "review_id review_headline review_body star_rating",
            "",
        ),
        (sampling.undersample, "review_id star_rating split", "EqualTo(split,train)"),
        (sequences.sequence_width, "review_body_clean split", "EqualTo(split,train)"),
        (
            scores.rounded_rating_mse,
            "score_id model_name star_rating prediction",
            "LessThanOrEqual(star_rating,5)",
        ),
        (
            vocabulary.unknown_words_by_month,
            "review_id review_headline review_body review_date",
            "(review_date)",
        ),
    ],
)
def test_first_scan_prunes_columns_and_pushes_down_filters(
    spark, odd_folder, configure, query, columns, pushed
):
    configure("spark.sql.maxMetadataStringLength", 1000)
    pushed_filters, read_schema = re.search(
        r"PushedFilters: (.*), ReadSchema: (.*)",
        get_physical_plan(query(spark, odd_folder)),
    ).groups()
    assert re.findall(r"(\w+):", read_schema) == columns.split()
    assert pushed in pushed_filters

"""Tests for scoring with saved rating models, checked against a reference implementation."""

from collections import defaultdict

import numpy as np
import pytest
from starlex.queries import inputs, ratings, streams, text_sql
from starlex.sources.tables import read_table
from tests import brute_force
from tests.support import get_physical_plan, read_rows, rows_of, run_sql


@pytest.fixture(params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(f"{request.param}_folder")


def load_reference_scorers(folder):
    vectors = brute_force.vectors_by_word(read_rows(folder, "word_vectors"))
    return {
        row["model_name"]: brute_force.make_padded_scorer(row, vectors)
        for row in read_rows(folder, "rating_models")
    }


def assert_predictions_match(df, expected, scorer, key="review_id"):
    rows, expected = rows_of(df, key), sorted(expected, key=lambda row: row[key])
    predictions = [row.pop("prediction") for row in rows]
    assert rows == [{name: row[name] for name in df.columns[:-1]} for row in expected]
    np.testing.assert_allclose(
        predictions, [scorer(row) for row in expected], atol=1e-4, rtol=0
    )


def test_predict_ratings(spark, folder):
    assert_predictions_match(
        ratings.predict_ratings(spark, folder),
        read_rows(folder, "token_reviews"),
        load_reference_scorers(folder)["plain"],
    )


def test_score_raw_reviews(spark, folder):
    cleaned_rows = run_sql(
        f"SELECT DISTINCT * FROM ({text_sql.CLEAN_REVIEWS_SQL})", folder
    ).to_pylist()
    expected = [
        row | {"has_text": bool(brute_force.get_words(row))} for row in cleaned_rows
    ]
    assert_predictions_match(
        ratings.score_raw_reviews(spark, folder),
        expected,
        load_reference_scorers(folder)["plain"],
    )


def test_stream_score_reviews(spark, folder):
    posted_cte = "posted AS (SELECT DISTINCT * REPLACE (edit_id AS review_id), review_id AS target FROM review_edits)"
    sql = f"WITH {posted_cte} SELECT * REPLACE (target AS review_id) FROM {text_sql.cleaned_reviews_sql('posted')} WHERE NOT withdrawn"
    expected = run_sql(sql, folder).to_pylist()
    assert_predictions_match(
        streams.stream_score_reviews(spark, folder),
        expected,
        load_reference_scorers(folder)["plain"],
        key="edit_id",
    )


def test_compare_rating_models(spark, folder):
    rated_rows = [
        row
        for row in read_rows(folder, "token_reviews")
        if brute_force.has_valid_rating(row)
    ]
    train_mean = np.mean(
        [row["star_rating"] for row in rated_rows if row["split"] == "train"]
    )
    widths = {
        row["model_name"]: row["width"] for row in read_rows(folder, "rating_models")
    }
    errors_by_group = defaultdict(list)
    for name, scorer in load_reference_scorers(folder).items():
        for row in (row for row in rated_rows if row["split"] != "train"):
            is_truncated = len(row["review_body_clean"] or []) > widths[name]
            errors_by_group[name, row["split"], is_truncated].append(
                np.square(row["star_rating"] - np.array([scorer(row), train_mean]))
            )
    actual = {
        row[:3]: row[3:]
        for row in ratings.compare_rating_models(spark, folder).collect()
    }
    assert actual.keys() == errors_by_group.keys()
    for group, squared_errors in errors_by_group.items():
        assert actual[group] == pytest.approx(
            (len(squared_errors), *np.mean(squared_errors, axis=0)), abs=1e-4
        )


def test_linear_baseline_matches_ridge_regression_solution(spark, folder):
    vectors = brute_force.vectors_by_word(read_rows(folder, "word_vectors"))
    review_rows = read_rows(folder, "token_reviews")

    def build_features(row):
        return np.append(
            brute_force.mean_vector(brute_force.get_words(row), vectors), 1
        )

    train_rows = [
        row
        for row in review_rows
        if row["split"] == "train" and brute_force.has_valid_rating(row)
    ]
    design_matrix = np.array([build_features(row) for row in train_rows])
    penalty_matrix = (
        np.sqrt(0.001 * len(train_rows)) * np.eye(design_matrix.shape[1])[:-1]
    )
    targets = [row["star_rating"] for row in train_rows] + [0] * len(penalty_matrix)
    coefficients = np.linalg.lstsq(np.vstack([design_matrix, penalty_matrix]), targets)[
        0
    ]
    assert_predictions_match(
        ratings.linear_rating_baseline(spark, folder),
        review_rows,
        lambda row: build_features(row) @ coefficients,
    )


def test_scoring_with_small_word_model_avoids_shuffle(spark, odd_folder):
    model = inputs.get_plain_model_location(odd_folder).load(spark)
    assert "Exchange" not in get_physical_plan(
        model.predict(read_table(spark, odd_folder, "token_reviews"))
    )


def test_token_effects_match_leave_one_out_scoring(spark, odd_folder):
    model_row = next(
        row
        for row in read_rows(odd_folder, "rating_models")
        if row["model_name"] == "plain"
    )
    scorer = brute_force.make_padded_scorer(
        model_row, brute_force.vectors_by_word(read_rows(odd_folder, "word_vectors"))
    )
    held_out = {
        row["review_id"]: row
        for row in read_rows(odd_folder, "token_reviews")
        if row["split"] != "train"
    }
    rows = rows_of(ratings.explain_predictions(spark, odd_folder), "review_id")
    assert [row["review_id"] for row in rows] == sorted(held_out)
    for row in rows:
        tokens, full_score = brute_force.get_token_sequence(
            held_out[row["review_id"]]
        ), scorer(held_out[row["review_id"]])
        assert row["tokens"] == tokens[: model_row["width"]]
        ablated_scores = [
            scorer({"review_body_clean": tokens[:i] + tokens[i + 1 :]})
            for i in range(len(row["tokens"]))
        ]
        np.testing.assert_allclose(
            [row["prediction"], *row["effects"]],
            full_score - np.array([0, *ablated_scores]),
            atol=2e-4,
        )

"""Tests for the rule ensemble: held-out accuracy, lasso convergence and the compiled scoring expression."""

import math
import shutil
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starlex.llm import quality, queries
from starlex.llm.quality import QualityModel, fit_quality_model
from starlex.llm.rule_fit import fit_rules, fit_lasso_logistic
from starlex.llm.text_statistics import text_statistics
from starlex.sources.tables import table_path
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import count_calls, get_physical_plan, read_rows

LABELS_SCHEMA = "doc_id bigint, quality int"


def compute_margins(intercept, weights, statistics):
    rule_masks = {
        rule: np.all(
            [condition.holds(statistics[condition.statistic]) for condition in rule],
            axis=0,
        )
        for rule in weights
    }
    return intercept + sum(
        weight * rule_masks[rule] for rule, weight in weights.items()
    )


@pytest.fixture(scope="module")
def labelled(spark):
    """Return synthetic documents and their labels. Every fourth text is low quality: uppercased or spam."""
    texts = [generate_text(index, 30 + index) for index in range(200)]
    for index in range(0, 200, 4):
        texts[index] = texts[index].upper() if index % 8 else "buy now " * (20 + index)
    labels = [(index, int(index % 4 > 0)) for index in range(200)]
    return create_documents_df(spark, enumerate(texts)), spark.createDataFrame(
        labels, LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_quality_model(*map(with_conflicting_columns, labelled))


def test_lasso_converges_and_drops_noise_features():
    rng = np.random.default_rng(0)
    features = rng.random((4000, 30)) < 0.4
    labels = rng.random(4000) < 1 / (
        1 + np.exp(1 - 2 * features[:, 0] + 1.5 * features[:, 1])
    )
    intercept, weights = fit_lasso_logistic(features, labels, 0.01)
    gradient = (
        (1 / (1 + np.exp(-intercept - features @ weights)) - labels)
        @ features
        / len(labels)
    )
    assert np.flatnonzero(weights).tolist() == [0, 1]
    assert (
        gradient[:2] == pytest.approx([-0.01, 0.01], abs=5e-4)
        and np.abs(gradient[2:]).max() < 0.0105
    )


def test_rules_learn_conjunction_despite_label_noise():
    rng = np.random.default_rng(1)
    train, test = ({name: rng.random(3000) for name in "abcdef"} for _ in range(2))
    labels = ((train["a"] > 0.3) & (train["b"] < 0.6)) ^ (rng.random(3000) < 0.1)
    intercept, weights = fit_rules(
        train, labels.astype(float), trees=60, depth=3, sparsity=0.05, seed=0
    )
    assert (
        np.mean(
            (compute_margins(intercept, weights, test) > 0)
            == ((test["a"] > 0.3) & (test["b"] < 0.6))
        )
        > 0.98
    )


def test_compiled_score_matches_numpy_rule_evaluation(model, odd_docs):
    scored_df = model.classify(odd_docs).select(
        "score", "predicted", text_statistics().alias("all")
    )
    assert not any(
        node in get_physical_plan(scored_df)
        for node in ("Python", "InArrow", "Exchange")
    )
    table = scored_df.select("score", "predicted", "all.*").toArrow().flatten()
    statistics = {name: table[name].to_numpy() for name in table.column_names}
    assert (
        table.num_rows == len(EDGE_CASE_ROWS)
        and np.isfinite(list(statistics.values())).all()
    )
    expected = 1 / (
        1 + np.exp(-compute_margins(model.intercept, model.weights, statistics))
    )
    np.testing.assert_allclose(statistics["score"], expected)
    assert (statistics["predicted"] == (statistics["score"] >= 0.5)).all()


def test_model_is_sparse_readable_and_serializable(model):
    assert 0 < len(model.weights) < 20 and " if " in str(model)
    assert QualityModel.from_json(model.to_json()) == model


def test_classification_uses_full_text(spark, model):
    docs = create_documents_df(
        spark,
        [
            (0, generate_text(900, 200)),
            (1, generate_text(900, 200) + " buy now" * 20_000),
        ],
    )
    assert [row.predicted for row in sorted(model.classify(docs).collect())] == [1, 0]


def test_fit_respects_max_training_rows(labelled, monkeypatch):
    fit_calls = count_calls(monkeypatch, quality, "fit_rules")
    docs, labels = labelled
    fit_quality_model(docs.union(docs), labels.union(labels), max_training_rows=50)
    assert len(fit_calls[0][1]) == 50


def test_ignores_invalid_labels(spark, odd_docs, no_docs):
    labels = spark.createDataFrame(
        [(1, 1), (2, 1), (3, None), (4, 7), (5, 0), (5, 1), (None, 0), (777, 0)],
        LABELS_SCHEMA,
    )
    assert fit_quality_model(odd_docs, labels) == QualityModel(math.log(3), {})
    untrained_model = fit_quality_model(no_docs, labels)
    assert {row.score for row in untrained_model.classify(odd_docs).collect()} == {0.5}
    assert untrained_model.classify(no_docs).collect() == []


def test_query_is_accurate_on_held_out_set_without_label_leakage(
    spark, medium_folder, tmp_path
):
    labels = read_rows(medium_folder, "labels")
    rows_by_doc_id = {
        row.doc_id: row
        for row in queries.quality_scores(spark, medium_folder).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, row in rows_by_doc_id.items()
    )
    held_out = [label for label in labels if rows_by_doc_id[label["doc_id"]].held_out]
    for quality_class, min_recall in ((0, 0.85), (1, 0.98)):
        assert (
            np.mean(
                [
                    rows_by_doc_id[label["doc_id"]].predicted == quality_class
                    for label in held_out
                    if label["quality"] == quality_class
                ]
            )
            >= min_recall
        )

    for label in held_out:
        label["quality"] = 1 - label["quality"]
    pq.write_table(pa.Table.from_pylist(labels), table_path(tmp_path, "labels"))
    shutil.copy(table_path(medium_folder, "documents"), tmp_path)
    assert {
        row.doc_id: row
        for row in queries.quality_scores(spark, str(tmp_path)).collect()
    } == rows_by_doc_id

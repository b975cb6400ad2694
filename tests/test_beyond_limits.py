"""Tests that the fallback plans for tables too large to inline or broadcast produce the same results."""

import pytest
from pyspark import SparkContext
from pyspark.sql import PandasCogroupedOps

from starlex import runtime
from starlex.operators import similarity
from starlex.queries import inputs, ratings, sequences, vocabulary
from starlex.runtime import BROADCAST_BYTES, INLINE_BYTES
from starlex.sources.tables import SCHEMAS
from tests.support import assert_same_table, count_calls, get_physical_plan


@pytest.mark.parametrize(
    "query",
    [sequences.tokens_to_ids, sequences.pad_sequences, vocabulary.context_pairs],
)
def test_large_dictionaries_fall_back_to_broadcast_then_salted_join(
    spark, odd_folder, configure, query
):
    inlined_result = query(spark, odd_folder).toArrow()
    for setting, plan_marker in (
        (INLINE_BYTES.setting, "ArrowEvalPython"),
        (BROADCAST_BYTES.setting, "_salt"),
    ):
        configure(setting, 100)
        result_df = query(spark, odd_folder)
        assert plan_marker in get_physical_plan(result_df)
        assert_same_table(result_df.toArrow(), inlined_result)


@pytest.mark.parametrize(
    "query", [vocabulary.context_pairs, vocabulary.vocabulary_coverage]
)
def test_vocabulary_reports_do_not_materialize_corpus(
    spark, odd_folder, configure, monkeypatch, query
):
    expected = query(spark, odd_folder).toArrow()
    configure(INLINE_BYTES.setting, 100)
    configure(BROADCAST_BYTES.setting, 100)
    store_calls = count_calls(monkeypatch, runtime, "_store")
    assert_same_table(query(spark, odd_folder).toArrow(), expected)
    assert all(
        set(df.columns) <= {"split", "word", "occurrences", "trained"}
        for df, _ in store_calls
    )


def test_duplicate_analogy_requests_are_scored_once_in_one_python_stage(
    spark, odd_folder, monkeypatch
):
    rows = [(probe_id, ["good"], ["plot"]) for probe_id in range(500)]
    requests_df = spark.createDataFrame(rows, SCHEMAS["word_probes"])
    calls = count_calls(monkeypatch, similarity, "_answer")
    assert (
        similarity.solve_word_analogies(
            requests_df, inputs.word_model(spark, odd_folder)
        ).count()
        == 2500
    )
    assert calls[0][0].count() == 1
    assert get_physical_plan(similarity._answer(*calls[0])).count("InArrow") == 1


@pytest.mark.parametrize(
    "query",
    [
        sequences.review_vectors,
        sequences.embed_sequences,
        ratings.predict_ratings,
        ratings.compare_rating_models,
        ratings.linear_rating_baseline,
    ],
)
def test_large_word_models_use_blockwise_cogroup_instead_of_broadcast(
    spark, odd_folder, request, monkeypatch, query
):
    broadcast_result = query(spark, odd_folder).toArrow()
    request.getfixturevalue("beyond_limits")
    cogroup_calls = count_calls(monkeypatch, PandasCogroupedOps, "applyInArrow")
    broadcast_calls = count_calls(monkeypatch, SparkContext, "broadcast")
    blockwise_df = query(spark, odd_folder)
    assert cogroup_calls and not broadcast_calls
    # The network runs in single precision, so the batch size can affect the last digits.
    assert_same_table(blockwise_df.toArrow(), broadcast_result, tolerance=1e-6)

"""Tests for Word2Vec vocabulary, embedding quality and fine-tuning."""

import random
import tracemalloc
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from starlex.kernels.arrays import Sequences
from starlex.operators.blocks import TrainingWaves
from starlex.plans.embed import fine_tune_word_vectors
from starlex.queries import inputs
from starlex.runtime import BROADCAST_BYTES, ScratchSpace
from starlex.settings import Word2VecSettings
from tests import brute_force
from tests.support import get_physical_plan, read_rows, rows_of

SMALL_SETTINGS = Word2VecSettings(min_count=2, window=3, size=16, subsample=0.01)


def read_training_rows(folder):
    return [
        row for row in read_rows(folder, "token_reviews") if row["split"] == "train"
    ]


def assert_embedding_quality(vectors_by_word, train_rows):
    assert all(
        len(vector) == 300 and np.isfinite(vector).all()
        for vector in vectors_by_word.values()
    )
    assert brute_force.related_neighbour_rate(vectors_by_word, train_rows) >= (
        0.5 if len(train_rows) >= 10_000 else 0.2
    )


def create_reviews_df(spark, token_lists):
    return spark.createDataFrame(
        list(enumerate(token_lists)), "review_id long, review_body_clean array<string>"
    )


def two_topics(spark):
    rng = random.Random(0)
    token_lists = [
        [f"{topic}{rng.randrange(20)}" for _ in range(12)] for topic in "ab" * 800
    ]
    return create_reviews_df(
        spark, [*token_lists, None, [], [""], ["", ""], ["once"], ["a1"]]
    )


def assert_same_vectors(actual, expected):
    assert list(actual) == list(expected)
    np.testing.assert_allclose(
        list(actual.values()), list(expected.values()), atol=1e-4
    )


@pytest.mark.parametrize("broadcast_bytes", [0, BROADCAST_BYTES.default])
def test_training_step_reads_one_wave_without_shuffle(
    spark, odd_folder, configure, broadcast_bytes
):
    configure(BROADCAST_BYTES.setting, broadcast_bytes)
    corpus_df = spark.range(12).selectExpr(
        "id AS block_number", "id AS draw", "array('good') AS tokens"
    )
    model = inputs.word_model(spark, odd_folder)
    with ScratchSpace(spark) as scratch:
        waves = TrainingWaves(corpus_df, blocks=12, shards=4, scratch=scratch)
        wave_df = model.map_wave(
            waves, 1, lambda block, _: block.select(["draw"]), "draw long"
        )
        plan_above_scan = get_physical_plan(wave_df).partition("FileScan")[0]
        assert "Exchange" not in plan_above_scan
        assert sorted(row.draw for row in wave_df.collect()) == [4, 5, 6, 7]
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("starlex_")
    ]


@pytest.mark.parametrize(
    "output", ["models/old", "models/old/", "models", "models/old/new"]
)
def test_fine_tuning_rejects_output_path_overlapping_input_model(
    spark, tmp_path, output
):
    with pytest.raises(ValueError, match="location of its own"):
        fine_tune_word_vectors(
            spark,
            f"{tmp_path}/models/old",
            f"{tmp_path}/splits",
            f"{tmp_path}/{output}",
        )


def test_dropping_unknown_tokens_has_low_memory_overhead():
    num_tokens = 300_000
    sequences = Sequences(
        np.arange(num_tokens, dtype=np.int32), np.tile([0, 30], num_tokens // 30)
    )
    is_known = sequences.values % 10 > 0
    tracemalloc.start()
    known_tokens = sequences.keep(is_known)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 6 * num_tokens
    assert known_tokens.lengths.tolist() == [0, 27] * (num_tokens // 30)

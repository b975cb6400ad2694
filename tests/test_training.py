"""Tests for training the rating network: held-out accuracy, saved results and restarts."""

import math
import random
import shutil
from dataclasses import replace

import numpy as np
import pytest

from starlex.kernels import descent
from starlex.kernels.arrays import Sequences
from starlex.kernels.lstm import tensor_shapes
from starlex.operators.rating import SequenceEncoder
from starlex.operators.training import Trainer, learning_rate
from starlex.operators.word_model import WordModel
from starlex.queries import inputs, ratings, text_sql
from starlex.runtime import BLOCK_TOKENS, BROADCAST_BYTES
from starlex.settings import NetworkSettings, Settings, Word2VecSettings
from starlex.sources.models import load_rating_model
from starlex.sources.tables import table_path
from tests import brute_force
from tests.support import count_calls, read_rows, rows_of, run_sql

FAST_SETTINGS = Settings(
    word2vec=Word2VecSettings(size=8, passes=1),
    network=NetworkSettings(epochs=4, batch_size=8),
)


def get_training_paths(folder, output_path):
    return (
        table_path(folder, "token_reviews"),
        table_path(folder, "word_vectors"),
        str(output_path),
    )


def test_train_and_evaluate(spark, medium_folder):
    review_rows = read_rows(medium_folder, "token_reviews")
    rows = rows_of(ratings.train_and_evaluate(spark, medium_folder), "star_rating")
    test_counts = brute_force.sample_sizes(review_rows, "test")
    assert {row["star_rating"]: row["test_reviews"] for row in rows} == test_counts
    assert {row["train_reviews"] for row in rows} == {
        min(brute_force.sample_sizes(review_rows, "train").values())
    }
    overall_mse = np.average(
        [row["mse"] for row in rows], weights=[row["test_reviews"] for row in rows]
    )
    assert [row["test_mse"] for row in rows] == pytest.approx([overall_mse] * 5)
    assert rows[-1]["mean_prediction"] - rows[0]["mean_prediction"] >= 0.5
    assert overall_mse < np.var(list(test_counts.elements()))


def test_loss_history(spark, medium_folder):
    review_rows = read_rows(medium_folder, "token_reviews")
    rows = rows_of(ratings.loss_history(spark, medium_folder), "epoch")
    validation_labels = np.array(
        list(brute_force.sample_sizes(review_rows, "validation").elements())
    )
    balanced_train_size = 5 * min(
        brute_force.sample_sizes(review_rows, "train").values()
    )
    assert [row["epoch"] for row in rows] == list(range(1, 16))
    assert {(row["train_reviews"], row["validation_reviews"]) for row in rows} == {
        (balanced_train_size, len(validation_labels))
    }
    assert rows[-1]["loss"] < min(rows[0]["loss"], np.var(range(1, 6)))
    assert min(row["val_loss"] for row in rows) < np.mean((validation_labels - 3) ** 2)


def test_fit_rating_model(spark, medium_folder):
    held_out = {
        row["review_id"]: row
        for row in read_rows(medium_folder, "token_reviews")
        if row["split"] != "train"
    }
    rows = rows_of(ratings.fit_rating_model(spark, medium_folder), "review_id")
    assert [row["review_id"] for row in rows] == sorted(held_out)
    predictions_by_text = {}
    for row in rows:
        source_row = held_out[row["review_id"]]
        assert (row["split"], row["star_rating"]) == (
            source_row["split"],
            source_row["star_rating"],
        )
        assert 0 <= row["prediction"] < math.inf
        assert (
            abs(
                predictions_by_text.setdefault(
                    repr(source_row["review_body_clean"]), row["prediction"]
                )
                - row["prediction"]
            )
            < 1e-4
        )
    predictions_and_labels = [
        (row["prediction"], row["star_rating"])
        for row in rows
        if brute_force.has_valid_rating(row)
    ]
    assert np.corrcoef(np.transpose(predictions_and_labels))[0, 1] >= 0.5


def small_trainer(spark, folder):
    """Return a trainer with three shards, each running two mini-batches of eight, so an epoch spans several waves."""
    reviews_df = (
        inputs.read_training_split(spark, folder)
        .filter("star_rating BETWEEN 1 AND 5")
        .orderBy("review_id")
        .limit(100)
    )
    settings = NetworkSettings(
        epochs=1, batch_size=8, local_batches=2, shards=3, units=4
    )
    return Trainer(
        reviews_df,
        reviews_df,
        SequenceEncoder(inputs.word_model(spark, folder), 12),
        settings,
    )


def test_training_is_independent_of_core_count_and_broadcast_threshold(
    spark, odd_folder, configure, pretend_cores
):
    def train(num_cores):
        pretend_cores(num_cores)
        trainer = small_trainer(spark, odd_folder)
        with trainer.scratch:
            state, loss = trainer.run_epoch(trainer.start(), [])
            return np.append(state[0], [loss, trainer.validation_loss(state)])

    baseline = train(2)
    np.testing.assert_allclose(train(64), baseline, atol=1e-4)
    configure(BROADCAST_BYTES.setting, 0)
    configure(BLOCK_TOKENS.setting, 50)
    np.testing.assert_allclose(train(2), baseline, atol=1e-4)


def test_frozen_vectors_are_joined_once_for_all_waves_and_epochs(
    spark, odd_folder, configure, monkeypatch
):
    configure(BROADCAST_BYTES.setting, 0)
    join_calls = count_calls(monkeypatch, WordModel, "_vectors_of")
    trainer = small_trainer(spark, odd_folder)
    with trainer.scratch:
        state, loss = trainer.run_epoch(trainer.start(), [])
        trainer.run_epoch(state, [loss])
        assert trainer.validation_loss(state) == trainer.validation_loss(state)
    assert len(join_calls) == 2


def test_only_last_mini_batch_of_epoch_is_partial(spark, odd_folder, monkeypatch):
    trainer = small_trainer(spark, odd_folder)
    with trainer.scratch:
        waves = trainer._waves
        shard_counts_by_wave = [
            sorted(waves.rows(wave_index).groupBy("shard").count().collect())
            for wave_index in range(waves.count)
        ]
    assert [
        [size for _, size in shard_counts] for shard_counts in shard_counts_by_wave
    ] == [[16, 16, 16], [16, 16, 16], [4]]

    gradient_calls = count_calls(monkeypatch, descent, "gradients")
    shapes = tensor_shapes(2, 2)
    rng = np.random.default_rng(0)
    train_data = (
        np.ones((1, 2), np.float32),
        Sequences(np.zeros(513, int), np.ones(513, int)),
        np.ones(513),
    )
    descent.train_epoch(
        descent.initial_state(shapes, 1, rng),
        shapes,
        *train_data,
        batch_size=256,
        rate=0.1,
        dropout=0,
        rng=rng,
    )
    assert [len(labels) for _, _, _, labels, _ in gradient_calls] == [256, 256, 1]


def test_learning_rate_starts_at_default_and_halves_only_when_loss_increases():
    losses = [2.0, 1.5, 3.0, 1.2, 1.1, 1.4]
    rates = [
        learning_rate(NetworkSettings().learning_rate, losses[:completed_epochs])
        for completed_epochs in range(7)
    ]
    assert rates == [0.1, 0.1, 0.1, 0.05, 0.05, 0.05, 0.025]


def test_raw_to_rating_model(spark, medium_folder):
    cleaned_rows = run_sql(
        f"SELECT DISTINCT * FROM ({text_sql.CLEAN_REVIEWS_SQL})", medium_folder
    ).to_pylist()
    rows = rows_of(ratings.raw_to_rating_model(spark, medium_folder), "star_rating")
    assert [row["star_rating"] for row in rows] == [1, 2, 3, 4, 5]
    for row in rows:
        matching_reviews = [
            review
            for review in cleaned_rows
            if review["star_rating"] == row["star_rating"]
        ]
        assert (row["reviews"], row["tokens"]) == (
            len(matching_reviews),
            brute_force.word_counts(matching_reviews).total(),
        )
        expected_test_count = len(matching_reviews) * 2 / 65
        assert (
            abs(row["test_reviews"] - expected_test_count)
            <= 3 * math.sqrt(expected_test_count) + 2
        )
    assert rows[-1]["mean_prediction"] - rows[0]["mean_prediction"] >= 0.5


def test_blocks_in_same_task_emit_one_state_and_produce_same_weights(
    spark, odd_folder, pretend_cores
):
    def train(num_cores):
        pretend_cores(num_cores)
        trainer = small_trainer(spark, odd_folder)
        with trainer.scratch:
            assert (
                trainer._waves.rows(0).select("block").distinct().count() == num_cores
            )
            return np.append(*trainer.run_epoch(trainer.start(), []))

    np.testing.assert_allclose(train(1), train(3), atol=1e-6)

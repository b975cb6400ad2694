"""Tests for the rating network's NumPy kernels. These run without Spark."""

import numpy as np
import pytest

from starlex.kernels.arrays import Sequences, sum_rows
from starlex.kernels.descent import train_epoch, initial_state, get_weight_views
from starlex.kernels.lstm import gradients, predict, tensor_shapes
from tests.brute_force import run_network

EMBEDDING_MATRIX = np.random.default_rng(0).normal(size=(6, 5))
INDEX_LISTS = [[1, 2], [], [0, -1, 5, 5, 3], [4], [2, 1]]
SEQUENCES = Sequences(
    np.array([index for indices in INDEX_LISTS for index in indices]),
    np.array([len(indices) for indices in INDEX_LISTS]),
)


def random_weights(hidden_units):
    rng = np.random.default_rng(1)
    weights = {
        name: rng.normal(0, 0.5, shape)
        for name, shape in tensor_shapes(5, 3, hidden_units).items()
    }
    return weights | {"output_bias": np.array([3.0])}


def lookup_embeddings(indices, scale=1):
    return [EMBEDDING_MATRIX[index] * (index >= 0) * scale for index in indices]


@pytest.mark.parametrize("hidden_units", [0, 2])
def test_batched_predictions_match_per_sequence_predictions(hidden_units):
    weights = random_weights(hidden_units)
    expected = [
        run_network(weights, lookup_embeddings(indices)) for indices in INDEX_LISTS
    ]
    np.testing.assert_allclose(predict(weights, EMBEDDING_MATRIX, SEQUENCES), expected)


@pytest.mark.parametrize("hidden_units", [0, 2])
def test_gradients_match_finite_differences(hidden_units):
    weights = random_weights(hidden_units)
    labels = np.array([1, 5, 2, 4, 3])
    dropout_mask = 2.0 * (np.random.default_rng(2).random((5, 5)) < 0.7)

    def compute_loss():
        predictions = [
            run_network(weights, lookup_embeddings(indices, scale))
            for indices, scale in zip(INDEX_LISTS, dropout_mask)
        ]
        return np.mean((predictions - labels) ** 2)

    squared_error, grads = gradients(
        weights, EMBEDDING_MATRIX, SEQUENCES, labels, dropout_mask
    )
    assert squared_error == pytest.approx(5 * compute_loss())
    for name, tensor in weights.items():
        for index in np.ndindex(tensor.shape):
            tensor[index] += 1e-6
            loss_plus = compute_loss()
            tensor[index] -= 2e-6
            loss_minus = compute_loss()
            tensor[index] += 1e-6
            assert grads[name][index] == pytest.approx(
                (loss_plus - loss_minus) / 2e-6, abs=1e-6
            )


def test_network_recovers_from_output_clipped_to_zero():
    shapes = tensor_shapes(5, 3)
    rng = np.random.default_rng(3)
    state = initial_state(shapes, mean_label=-1.0, rng=rng)
    embeddings = EMBEDDING_MATRIX.astype(np.float32)
    assert not predict(get_weight_views(state, shapes), embeddings, SEQUENCES).any()
    # The empty sequence can only be fitted by the output bias, which is the last weight to converge.
    for _ in range(400):
        train_epoch(
            state,
            shapes,
            embeddings,
            SEQUENCES,
            np.full(5, 2),
            batch_size=4,
            rate=0.05,
            dropout=0.0,
            rng=rng,
        )
    np.testing.assert_allclose(
        predict(get_weight_views(state, shapes), embeddings, SEQUENCES), 2, atol=0.05
    )


def test_chunked_batch_matches_unchunked_batch(monkeypatch):
    def train():
        shapes = tensor_shapes(5, 3)
        rng = np.random.default_rng(4)
        state = initial_state(shapes, 3.0, rng)
        embeddings = EMBEDDING_MATRIX.astype(np.float32)
        error = train_epoch(
            state,
            shapes,
            embeddings,
            SEQUENCES,
            np.arange(5),
            batch_size=5,
            rate=0.1,
            dropout=0.5,
            rng=rng,
        )
        return np.append(state, error)

    unchunked_result = train()
    monkeypatch.setattr("starlex.kernels.descent.TOKENS_AT_ONCE", 4)
    np.testing.assert_allclose(train(), unchunked_result, atol=1e-5)


def test_empty_sequences_train_only_output_bias():
    empty_sequences = Sequences(np.zeros(0, int), np.zeros(2, int))
    _, grads = gradients(
        random_weights(0),
        EMBEDDING_MATRIX,
        empty_sequences,
        np.array([1, 2]),
        np.ones((2, 5)),
    )
    assert [name for name, gradient in grads.items() if gradient.any()] == [
        "output_bias"
    ]


def test_sum_rows():
    known_tokens = SEQUENCES.keep(SEQUENCES.values >= 0)
    np.testing.assert_allclose(
        sum_rows(EMBEDDING_MATRIX, known_tokens),
        [sum(lookup_embeddings(indices), np.zeros(5)) for indices in INDEX_LISTS],
    )

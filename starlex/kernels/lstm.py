"""Forward and backward passes of the rating network: an LSTM, an optional tanh layer and one ReLU output.

Weights are a dict of arrays named as in ``tensor_shapes``. The gate columns are laid out as input gate,
forget gate, candidate and output gate.
"""

import numpy as np

from starlex.kernels.arrays import Sequences

Weights = dict[str, np.ndarray]
Shapes = dict[str, tuple[int, ...]]

# Sequences per inference batch, small enough for the gate activations to fit in the CPU cache.
SCORING_BATCH_SIZE = 256


def tensor_shapes(vector_size: int, units: int, hidden_units: int = 0) -> Shapes:
    """Return the shape of each weight tensor, keyed by name."""
    hidden_shapes = (
        {"hidden_kernel": (units, hidden_units), "hidden_bias": (hidden_units,)}
        if hidden_units
        else {}
    )
    return {
        "input_kernel": (vector_size, 4 * units),
        "recurrent_kernel": (units, 4 * units),
        "gate_bias": (4 * units,),
        **hidden_shapes,
        "output_kernel": (hidden_units or units,),
        "output_bias": (1,),
    }


def flatten(weights: Weights, shapes: Shapes) -> np.ndarray:
    """Concatenate all weights into one vector."""
    return np.concatenate([weights[name].reshape(-1) for name in shapes]).astype(
        np.float32
    )


def unflatten(vector: np.ndarray, shapes: Shapes) -> Weights:
    """Return named views into a vector produced by ``flatten``."""
    ends = np.cumsum([np.prod(shape) for shape in shapes.values()])
    return {
        name: part.reshape(shapes[name])
        for name, part in zip(shapes, np.split(vector, ends[:-1]))
    }


def _split_gates(gates: np.ndarray) -> np.ndarray:
    return gates.reshape(len(gates), 4, gates.shape[1] // 4).swapaxes(0, 1)


def _lstm_forward(
    weights: Weights,
    input_projections,
    batch_size: int,
    state_history: list | None = None,
) -> np.ndarray:
    """Run the LSTM over ``input_projections`` (x @ input_kernel + gate_bias per step) and return the final hidden states."""
    recurrent_kernel = weights["recurrent_kernel"]
    # sigmoid(v) = tanh(v / 2) / 2 + 1 / 2, so a single tanh call computes all four gates.
    scale = np.repeat(
        np.array([0.5, 0.5, 1, 0.5], recurrent_kernel.dtype), len(recurrent_kernel)
    )
    shift = 1 - scale
    hidden_state, cell_state = np.zeros(
        (2, batch_size, len(recurrent_kernel)), recurrent_kernel.dtype
    )
    for gates in input_projections:
        h = hidden_state[: len(gates)]
        c = cell_state[: len(gates)]
        if state_history is not None:
            state_history.append((h.copy(), c.copy()))
        gates += h @ recurrent_kernel
        gates *= scale
        np.tanh(gates, out=gates)
        gates *= scale
        gates += shift
        input_gate, forget_gate, candidate, output_gate = _split_gates(gates)
        c *= forget_gate
        c += input_gate * candidate
        np.multiply(output_gate, np.tanh(c), out=h)
    return hidden_state


def _head_forward(
    weights: Weights, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the output layer's input features and its pre-ReLU activation."""
    if "hidden_kernel" in weights:
        features = np.tanh(features @ weights["hidden_kernel"] + weights["hidden_bias"])
    return features, features @ weights["output_kernel"] + weights["output_bias"]


def _vectors(embedding_matrix: np.ndarray, rows: np.ndarray) -> np.ndarray:
    vectors = embedding_matrix[rows]
    vectors[rows < 0] = 0
    return vectors


def predict(
    weights: Weights, embedding_matrix: np.ndarray, sequences: Sequences
) -> np.ndarray:
    """Score sequences of row indexes into ``embedding_matrix``. Index -1 maps to a zero vector."""
    unique_rows, inverse = np.unique(sequences.values, return_inverse=True)
    input_projections = (
        _vectors(embedding_matrix, unique_rows) @ weights["input_kernel"]
        + weights["gate_bias"]
    )
    scores = np.empty(len(sequences.lengths))
    length_order = np.argsort(sequences.lengths, kind="stable")
    for start in range(0, len(scores), SCORING_BATCH_SIZE):
        rows = length_order[start : start + SCORING_BATCH_SIZE]
        batch = Sequences(inverse, sequences.lengths).take(rows)
        order, indexes, steps = batch.by_step()
        token_ids = batch.values[indexes]
        final_h = _lstm_forward(
            weights, (input_projections[token_ids[step]] for step in steps), len(rows)
        )
        scores[rows[order]] = _head_forward(weights, final_h)[1]
    return np.maximum(scores, 0)


def _gate_gradients(recurrent_kernel, gates, prev_c, steps, d_output) -> np.ndarray:
    """Backpropagate through time, from the final hidden states to the gate pre-activations of every step."""
    input_gate, forget_gate, candidate, output_gate = _split_gates(gates)
    tanh_c = np.tanh(forget_gate * prev_c + input_gate * candidate)
    dh_dc = output_gate * (1 - tanh_c**2)
    local_grads = (
        candidate * input_gate * (1 - input_gate),
        prev_c * forget_gate * (1 - forget_gate),
        input_gate * (1 - candidate**2),
        tanh_c * output_gate * (1 - output_gate),
    )
    d_gates = np.stack(local_grads, axis=1)
    d_cell = np.zeros_like(d_output)
    for step in reversed(steps):
        d_step = d_gates[step]
        d_h = d_output[: len(d_step)]
        d_c = d_cell[: len(d_step)]
        d_c += d_h * dh_dc[step]
        d_step[:, :3] *= d_c[:, None]
        d_step[:, 3] *= d_h
        d_c *= forget_gate[step]
        np.matmul(d_step.reshape(len(d_step), -1), recurrent_kernel.T, out=d_h)
    return d_gates.reshape(gates.shape)


def gradients(
    weights: Weights,
    embedding_matrix: np.ndarray,
    sequences: Sequences,
    labels: np.ndarray,
    dropout_mask: np.ndarray,
) -> tuple[float, Weights]:
    """Return the batch's sum of squared errors and the gradients of the mean squared error.

    ``dropout_mask`` has one row per sequence, applied to the inputs at every time step. Gradients pass straight
    through the output ReLU even when it clips to 0, which avoids a dead ReLU.
    """
    order, indexes, steps = sequences.by_step()
    inputs = _vectors(embedding_matrix, sequences.values[indexes])
    inputs *= dropout_mask[sequences.owners[indexes]]
    gates = inputs @ weights["input_kernel"] + weights["gate_bias"]
    empty_state = np.zeros((0, len(weights["recurrent_kernel"])), gates.dtype)
    state_history = [(empty_state, empty_state)]
    final_h = _lstm_forward(
        weights, (gates[step] for step in steps), len(order), state_history
    )
    features, scores = _head_forward(weights, final_h)
    errors = np.maximum(scores, 0) - labels[order].astype(scores.dtype)

    d_scores = 2 * errors / len(errors)
    grads = {
        "output_kernel": d_scores @ features,
        "output_bias": d_scores.sum(keepdims=True),
    }
    d_output = np.outer(d_scores, weights["output_kernel"])
    if "hidden_kernel" in weights:
        d_hidden = d_output * (1 - features**2)
        grads.update(
            hidden_kernel=final_h.T @ d_hidden, hidden_bias=d_hidden.sum(axis=0)
        )
        d_output = d_hidden @ weights["hidden_kernel"].T
    prev_h, prev_c = (np.concatenate(states) for states in zip(*state_history))
    d_gates = _gate_gradients(
        weights["recurrent_kernel"], gates, prev_c, steps, d_output
    )
    grads["input_kernel"] = inputs.T @ d_gates
    grads["recurrent_kernel"] = prev_h.T @ d_gates
    grads["gate_bias"] = d_gates.sum(axis=0)
    return float(errors @ errors), grads

"""Mini-batch Adam (Kingma and Ba, 2015) for the rating network.

The training state is a single three-row matrix, so that states from many tasks can simply be averaged. The rows are
the flattened weights and the first and second moment estimates of their gradients. An extra last column tracks a
constant gradient of one, which yields the bias-correction factors for the two zero-initialized moments.
"""

import numpy as np

from starlex.kernels.arrays import Sequences
from starlex.kernels.lstm import Shapes, Weights, flatten, gradients, unflatten

ADAM_BETA1 = 0.9
ADAM_BETA2 = 0.999
EPSILON = 1e-7
MAX_GRADIENT_NORM = 5.0
KERNEL_INIT_SCALE = 0.05
# Backpropagation stores several vectors per token, so gradients are accumulated over micro-batches of about this size.
TOKENS_AT_ONCE = 16_384
# Range of initial cell memory timescales, in tokens (chrono initialization; Tallec and Ollivier, 2018).
MEMORY_TIMESCALES = (1, 200)


def initial_state(
    shapes: Shapes, mean_label: float, rng: np.random.Generator
) -> np.ndarray:
    """Create a training state with small random kernels, chrono gate biases and the mean label as output bias."""
    weights = {
        name: rng.normal(0, KERNEL_INIT_SCALE, shape) for name, shape in shapes.items()
    }
    forget_bias = np.log(
        np.geomspace(*MEMORY_TIMESCALES, shapes["recurrent_kernel"][0])
    )
    weights["gate_bias"] = np.concatenate(
        [-forget_bias, forget_bias, np.zeros(2 * len(forget_bias))]
    )
    weights["output_bias"] = np.array([mean_label])
    return np.pad(flatten(weights, shapes)[None], ((0, 2), (0, 1)))


def get_weight_views(state: np.ndarray, shapes: Shapes) -> Weights:
    """Return the network weights as views into ``state``, so they reflect in-place updates."""
    return unflatten(state[0, :-1], shapes)


def train_epoch(
    state: np.ndarray,
    shapes: Shapes,
    embedding_matrix: np.ndarray,
    reviews: Sequences,
    labels: np.ndarray,
    *,
    batch_size: int,
    rate: float,
    dropout: float,
    rng: np.random.Generator,
) -> float:
    """Train for one epoch, including any final partial batch, updating ``state`` in place.

    Returns the sum of squared errors over the epoch.
    """
    params, first_moment, second_moment = state
    weights = get_weight_views(state, shapes)
    total_sse = 0.0
    for batch in np.split(
        rng.permutation(len(labels)), range(batch_size, len(labels), batch_size)
    ):
        dropout_mask = (
            rng.random((len(batch), embedding_matrix.shape[1])) >= dropout
        ) / np.float32(1 - dropout)
        gradient = np.zeros(len(params) - 1, np.float32)
        num_micro_batches = min(
            reviews.lengths[batch].sum() // TOKENS_AT_ONCE + 1, len(batch)
        )
        for micro_batch, mask in zip(
            np.array_split(batch, num_micro_batches),
            np.array_split(dropout_mask, num_micro_batches),
        ):
            sse, grads = gradients(
                weights,
                embedding_matrix,
                reviews.take(micro_batch),
                labels[micro_batch],
                mask,
            )
            gradient += flatten(grads, shapes) * (len(micro_batch) / len(batch))
            total_sse += sse
        gradient *= MAX_GRADIENT_NORM / max(np.linalg.norm(gradient), MAX_GRADIENT_NORM)
        gradient = np.append(gradient, np.float32(1))
        first_moment += (1 - ADAM_BETA1) * (gradient - first_moment)
        second_moment += (1 - ADAM_BETA2) * (gradient**2 - second_moment)
        params[:-1] -= (
            rate
            * (first_moment[:-1] / first_moment[-1])
            / (np.sqrt(second_moment[:-1] / second_moment[-1]) + EPSILON)
        )
    return total_sse

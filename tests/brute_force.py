"""Brute-force reference implementations for operator results that cannot be expressed in SQL."""

import math
from collections import Counter, defaultdict

import numpy as np

SPLIT_FRACTIONS = {"train": 10 / 13, "validation": 1 / 13, "test": 2 / 13}


def has_valid_rating(row):
    return row["star_rating"] in range(1, 6)


def get_words(row):
    return [token for token in row["review_body_clean"] or [] if token]


def get_token_sequence(row):
    return [""] if row["review_body_clean"] is None else row["review_body_clean"]


def word_counts(rows):
    return Counter(word for row in rows for word in get_words(row))


def is_within_sampling_error(count, total, probability):
    """Return whether ``count`` out of ``total`` trials is within five standard deviations of the expected count."""
    return (
        abs(count - total * probability)
        <= 5 * math.sqrt(total * probability * (1 - probability)) + 1
    )


def allocate_sample_quotas(sizes):
    """Allocate a 20% sample across strata using the largest remainder method."""
    total = sum(sizes.values())
    quotas = {key: divmod(total // 5 * size, total) for key, size in sizes.items()}
    unallocated = total // 5 - sum(base_quota for base_quota, _ in quotas.values())
    rounded_up_keys = sorted(sizes, key=lambda key: (-quotas[key][1], key))[
        :unallocated
    ]
    return +Counter(
        {
            key: base_quota + (key in rounded_up_keys)
            for key, (base_quota, _) in quotas.items()
        }
    )


def sample_sizes(rows, split):
    return allocate_sample_quotas(
        Counter(
            row["star_rating"]
            for row in rows
            if row["split"] == split and has_valid_rating(row)
        )
    )


def vectors_by_word(rows):
    """Map each word to its vector, ordered by word index."""
    return {
        row["word"]: np.array(row["vector"])
        for row in sorted(rows, key=lambda row: row["word_index"])
    }


def mean_vector(tokens, vectors):
    known_vectors = [vectors[token] for token in tokens if token in vectors]
    return (
        np.mean(known_vectors, axis=0)
        if known_vectors
        else 0 * next(iter(vectors.values()))
    )


def run_network(weights, inputs):
    """Run the LSTM forward pass on one sequence of vectors, one time step at a time in double precision."""

    def sigmoid(value):
        return 1 / (1 + np.exp(-value))

    output = cell = np.zeros(len(weights["recurrent_kernel"]))
    for vector in inputs:
        gates = (
            vector @ weights["input_kernel"]
            + output @ weights["recurrent_kernel"]
            + weights["gate_bias"]
        )
        input_gate, forget_gate, candidate, output_gate = np.split(gates, 4)
        cell = sigmoid(forget_gate) * cell + sigmoid(input_gate) * np.tanh(candidate)
        output = sigmoid(output_gate) * np.tanh(cell)
    if len(weights.get("hidden_kernel", [])):
        output = np.tanh(output @ weights["hidden_kernel"] + weights["hidden_bias"])
    return max(0.0, (output @ weights["output_kernel"] + weights["output_bias"]).item())


def make_padded_scorer(network, vectors):
    """Return a function that scores a cleaned review using one row of ``rating_models``."""
    weights = {
        name: np.array(value)
        for name, value in network.items()
        if name.endswith(("kernel", "bias"))
    }
    default_vector = next(iter(vectors.values()))
    sequence_length = network["width"]

    def score(row):
        inputs = [
            vectors.get(token, default_vector)
            for token in get_token_sequence(row)[:sequence_length]
        ]
        return run_network(
            weights, inputs + [default_vector] * (sequence_length - len(inputs))
        )

    return score


def unit_vectors(vectors):
    """Return the sorted keys of the non-zero vectors and a matrix of those vectors, L2-normalized."""
    keys = sorted(key for key, vector in vectors.items() if np.any(vector))
    matrix = np.array([vectors[key] for key in keys], float)
    return keys, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def find_nearest_neighbours(vectors, query_keys=None, k=5):
    """Return each query key's top ``k`` neighbours with their cosine similarities, most similar first."""
    keys, normalized = unit_vectors(vectors)
    rows = [
        row for row, key in enumerate(keys) if query_keys is None or key in query_keys
    ]
    neighbours = {}
    for start in range(0, len(rows), 500):
        for row, cosines in zip(
            rows[start:],
            np.round(normalized[rows[start : start + 500]] @ normalized.T, 12),
        ):
            nearest = [
                index
                for index in np.argsort(-cosines, kind="stable")[: k + 1]
                if index != row
            ]
            neighbours[keys[row]] = [
                (keys[index], cosines[index]) for index in nearest[:k]
            ]
    return neighbours


def related_neighbour_rate(vectors, reviews):
    """Return the fraction of the 500 most frequent words' nearest neighbours that co-occur with them well above chance."""
    review_ids_by_word = defaultdict(set)
    for row in reviews:
        for word in get_words(row):
            review_ids_by_word[word].add(row["review_id"])
    counts = word_counts(reviews)
    frequent_words = set(
        sorted(unit_vectors(vectors)[0], key=lambda word: (-counts[word], word))[:500]
    )

    def is_related(left, right):
        n_shared = len(review_ids_by_word[left] & review_ids_by_word[right])
        return n_shared >= 3 and n_shared * len(reviews) >= 2 * len(
            review_ids_by_word[left]
        ) * len(review_ids_by_word[right])

    return np.mean(
        [
            is_related(word, neighbour)
            for word, nearest in find_nearest_neighbours(
                vectors, frequent_words
            ).items()
            for neighbour, _ in nearest
        ]
    )

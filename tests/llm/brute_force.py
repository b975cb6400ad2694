"""Brute-force reference implementations of the corpus operators."""

import math
import re
import string
from collections import defaultdict
from itertools import accumulate, combinations

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def components(nodes, edges):
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find, edge))
        parent[high] = low
    return {node: find(node) for node in parent}


def repeated_spans(texts, window):
    """Return the maximal byte spans covered by previously seen windows, keyed by doc id."""
    seen, spans = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        covered = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                covered[start : start + window] = b"\1" * window
            seen.add(data[start : start + window])
        spans[doc_id] = [run.span() for run in re.finditer(b"\1+", covered)]
    return spans


def remove_spans(text, spans):
    """Return the byte segments of ``text`` that remain after removing ``spans``."""
    data = (text or "").encode()
    boundaries = [0, *(offset for span in spans for offset in span), len(data)]
    return [data[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])]


def shingles(text, width):
    """Return the set of word n-grams in ``text``."""
    words = re.findall(r"[^ \t-\r]+", (text or "").translate(_LOWER_CASE))
    return {
        " ".join(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def jaccard_groups(texts, width, threshold_percent):
    """Return each document's shingle count and component id, using all-pairs Jaccard similarity."""
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}

    def is_similar(left, right):
        overlap = len(left & right)
        return overlap and 100 * overlap >= threshold_percent * (
            len(left) + len(right) - overlap
        )

    roots = components(
        shingle_sets,
        (
            pair
            for pair in combinations(shingle_sets, 2)
            if is_similar(shingle_sets[pair[0]], shingle_sets[pair[1]])
        ),
    )
    return {
        doc_id: (len(shingle_sets[doc_id]), roots[doc_id]) for doc_id in shingle_sets
    }


def token_count(text):
    """Count the words in ``text``, plus one end-of-document token."""
    return len(re.findall(r"[^ \t-\r]+", text or "")) + 1


def assert_packed(pieces, lengths, capacity):
    """Assert that pieces cover documents and sequences contiguously, and no sequence overflows or repeats a source or cluster."""

    def contiguous_length(rows, offset_col):
        rows = sorted(rows, key=lambda row: row[offset_col])
        *starts, total = accumulate((row.n_tokens for row in rows), initial=0)
        assert [row[offset_col] for row in rows] == starts
        return total

    by_document = defaultdict(list)
    by_sequence = defaultdict(list)
    for piece in pieces:
        by_document[piece.doc_id].append(piece)
        by_sequence[piece.sequence_id].append(piece)
    assert {
        doc_id: contiguous_length(rows, "doc_offset")
        for doc_id, rows in by_document.items()
    } == lengths
    assert all(
        len(rows) == math.ceil(lengths[doc_id] / capacity)
        for doc_id, rows in by_document.items()
    )
    for rows in by_sequence.values():
        assert contiguous_length(rows, "sequence_offset") <= capacity
        for column in ("source", "cluster"):
            labels = [row[column] for row in rows if row[column] is not None]
            assert len(labels) == len(set(labels))

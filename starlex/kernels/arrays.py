"""Conversions between Arrow list columns and NumPy arrays."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowColumn = pa.Array | pa.ChunkedArray


def flatten_list_column(column: ArrowColumn) -> np.ndarray:
    """Flatten a list column into a 1-D array in row order."""
    return pc.list_flatten(column).to_numpy(zero_copy_only=False)


def list_lengths(column: ArrowColumn) -> np.ndarray:
    """Return the length of each list in a column, counting null lists as empty."""
    return pc.list_value_length(column).fill_null(0).to_numpy().astype(np.int64)


def to_matrix(column: ArrowColumn) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix with one row per list."""
    values = flatten_list_column(column)
    return values.reshape(len(column), len(values) // max(len(column), 1))


def to_list_array(array: np.ndarray) -> pa.Array:
    """Convert an array of two or more dimensions to a column of (nested) lists."""
    column = pa.array(np.ascontiguousarray(array).reshape(-1))
    for axis in range(array.ndim - 1, 0, -1):
        num_rows = int(np.prod(array.shape[:axis]))
        column = pa.ListArray.from_arrays(
            pa.array(np.arange(num_rows + 1) * array.shape[axis], pa.int32()), column
        )
    return column


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row in double precision. Zero rows stay zero."""
    matrix = matrix.astype(np.float64)
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def iter_table_chunks(
    batches: Iterable[pa.RecordBatch | pa.Table], max_rows: int
) -> Iterator[pa.Table]:
    """Split batches into tables of at most ``max_rows`` rows, to bound the size of arrays built from each."""
    for batch in batches:
        for start in range(0, batch.num_rows, max_rows):
            yield pa.table(batch.slice(start, max_rows))


def serialize_table(table: pa.Table, compression: str | None = None) -> bytes:
    """Serialize a table to Arrow IPC bytes, which Spark can shuffle and store as one opaque value."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=compression, use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def deserialize_table(payload: bytes | pa.Buffer) -> pa.Table:
    """Deserialize a table written by ``serialize_table``."""
    return pa.ipc.open_stream(
        bytes(payload), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()


class Sequences(NamedTuple):
    """A ragged array of variable-length integer sequences, stored contiguously."""

    values: np.ndarray
    lengths: np.ndarray

    @property
    def starts(self) -> np.ndarray:
        """The start offset of each sequence in ``values``."""
        return np.cumsum(self.lengths) - self.lengths

    @property
    def owners(self) -> np.ndarray:
        """The index of the sequence that contains each value."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    @property
    def positions(self) -> np.ndarray:
        """The position of each value within its sequence."""
        return np.arange(len(self.values)) - np.repeat(self.starts, self.lengths)

    def take(self, rows: np.ndarray) -> "Sequences":
        """Select sequences by index, in the given order."""
        lengths = self.lengths[rows]
        shifts = self.starts[rows] - (np.cumsum(lengths) - lengths)
        return Sequences(
            self.values[np.arange(lengths.sum()) + np.repeat(shifts, lengths)], lengths
        )

    def keep(self, mask: np.ndarray) -> "Sequences":
        """Drop the values where ``mask`` is false and update the sequence lengths."""
        cumulative_dropped = np.searchsorted(
            np.flatnonzero(~mask), np.cumsum(self.lengths)
        )
        return Sequences(
            self.values[mask], self.lengths - np.diff(cumulative_dropped, prepend=0)
        )

    def padded(self, width: int) -> np.ndarray:
        """Return the sequences as a matrix, right-padded with 0. No sequence may be longer than ``width``."""
        matrix = np.zeros((len(self.lengths), width), self.values.dtype)
        matrix[self.owners, self.positions] = self.values
        return matrix

    def by_step(self) -> tuple[np.ndarray, np.ndarray, list[slice]]:
        """Regroup in time-major order, so that a loop over time steps is vectorized across sequences.

        Returns the sequence sort order (longest first), indexes into ``values``, and one slice of those
        indexes per time step. Each slice covers a prefix of the sorted sequences.
        """
        order = np.argsort(-self.lengths, kind="stable")
        ordered = Sequences(np.arange(len(self.values)), self.lengths).take(order)
        positions = ordered.positions
        ends = np.cumsum(np.bincount(positions)).tolist()
        steps = [slice(start, end) for start, end in zip([0, *ends], ends)]
        return order, ordered.values[np.argsort(positions, kind="stable")], steps


def sum_rows(
    matrix: np.ndarray, sequences: Sequences, weights: np.ndarray | None = None
) -> np.ndarray:
    """Compute the (weighted) sum of the matrix rows indexed by each sequence, in double precision."""
    order, indexes, steps = sequences.by_step()
    sums = np.zeros((len(order), matrix.shape[1]))
    for step in steps:
        step_indexes = indexes[step]
        rows = matrix[sequences.values[step_indexes]]
        sums[: len(step_indexes)] += (
            rows if weights is None else rows * weights[step_indexes, None]
        )
    return sums[np.argsort(order)]


class Embedding(NamedTuple):
    """The vocabulary and embedding matrix available to a task. Row 0 is always the word with index 0."""

    words: pa.Array
    matrix: np.ndarray

    def rows_of(self, tokens: ArrowColumn) -> Sequences:
        """Map each token in a column of token lists to its matrix row, or -1 if it is out of vocabulary."""
        flat_tokens = pc.list_flatten(tokens)
        if pa.types.is_dictionary(flat_tokens.type):
            flat_tokens = (
                flat_tokens.combine_chunks()
                if isinstance(flat_tokens, pa.ChunkedArray)
                else flat_tokens
            )
            rows = pc.index_in(flat_tokens.dictionary, value_set=self.words).take(
                flat_tokens.indices
            )
        else:
            rows = pc.index_in(flat_tokens, value_set=self.words)
        return Sequences(rows.fill_null(-1).to_numpy(), list_lengths(tokens))

    def known_rows_of(self, tokens: ArrowColumn) -> Sequences:
        """Like ``rows_of``, but drop out-of-vocabulary tokens."""
        rows = self.rows_of(tokens)
        return rows.keep(rows.values >= 0)

    def padded_rows_of(self, tokens: ArrowColumn, width: int) -> np.ndarray:
        """Return ``width`` row indexes per token list, using row 0 for out-of-vocabulary tokens and padding."""
        return np.maximum(self.rows_of(tokens).padded(width), 0)

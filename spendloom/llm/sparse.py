"""Sparse feature matrices and numerical helpers shared by the classifiers."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from spendloom.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
    segment_sums,
)


@dataclass(frozen=True)
class SparseRows:
    """A CSR matrix. Row ``i`` is the slice ``bounds[i]:bounds[i + 1]`` of ``columns`` and ``values``."""

    bounds: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def counted(
        cls, n_rows: int, rows: np.ndarray, columns: np.ndarray
    ) -> "SparseRows":
        """Build a matrix that counts the occurrences of each (row, column) pair."""
        keys, counts = np.unique(
            rows.astype(np.int64) << 32 | columns.astype(np.int64), return_counts=True
        )
        offsets = np.searchsorted(keys, np.arange(n_rows + 1) << 32)
        return cls(offsets, keys.astype(np.int32), counts.astype(np.float32))

    @classmethod
    def stacked(cls, blocks: Sequence["SparseRows"]) -> "SparseRows":
        lengths, columns, values = zip(
            *((block.lengths, block.columns, block.values) for block in blocks)
        )
        return cls(
            lengths_to_offsets(np.concatenate(lengths)),
            np.concatenate(columns),
            np.concatenate(values),
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __add__(self, other: "SparseRows") -> "SparseRows":
        stacked = SparseRows.stacked([self, other])
        keys, values = sum_by_column(
            stacked.rows % len(self) << 32 | stacked.columns,
            stacked.values.astype(float),
        )
        return SparseRows(
            np.searchsorted(keys, np.arange(len(self) + 1) << 32),
            keys.astype(np.int32),
            values,
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each stored value."""
        return parent_indices(self.lengths)

    def take(self, rows: np.ndarray) -> "SparseRows":
        lengths = self.bounds[rows + 1] - self.bounds[rows]
        indices = concat_ranges(self.bounds[rows], lengths)
        return SparseRows(
            lengths_to_offsets(lengths), self.columns[indices], self.values[indices]
        )

    def with_values(self, values: np.ndarray) -> "SparseRows":
        """Return a copy with the stored values replaced, dropping entries that become zero."""
        nonzero = np.flatnonzero(values)
        return SparseRows(
            np.searchsorted(nonzero, self.bounds),
            self.columns[nonzero],
            values[nonzero].astype(np.float32),
        )

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Multiply by a dense vector or matrix that has one row per column of this matrix."""
        return segment_sums(
            (weights.take(self.columns, axis=0).T * self.values).T, self.bounds
        )


def sum_by_column(
    columns: np.ndarray, gradients: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct column indices and the sum of the gradients for each."""
    order = np.argsort(columns)
    run_starts = np.flatnonzero(run_start_mask(columns[order]))
    return columns[order[run_starts]], segment_sums(
        gradients.take(order, axis=0), np.append(run_starts, len(order))
    )


def mini_batches(
    n_rows: int, batch_size: int, epochs: int, min_steps: int, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, float]]:
    """Yield shuffled batches of row indices, each with a learning rate multiplier that decays linearly from 1 to 0.

    Every row appears ``epochs`` times, or more often if there are too few rows to fill ``min_steps`` batches.
    """
    n_steps = max(-(-epochs * n_rows // batch_size), min_steps)
    n_passes = -(-n_steps * batch_size // n_rows)
    order = rng.permuted(np.tile(np.arange(n_rows), (n_passes, 1)), axis=1).ravel()
    for step in range(n_steps):
        yield order[step * batch_size : (step + 1) * batch_size], 1 - step / n_steps


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -np.asarray(logits, np.float64)))


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)

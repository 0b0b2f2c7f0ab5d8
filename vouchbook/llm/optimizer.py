"""Gradient-based optimizers for the small NumPy networks."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pandas as pd

Arrays = dict[str, np.ndarray]


class Adam:
    """Adam optimizer that updates named arrays in place, using the default constants from Kingma and Ba (2015)."""

    def __init__(self, parameters: Arrays):
        self._parameters, self._steps = parameters, 0
        self._means = defaultdict(float)
        self._squares = defaultdict(float)

    def step(self, gradients: Arrays, learning_rate: float) -> None:
        self._steps += 1
        learning_rate *= (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            self._means[name] += 0.1 * (gradient - self._means[name])
            self._squares[name] += 0.001 * (gradient**2 - self._squares[name])
            self._parameters[name] -= (
                learning_rate
                * self._means[name]
                / (np.sqrt(self._squares[name]) + 1e-8)
            )


class SparseAdagrad:
    """Row-wise optimizer for a zero-initialized table, using adaptive dual averaging (Duchi, Hazan and Singer, 2011).

    A row stays zero until the norm of its summed gradients exceeds ``sparsity`` times their root sum of squares. That
    root is the typical norm for gradients of random sign, so rows that only receive noise do not overfit. Gradients
    much smaller than ``damping`` update a row slowly.
    """

    def __init__(
        self, table: np.ndarray, learning_rate: float, sparsity: float, damping: float
    ):
        self._table = table
        self._rate = learning_rate
        self._sparsity = sparsity
        self._sums = np.zeros_like(table)
        self._squares = np.full(len(table), damping**2, table.dtype)

    def step(self, rows: np.ndarray, gradients: np.ndarray) -> None:
        inverse_indices, rows = pd.factorize(rows)
        sums = np.zeros((len(rows), self._table.shape[1]), self._table.dtype)
        scatter_add_rows(sums, inverse_indices, gradients)
        self._squares[rows] += np.einsum("ij,ij->i", sums, sums)
        self._sums[rows] = sums = sums + self._sums.take(rows, axis=0)
        norms = np.sqrt(np.einsum("ij,ij->i", sums, sums))
        excess = np.maximum(norms / np.sqrt(self._squares[rows]) - self._sparsity, 0)
        self._table[rows] = (
            sums * (-self._rate * excess / np.maximum(norms, 1e-20))[:, None]
        )


def scatter_add_rows(table: np.ndarray, rows: np.ndarray, updates: np.ndarray) -> None:
    """Add each update to its row of ``table`` in place, accumulating over duplicate row indices.

    NumPy scatters complex numbers as fast as real ones, so columns are processed in pairs. Their count must be even.
    """
    complex_dtype = np.result_type(table, np.complex64)
    rows = rows.ravel()
    updates = np.ascontiguousarray(updates, table.dtype).reshape(
        len(rows), table.shape[1]
    )
    for column, column_updates in zip(
        table.view(complex_dtype).T, updates.view(complex_dtype).T, strict=True
    ):
        np.add.at(column, rows, column_updates)


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def initial_weights(rng: np.random.Generator, *shape: int) -> np.ndarray:
    """Return random weights scaled to preserve input variance. The last axis is the input dimension."""
    return rng.standard_normal(shape, np.float32) / shape[-1] ** 0.5

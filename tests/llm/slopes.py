"""Numerical checks for analytic gradients."""

from collections.abc import Callable

import numpy as np


def assert_gradient(
    loss: Callable[[], float],
    values: np.ndarray,
    gradient: np.ndarray,
    step: float = 1e-6,
) -> None:
    """Check ``gradient`` against central finite differences, perturbing in place the ``values`` that ``loss`` reads."""
    numerical_gradient = np.zeros_like(values)
    for index in np.ndindex(values.shape):
        original = values[index]
        for sign in (1, -1):
            values[index] = original + sign * step
            numerical_gradient[index] += sign * loss() / (2 * step)
        values[index] = original
    np.testing.assert_allclose(gradient, numerical_gradient, atol=1e-6)

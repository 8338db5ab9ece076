"""Least squares with unknowns of 0 or more, for systems that one task holds."""

from __future__ import annotations

from itertools import count

import numpy as np

CHECK_EVERY = 10


def nonnegative_solution(row: np.ndarray, column: np.ndarray, weight: np.ndarray, target: np.ndarray,
                         tolerance: float = 1e-4) -> np.ndarray:
    """x >= 0 that brings the sums of weight * x[column] per row close to ``target``.

    Row, column and positive weight list the system's entries; every column has one
    or more.  Targets must be finite.  The squared error exceeds the least possible one by at most
    ``tolerance`` times the sum of squared targets.  Accelerated projected gradient
    steps run until a bound on the distance to the least error proves that.
    """
    if not np.isfinite(target).all():
        raise ValueError("targets must be finite")
    rows, columns = len(target), int(column.max()) + 1
    scale = np.abs(target).max() or 1.0  # squares of very large targets would overflow
    target = target / scale

    def residual(x: np.ndarray) -> np.ndarray:
        return np.bincount(row, weight * x[column], rows) - target

    def gradient(x: np.ndarray) -> np.ndarray:
        return np.bincount(column, weight * residual(x)[row], columns)

    step = 1 / (np.bincount(row, weight).max() * np.bincount(column, weight).max())
    size = np.linalg.norm(target)
    # The best fit is no longer than the target, and no column's share of it is longer than the whole.
    most = size / np.sqrt(np.bincount(column, weight**2, columns))
    x = ahead = np.zeros(columns)
    momentum = 1.0
    for i in count():
        if i % CHECK_EVERY == 0:
            slope = gradient(x)
            # The error is convex, so it lies above its tangent at x everywhere.
            if 2 * (slope @ x - np.minimum(slope, 0) @ most) <= tolerance * size**2:
                return x * scale
        slope = gradient(ahead)
        new = np.maximum(ahead - step * slope, 0)
        if (ahead - new) @ (new - x) > 0:  # overshot: start over without momentum
            momentum = 1.0
        after = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead = new + (momentum - 1) / after * (new - x)
        x, momentum = new, after

"""Dual solver for a Gaussian-kernel SVM on a single block of vectors.

Each vector has a coefficient between 0 and its ``bound``, which is positive for a failed example
and negative for a healthy one. Its ``residual`` is its target (+1 or -1) minus its kernel sum. At
the optimum, the residual of every free coefficient (strictly within bounds) equals the intercept.
"""

from collections import OrderedDict
from functools import cached_property

import numpy as np

from spindlecast.numerics.geometry import Patch, decay, squared_distances

# KKT stopping criterion: no coefficient that can increase has a residual TOLERANCE or more above
# that of one that can decrease. A coefficient within MIN_BOUND_SLACK * min(|bound|, 1) of a bound
# is treated as being at that bound.
TOLERANCE = 1e-3
MIN_BOUND_SLACK = 1e-6

_PAIR_STEPS_PER_POLISH = 50

# OpenBLAS may use multiple threads to invert 100 or more rows, which can hang in a forked worker.
_POLISH_SIZE = 96

# Maximum number of cached kernel values. Together with their step sizes, they take 32 MB.
_CACHED_VALUES = 2**21

# Kernel values below exp(-cutoff) are too small to change any residual.
_KERNEL_EXPONENT_CUTOFF = 50.0


class DualBlockSolver:
    """Optimizes one block's coefficients while holding the rest of its group fixed.

    SMO steps with second-order working set selection (Fan, Chen and Lin 2005) identify the free
    coefficients. SMO converges slowly on near-duplicate vectors, so Newton steps refine those
    neighbourhoods.

    The coefficient sum is preserved unless :meth:`trade_at` relaxes that constraint. An extra
    slack variable, stored last, represents the rest of the group.
    """

    def __init__(
        self,
        vectors: np.ndarray,
        gamma: float,
        bound: np.ndarray,
        coef: np.ndarray,
        residual: np.ndarray,
    ):
        self._low = np.append(np.minimum(bound, 0), 0.0)
        self._high = np.append(np.maximum(bound, 0), 0.0)
        self._room = np.append(MIN_BOUND_SLACK * np.minimum(np.abs(bound), 1), 0.0)
        self._coef = np.append(coef, 0.0)
        self._residual = np.append(residual, 0.0)
        self._diagonal = np.append(np.ones(len(bound)), 0.0)
        self._vectors = np.ascontiguousarray(vectors)
        self._gamma = gamma
        self._rows: OrderedDict[int, np.ndarray] = OrderedDict()
        self._leverages: dict[int, np.ndarray] = {}

    def trade_at(self, intercept: float) -> None:
        """Relax the coefficient sum constraint, assuming the given intercept for the group."""
        self._low[-1], self._high[-1], self._residual[-1] = -np.inf, np.inf, intercept

    def solve(self, tolerance: float = TOLERANCE) -> np.ndarray:
        """Iterate until no pair can be improved, and return the block's coefficients."""
        coef = self._coef
        residual = self._residual
        low = self._low
        high = self._high
        inner_high = high - self._room
        inner_low = low + self._room
        while True:
            # Additive masks that exclude coefficients at a bound from pair selection.
            high_mask = np.where(coef < inner_high, 0, -np.inf)
            low_mask = np.where(coef > inner_low, 0, np.inf)
            for _ in range(_PAIR_STEPS_PER_POLISH):
                i = int((residual + high_mask).argmax())
                gaps = (residual[i] + high_mask[i]) - (residual + low_mask)
                if not gaps[gaps.argmax()] >= tolerance:
                    return coef[:-1]
                kernel = self._kernel_row(i)
                inv_sqrt_curvature = self._leverage(i)
                j = int((gaps * inv_sqrt_curvature).argmax())
                step = min(
                    gaps[j] * inv_sqrt_curvature[j] ** 2,
                    high[i] - coef[i],
                    coef[j] - low[j],
                )
                residual -= step * (kernel - self._kernel_row(j))
                for k, delta, limit in ((i, step, high[i]), (j, -step, low[j])):
                    coef[k] = limit if delta == limit - coef[k] else coef[k] + delta
                    high_mask[k] = 0 if coef[k] < inner_high[k] else -np.inf
                    low_mask[k] = 0 if coef[k] > inner_low[k] else np.inf
            self._polish(i)

    def intercept(self) -> float:
        """Return the mean residual of the free coefficients, or else the optimal range's midpoint."""
        can_increase, can_decrease = self._movable()
        if (can_increase & can_decrease).any():
            return float(self._residual[can_increase & can_decrease].mean())
        return (
            float(
                self._residual[can_increase].max() + self._residual[can_decrease].min()
            )
            / 2
        )

    def _movable(self) -> tuple[np.ndarray, np.ndarray]:
        return self._coef < self._high - self._room, self._coef > self._low + self._room

    @cached_property
    def _patch(self) -> Patch:
        return Patch(self._vectors, self._gamma)

    def _kernel_row(self, i: int) -> np.ndarray:
        """Return the kernel row for variable ``i``, using an LRU cache."""
        if i not in self._rows:
            while len(self._rows) * len(self._coef) > _CACHED_VALUES:
                self._leverages.pop(self._rows.popitem(last=False)[0], None)
            self._rows[i] = np.zeros(len(self._coef))
            if i < len(self._vectors):
                self._rows[i][:-1] = self._patch.kernel_row(i, _KERNEL_EXPONENT_CUTOFF)
        self._rows.move_to_end(i)
        return self._rows[i]

    def _leverage(self, i: int) -> np.ndarray:
        """Return ``1 / sqrt(curvature)`` for each pair that includes variable ``i``."""
        if i not in self._leverages:
            curvatures = self._diagonal + self._diagonal[i]
            curvatures -= 2 * self._kernel_row(i)
            curvatures[curvatures < 1e-12] = 1e-12
            self._leverages[i] = np.divide(
                1, np.sqrt(curvatures, out=curvatures), out=curvatures
            )
        return self._leverages[i]

    def _polish(self, centre: int) -> None:
        """Solve exactly for the free coefficients nearest to ``centre``."""
        similarity = self._kernel_row(centre)
        in_range = similarity > 2 * np.exp(-_KERNEL_EXPONENT_CUTOFF)
        neighbours = np.flatnonzero(np.logical_and(*self._movable()) & in_range)
        neighbours = neighbours[
            np.argsort(-similarity[neighbours], kind="stable")[:_POLISH_SIZE]
        ]
        if len(neighbours) > 2:
            vectors = self._vectors[neighbours]
            kernel = decay(
                self._gamma * squared_distances(vectors, vectors, np.inf),
                _KERNEL_EXPONENT_CUTOFF,
            )
            old_coef = self._coef[neighbours]
            low = self._low[neighbours]
            high = self._high[neighbours]
            self._coef[neighbours] = _run_active_set_newton(
                kernel, self._residual[neighbours], old_coef, low, high
            )
            self._follow(neighbours, self._coef[neighbours] - old_coef)

    def _follow(self, rows: np.ndarray, deltas: np.ndarray) -> None:
        """Update the residuals after the coefficients of ``rows`` change by ``deltas``."""
        for i, delta in zip(rows.tolist(), deltas, strict=True):
            self._residual -= delta * self._kernel_row(i)


def _run_active_set_newton(
    kernel: np.ndarray,
    residual: np.ndarray,
    coef: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
) -> np.ndarray:
    """Take sum-preserving Newton steps, fixing each coefficient that reaches a bound."""
    inverse = np.linalg.inv(kernel + 1e-9 * np.eye(len(coef)))
    column_sums = inverse.sum(axis=0)
    inverse -= np.outer(column_sums, column_sums / column_sums.sum())
    is_free = np.ones(len(coef), dtype=bool)
    while is_free.sum() > 1:
        direction = (inverse @ residual) * is_free
        direction[is_free] -= direction[is_free].mean()
        hessian_product = kernel @ direction
        slope = direction @ residual
        curvature = direction @ hessian_product
        if not (slope > 1e-12 and curvature > 0):
            break
        limit = np.where(direction > 0, high, low)
        max_step = np.divide(
            limit - coef, direction, np.full(len(coef), np.inf), where=direction != 0
        )
        blocking_idx = max_step.argmin()
        step = min(slope / curvature, max_step[blocking_idx])
        coef = coef + step * direction
        residual = residual - step * hessian_product
        if step < max_step[blocking_idx] or inverse[blocking_idx, blocking_idx] <= 0:
            break
        coef[blocking_idx], is_free[blocking_idx] = limit[blocking_idx], False
        inverse -= np.outer(
            inverse[blocking_idx],
            inverse[blocking_idx] / inverse[blocking_idx, blocking_idx],
        )
    return np.clip(coef, low, high)

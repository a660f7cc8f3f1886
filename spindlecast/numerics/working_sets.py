"""Working set decomposition for the SVM dual of a large block.

Each step of :class:`~spindlecast.numerics.dual.DualBlockSolver` scans the whole block, so its run
time and cache grow quadratically with block size. Here it runs on one working set at a time, and
the other residuals within kernel range of the changed vectors are updated afterwards.

Most of the work is done by approximate draft solvers, which truncate residual updates to suit their
own tolerance and drop inactive rows (shrinking). The block applies a draft's net coefficient
changes at full accuracy. Only the block's residuals determine convergence, and they never depend on
a draft's accuracy.
"""

from functools import cached_property

import numpy as np

from spindlecast.numerics.dual import TOLERANCE, DualBlockSolver
from spindlecast.numerics.geometry import (
    Patch,
    PatchSet,
    partition_points,
    sort_support,
)

_WORKING_SET = 2048

# Up to this mean kernel value, interactions are mostly local, so working sets are chosen spatially.
_LOCALITY_THRESHOLD = 0.05

# A vector is considered isolated if its kernel sum over its patch is below this.
_SMALL_NEIGHBOUR_COUNT = 4

# Residual updates smaller than this, a billionth of the solver tolerance, are truncated.
_TRUNCATION_TOLERANCE = 1e-12

# A draft solver truncates residual updates smaller than this fraction of its own tolerance.
_DRAFT_TRUNCATION_TOLERANCE = 1e-3

# Tolerance for the warm-start fit.
_INITIAL_GUESS = 0.25


class LargeBlockSolver(DualBlockSolver):
    """Solves a block of any size, applying the base stopping criterion to all of its vectors."""

    _unfelt = _TRUNCATION_TOLERANCE

    def solve(self, tolerance: float = TOLERANCE) -> np.ndarray:
        if len(self._vectors) <= _WORKING_SET:
            return super().solve(tolerance)
        while (gap := self._gap()) >= tolerance:
            self._improve(self._awake(gap / 3), max(tolerance * 0.9, gap / 20))
        return self._coef[:-1]

    def _gap(self) -> float:
        up_residual, down_residual = self._slopes()
        return up_residual.max() - down_residual.min()

    def _violations(self) -> np.ndarray:
        """Return each row's KKT violation relative to the intercept.

        A negative value measures how firmly the coefficient is held at its bound.
        """
        up_residual, down_residual = self._slopes()
        intercept = self._residual[-1] if self._trades() else self.intercept()
        return np.maximum(up_residual - intercept, intercept - down_residual)

    def _awake(self, margin: float) -> np.ndarray:
        """Return the active rows: the maximal violating pair and any with violation >= ``-margin``."""
        up_residual, down_residual = self._slopes()
        is_active = self._violations() >= -margin
        is_active[[up_residual.argmax(), down_residual.argmin()]] = True
        return np.flatnonzero(is_active[:-1])

    def _trades(self) -> bool:
        return self._high[-1] > 0

    def _slopes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the residuals masked to coefficients that can increase and decrease, respectively."""
        (can_increase, can_decrease), residual = self._movable(), self._residual
        return np.where(can_increase, residual, -np.inf), np.where(
            can_decrease, residual, np.inf
        )

    def _draft(self, rows: np.ndarray, tolerance: float) -> np.ndarray:
        """Return improved coefficients for ``rows``, holding all others fixed."""
        bound = self._low[rows] + self._high[rows]
        coef = self._coef[rows]
        solver = _DraftSolver(
            self._vectors[rows], self._gamma, bound, coef, self._residual[rows]
        )
        if self._trades():
            solver.trade_at(self._residual[-1])
        return solver.solve(tolerance)

    def _improve(self, rows: np.ndarray, tolerance: float) -> None:
        """Solve the subproblem for ``rows`` and update all residuals."""
        old_coef, self._coef[rows] = self._coef[rows], self._draft(rows, tolerance)
        self._residual[:-1] -= self._effects(rows, self._coef[rows] - old_coef)

    @cached_property
    def _patchwork(self) -> PatchSet:
        return PatchSet(self._vectors, self._gamma, np.arange(len(self._vectors)))

    def _effects(self, rows: np.ndarray, deltas: np.ndarray) -> np.ndarray:
        """Return the change in every kernel sum when the coefficients of ``rows`` change by ``deltas``."""
        rows = rows[deltas != 0]
        deltas = deltas[deltas != 0]
        if not len(rows):
            return np.zeros(len(self._vectors))
        support = sort_support(self._vectors[rows], deltas, self._gamma)
        return self._patchwork.sums(support, self._cutoffs(support[1]))

    def _cutoffs(self, deltas: np.ndarray) -> np.ndarray:
        """Return the kernel exponent beyond which each delta is negligible.

        Each delta gets its own cutoff because most are far smaller than the largest.
        """
        return np.log(np.maximum(np.abs(deltas) / self._unfelt, np.e))


class _DraftSolver(LargeBlockSolver):
    """Approximate solver that proposes coefficients. Its residuals are invalid after solving."""

    def solve(self, tolerance: float = TOLERANCE) -> np.ndarray:
        num_vectors, self._unfelt = (
            len(self._vectors),
            _DRAFT_TRUNCATION_TOLERANCE * tolerance,
        )
        if num_vectors <= _WORKING_SET:
            return super().solve(tolerance)
        sample = self._vectors[:: num_vectors // 256 + 1]
        is_local = _estimate_density(
            Patch(sample, self._gamma)
        ).mean() < 1 + _LOCALITY_THRESHOLD * len(sample)
        rng = np.random.default_rng(num_vectors)
        if not is_local and num_vectors > 16 * _WORKING_SET and not self._coef.any():
            # With a dense kernel, every update affects every row. Warm-starting on a subsample
            # takes few updates and makes most rows inactive.
            self._improve(
                np.sort(rng.permutation(num_vectors)[: num_vectors // 4]),
                _INITIAL_GUESS,
            )
        while (gap := self._gap()) >= tolerance:
            active_rows = self._awake(gap / 8)
            if len(active_rows) <= 0.7 * num_vectors:
                self._coef[active_rows] = self._draft(active_rows, tolerance)
                break
            inner_tolerance = max(tolerance * 0.7, gap / 8)
            if is_local:
                self._shift_loners()
                for rows in partition_points(
                    self._vectors, _WORKING_SET, active_rows, rng
                ):
                    self._improve(rows, inner_tolerance)
                self._improve(self._around_worst(inner_tolerance), inner_tolerance)
            else:
                shuffled_rows = rng.permutation(active_rows)
                for rows in np.array_split(
                    shuffled_rows, len(shuffled_rows) // _WORKING_SET + 1
                ):
                    self._improve(np.sort(rows), inner_tolerance)
            self._improve(self._worst(), inner_tolerance)
        return self._coef[:-1]

    def _follow(self, rows: np.ndarray, deltas: np.ndarray) -> None:
        """Update the residuals in one matrix product, which also bypasses the kernel row cache."""
        cutoff = self._cutoffs(deltas).max()
        self._residual[:-1] -= self._patch.sums(self._vectors[rows], deltas, cutoff)

    def _worst(self) -> np.ndarray:
        """Select the rows with the largest KKT violations. Solving them guarantees progress."""
        (up_residual, down_residual), half = self._slopes(), _WORKING_SET // 2
        return np.union1d(
            *(
                np.argpartition(scores[:-1], half)[:half]
                for scores in (-up_residual, down_residual)
            )
        )

    def _around_worst(self, margin: float) -> np.ndarray:
        """Select the top KKT violators and their neighbours, which they need to make progress."""
        violations = self._violations()[:-1]
        top_violators = np.argpartition(-violations, _WORKING_SET // 8)[
            : _WORKING_SET // 8
        ]
        relative_violations = violations[top_violators].clip(0) / max(
            violations.max(), margin
        )
        scores = self._effects(top_violators, relative_violations**4)
        scores[violations < -margin] = -1
        return np.sort(np.argpartition(-scores, _WORKING_SET)[:_WORKING_SET])

    @cached_property
    def _loners(self) -> tuple[np.ndarray, np.ndarray]:
        """The indices of the isolated rows, and each one's kernel sum over all isolated rows."""
        is_isolated = np.zeros(len(self._vectors), bool)
        for rows, patch in zip(
            self._patchwork.rows, self._patchwork.patches, strict=True
        ):
            is_isolated[rows] = _estimate_density(patch) < _SMALL_NEIGHBOUR_COUNT
        rows = np.flatnonzero(is_isolated)
        return rows, self._effects(rows, np.ones(len(rows)))[rows]

    def _shift_loners(self) -> None:
        """Step all isolated rows towards a common intercept, which balances distant regions.

        Each step is divided by the row's kernel sum over the isolated rows to prevent overshooting.
        """
        rows, density = self._loners
        if not len(rows):
            return
        coef, residual, low, high = (
            values[rows]
            for values in (self._coef, self._residual, self._low, self._high)
        )

        def compute_coef(intercept: float) -> np.ndarray:
            return np.clip(coef + (residual - intercept) / density, low, high)

        intercept, search_low, search_high = (
            self._residual[-1],
            residual.min(),
            residual.max(),
        )
        if not self._trades():
            for _ in range(60):
                intercept = (search_low + search_high) / 2
                too_low = (compute_coef(intercept) - coef).sum() > 0
                search_low, search_high = (
                    (intercept, search_high) if too_low else (search_low, intercept)
                )
        self._coef[rows] = compute_coef(intercept)
        self._residual[:-1] -= self._effects(rows, self._coef[rows] - coef)


def _estimate_density(patch: Patch) -> np.ndarray:
    """Approximate each point's kernel sum over its own patch."""
    return patch.sums(patch.points, np.ones(len(patch.points)), cutoff=10)

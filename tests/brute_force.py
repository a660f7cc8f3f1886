"""Brute-force reference implementations that share no logic with the library."""

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Sequence
from datetime import date, timedelta

import numpy as np

from spindlecast.schema import ERROR_FEATURES


def drive_of(row) -> tuple:
    return row["serial_number"], row["model"]


def to_vector(row: dict, columns: Sequence[str]) -> tuple[float, ...]:
    return tuple(float(row[column] or 0) for column in columns)


def group_by(rows: Iterable, key: Callable) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def drive_labels(rows: Iterable[dict]) -> dict[tuple, int]:
    """Label each drive with its maximum failure flag, skipping drives where that is not 0 or 1."""
    flags = {
        d: max(r["failure"] or 0 for r in history)
        for d, history in group_by(rows, drive_of).items()
    }
    return {drive: flag for drive, flag in flags.items() if flag in (0, 1)}


def newest(rows: Iterable[dict], columns: Sequence[str], count: int = 10) -> list[dict]:
    ordered = sorted(
        rows, key=lambda r: (r["reading_date"] or date.min, to_vector(r, columns))
    )
    return ordered[-count:]


def with_deltas(rows: Iterable[dict]) -> list[dict]:
    """Drop rows with a null date and add the backtest's twelve ``features`` to the rest."""
    result = []
    for history in group_by((r for r in rows if r["reading_date"]), drive_of).values():
        history = newest(history, ERROR_FEATURES, len(history))
        for prev_row, row in zip([history[0], *history], history, strict=False):
            current = to_vector(row, ERROR_FEATURES)
            previous = to_vector(prev_row, ERROR_FEATURES)
            result.append(
                row | {"features": (*current, *np.subtract(current, previous).tolist())}
            )
    return result


def between(
    rows: Iterable[dict], as_of: date, start_offset: int, end_offset: int
) -> list[dict]:
    start = as_of + timedelta(start_offset)
    end = as_of + timedelta(end_offset)
    return [
        row
        for row in rows
        if row["reading_date"] and start <= row["reading_date"] <= end
    ]


def split_by_class(rows: Sequence[dict], labels: dict[tuple, int]) -> tuple[list, list]:
    """Return the rows' ``features`` as a ``(failed, healthy)`` pair of lists."""
    by_label = group_by(rows, lambda row: labels.get(drive_of(row)))
    return [r["features"] for r in by_label[1]], [r["features"] for r in by_label[0]]


def squared_distances(points, others) -> np.ndarray:
    return np.square(
        np.array(points, float)[:, None] - np.array(others, float)[None]
    ).sum(axis=2)


def solve_dual(
    gram: np.ndarray, targets: np.ndarray, costs: np.ndarray
) -> tuple[np.ndarray, float]:
    """Solve for an SVM's signed coefficients and intercept with a dense interior-point method."""
    hessian = gram * np.outer(targets, targets)
    alpha = costs / 2
    slack = costs / 2
    intercept = 0.0
    z_lower = np.ones(len(costs))
    z_upper = np.ones(len(costs))
    while (
        barrier := (z_lower @ alpha + z_upper @ slack) / (10 * len(costs))
    ) > 1e-12 * costs.min():
        rhs = (
            1
            - hessian @ alpha
            - intercept * targets
            + barrier / alpha
            - barrier / slack
        )
        kkt_matrix = np.block(
            [
                [
                    hessian + np.diag(z_lower / alpha + z_upper / slack),
                    targets[:, None],
                ],
                [targets, 0],
            ]
        )
        *d_alpha, d_intercept = np.linalg.solve(
            kkt_matrix, np.append(rhs, -targets @ alpha)
        )
        d_alpha = np.array(d_alpha)
        values = np.array([alpha, slack, z_lower, z_upper])
        direction = np.array(
            [
                d_alpha,
                -d_alpha,
                (barrier - z_lower * d_alpha) / alpha - z_lower,
                (barrier + z_upper * d_alpha) / slack - z_upper,
            ]
        )
        step = min(
            1.0, 0.95 * (-values[direction < 0] / direction[direction < 0]).min()
        )
        alpha, slack, z_lower, z_upper = values + step * direction
        intercept += step * d_intercept
    residual = targets - gram @ (alpha * targets)
    is_upper_bound = np.where(targets > 0, alpha, slack) > 1e-6 * costs.min()
    is_lower_bound = np.where(targets > 0, slack, alpha) > 1e-6 * costs.min()
    return (
        alpha * targets,
        (residual[is_lower_bound].max() + residual[is_upper_bound].min()) / 2,
    )


class ExactSvm:
    """RBF-kernel SVM on failed and healthy vectors. Given only one class, it predicts that class."""

    def __init__(
        self, failed: Sequence, healthy: Sequence, cost=10.0, gamma: float | None = None
    ):
        example_counts = Counter(
            [*((tuple(x), 1.0) for x in failed), *((tuple(x), -1.0) for x in healthy)]
        )
        self.vectors = []
        self.intercept = 1.0 if len(failed) else -1.0
        if len(failed) and len(healthy):
            self.vectors, targets = zip(*example_counts, strict=True)
            self.gamma = gamma or 1 / len(self.vectors[0])
            costs = cost * np.array(list(example_counts.values()), float)
            self.coefs, self.intercept = solve_dual(
                self._kernel(self.vectors), np.array(targets), costs
            )

    def _kernel(self, points) -> np.ndarray:
        return np.exp(-self.gamma * squared_distances(points, self.vectors))

    def decide(self, points: Sequence) -> np.ndarray:
        if not self.vectors or not len(points):
            return np.full(len(points), self.intercept)
        return self._kernel(points) @ self.coefs + self.intercept

    def flagged(self, points: Sequence) -> range:
        """Return the range of positive prediction counts, given a 0.01 decision value tolerance."""
        decisions = self.decide(points)
        return range((decisions >= 0.01).sum(), (decisions >= -0.01).sum() + 1)


def fit_exact_linear_svm(
    features: np.ndarray, targets: np.ndarray, sample_weights: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the weights and intercept that minimize weighted hinge loss + 0.005 * |weights|^2."""
    coefs, intercept = solve_dual(features @ features.T, targets, sample_weights / 0.01)
    return coefs @ features, intercept


def standard_scores(rows: Sequence, train_rows: Sequence) -> np.ndarray:
    std = np.std(train_rows, axis=0)
    return (np.array(rows) - np.mean(train_rows, axis=0)) / np.where(
        std > 0, std, np.inf
    )


def assert_converged(
    points: Sequence, centroids: Sequence, cluster_sizes: Sequence[int] | None = None
) -> None:
    """Assert that centroids are distinct and another k-means step reduces inertia by at most 1%."""
    assert len(set(map(tuple, centroids))) == len(centroids)
    points, sq_dists = np.array(points), squared_distances(points, centroids)
    labels = sq_dists.argmin(axis=1)
    min_sq_dists = sq_dists.min(axis=1)
    offsets = points - np.array(centroids)[labels]
    new_inertia = sum(
        offsets[labels == c].var(axis=0).sum() * (labels == c).sum()
        for c in set(labels)
    )
    assert new_inertia >= 0.99 * min_sq_dists.sum() - 1e-9
    if cluster_sizes is not None:
        is_nearest = np.isclose(sq_dists, min_sq_dists[:, None])
        assert sum(cluster_sizes) == len(points)
        assert (
            is_nearest[is_nearest.sum(axis=1) == 1].sum(axis=0) <= cluster_sizes
        ).all()
        assert (is_nearest.sum(axis=0) >= cluster_sizes).all()

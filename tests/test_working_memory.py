"""Test that executor-side routines use little memory beyond their input."""

import tracemalloc
from collections.abc import Callable

import numpy as np
import pytest

from spindlecast.numerics.arrays import to_vectors
from spindlecast.numerics.boxes import nearest_within
from spindlecast.numerics.geometry import sort_support
from spindlecast.operators import scoring
from tests.brute_force import squared_distances


def measure_peak_bytes[T](func: Callable[..., T], *args) -> tuple[T, int]:
    tracemalloc.start()
    try:
        return func(*args), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_scoring_large_batch_keeps_peak_memory_below_input_size():
    rng = np.random.default_rng(0)
    points = rng.integers(0, 4, (200_000, 12)).astype(float)
    coefs = rng.normal(size=100)
    terms = [sort_support(points[:100], coefs, 1 / 12)]
    decisions, peak_bytes = measure_peak_bytes(
        scoring._compute_decisions, to_vectors(points), terms, -0.5
    )
    expected = np.exp(-squared_distances(points[::97], points[:100]) / 12) @ coefs - 0.5
    assert decisions[::97] == pytest.approx(expected, rel=0, abs=1e-12)
    assert peak_bytes < points.nbytes


def test_nearest_within_does_not_copy_vectors_per_centre_with_loose_bounds():
    rng = np.random.default_rng(1)
    points = rng.normal(size=(2000, 12))
    centres = rng.normal(size=(256, 12))
    (indices, _), peak_bytes = measure_peak_bytes(
        nearest_within, points, centres, np.full(2000, 1e6)
    )
    assert (
        indices.tolist() == squared_distances(points, centres).argmin(axis=1).tolist()
    )
    assert peak_bytes < 20e6

"""Test the executor-side numerical routines against direct formulas and a reference solver."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spindlecast.numerics import boxes, geometry
from spindlecast.numerics.dual import DualBlockSolver
from spindlecast.numerics.geometry import kernel_sums, nearest, sort_support
from spindlecast.numerics.working_sets import LargeBlockSolver
from tests.brute_force import ExactSvm, squared_distances

# Small increments on base values of very different magnitudes, as in real readings.
counters = st.builds(
    int.__add__, st.sampled_from([0, 0, 100, 2**32, 2**48 - 9]), st.integers(0, 8)
)
vectors = st.lists(st.tuples(counters, counters), min_size=1, max_size=40)
deterministic_settings = settings(deadline=None, derandomize=True, database=None)


def fit(failed, healthy, cost, gamma):
    points = np.array([*failed, *healthy], float)
    targets = np.repeat([1.0, -1.0], [len(failed), len(healthy)])
    solver = DualBlockSolver(
        points, gamma, targets * cost, np.zeros(len(points)), targets
    )
    coefs = solver.solve()
    return coefs, solver.intercept(), sort_support(points, coefs, gamma)


@pytest.mark.parametrize(
    ("failed", "healthy", "cost", "coef"),
    [
        ([(1, 1)], [(0, 0)], 10, 1 / (1 - np.exp(-1))),
        ([(0, 1), (1, 0)], [(0, 0), (1, 1)], 10, 1 / (1 - np.exp(-0.5)) ** 2),
        ([(0, 1), (1, 0)], [(0, 0), (1, 1)], 1, 1.0),
    ],
)
def test_fit_matches_closed_form_solution(failed, healthy, cost, coef):
    coefs, intercept, _ = fit(failed, healthy, cost, gamma=0.5)
    assert np.abs(coefs) == pytest.approx(coef, abs=0.01)
    assert intercept == pytest.approx(0, abs=0.001)


@deterministic_settings
@given(
    vectors,
    vectors,
    st.sampled_from([0.1, 10.0, 100.0]),
    st.sampled_from([1 / 60, 0.5]),
)
def test_fit_matches_interior_point_solver(failed, healthy, cost, gamma):
    reference = ExactSvm(failed, healthy, cost, gamma)
    coefs, intercept, support = fit(failed, healthy, cost, gamma)
    points = np.array(failed + healthy, float)
    assert coefs.sum() == pytest.approx(0, abs=1e-6)
    assert kernel_sums(points, support) + intercept == pytest.approx(
        reference.decide(points), abs=0.02
    )


def test_fit_solves_dense_lattice_with_small_kernel_cache(monkeypatch):
    monkeypatch.setattr("spindlecast.numerics.dual._CACHED_VALUES", 2000)
    rng = np.random.default_rng(0)
    failed = rng.integers(2, 12, (150, 3))
    healthy = rng.integers(0, 8, (350, 3))
    _, intercept, support = fit(failed, healthy, 10.0, 1 / 6)
    reference = ExactSvm(failed, healthy, 10.0, 1 / 6)
    points = np.vstack([failed, healthy]).astype(float)
    assert kernel_sums(points, support) + intercept == pytest.approx(
        reference.decide(points), abs=0.02
    )


@deterministic_settings
@given(vectors, vectors)
def test_kernel_sums_and_nearest_are_exact_for_large_counters(points, others):
    points = np.array(points, float)
    others = np.array(others, float)
    sq_dists = squared_distances(points, others)
    coefs = np.linspace(-2, 3, len(others))
    sums = kernel_sums(points, sort_support(others, coefs, 0.1))
    assert sums == pytest.approx(np.exp(-0.1 * sq_dists) @ coefs, abs=1e-9)
    nearest_sq_dists = sq_dists[np.arange(len(points)), nearest(points, others)]
    assert nearest_sq_dists == pytest.approx(sq_dists.min(axis=1))


@pytest.mark.parametrize("gamma", [1 / 200, 1 / 6, 2])
@pytest.mark.parametrize("trades", [False, True])
def test_small_working_sets_converge_to_reference_solution(monkeypatch, gamma, trades):
    monkeypatch.setattr("spindlecast.numerics.working_sets._WORKING_SET", 64)
    rng = np.random.default_rng(1)
    failed = np.vstack([rng.integers(2, 12, (120, 3)), rng.integers(0, 2**48, (20, 3))])
    healthy = np.vstack([rng.integers(0, 8, (250, 3)), rng.integers(0, 2**48, (40, 3))])
    reference = ExactSvm(failed, healthy, 10.0, gamma)
    points = np.vstack([failed, healthy]) * 1.0
    targets = np.repeat([1.0, -1.0], [len(failed), len(healthy)])
    solver = LargeBlockSolver(
        points, gamma, 10 * targets, np.zeros(len(points)), targets
    )
    if trades:
        solver.trade_at(reference.intercept)
    coefs = solver.solve()
    decisions = (
        kernel_sums(points, sort_support(points, coefs, gamma)) + solver.intercept()
    )
    assert decisions == pytest.approx(reference.decide(points), abs=0.02)
    assert trades or coefs.sum() == pytest.approx(0, abs=1e-6)


def test_kd_tree_matches_brute_force_with_fewer_distance_computations(monkeypatch):
    rng, pair_counts = np.random.default_rng(2), []
    lattice = rng.integers(0, 30, (9000, 3)) + rng.choice([0, 0, 0, 2.0**40], (9000, 3))
    points, centres = lattice[:3000], lattice[3000:]

    def nearest_spy(query_points, candidates):
        pair_counts.append(len(query_points) * len(candidates))
        return nearest(query_points, candidates)

    monkeypatch.setattr(boxes, "nearest", nearest_spy)
    actual = boxes.nearest_in_kd_tree(points, centres, boxes.build_kd_tree(centres))
    assert actual.tolist() == nearest(points, centres).tolist()
    assert sum(pair_counts) < len(points) * len(centres) / 10


@pytest.fixture
def measured_pairs(monkeypatch) -> list[int]:
    """Record the number of vector pairs in each call to ``Patch.sums``."""
    pair_counts = []
    original_sums = geometry.Patch.sums

    def sums_spy(patch, others, coefs, cutoff):
        pair_counts.append(len(patch.points) * len(others))
        return original_sums(patch, others, coefs, cutoff)

    monkeypatch.setattr(geometry.Patch, "sums", sums_spy)
    return pair_counts


@pytest.mark.parametrize("cutoff", [40, geometry.UNDERFLOW_EXPONENT])
def test_patches_prune_most_pairs_without_changing_kernel_sums(measured_pairs, cutoff):
    rng = np.random.default_rng(3)
    lattice = rng.integers(0, 20, (7000, 4)) + rng.choice([0, 2.0**47], (7000, 4))
    points = lattice[:6000]
    others = lattice[6000:]
    coefs = rng.normal(size=1000)
    sums = kernel_sums(points, sort_support(others, coefs, 0.1), cutoff)
    assert sums == pytest.approx(
        np.exp(-0.1 * squared_distances(points, others)) @ coefs, abs=1e-11
    )
    assert sum(measured_pairs) < len(points) * len(others) / 8


def assert_optimal(points, bound, gamma, coefs):
    """Assert the KKT stopping criterion on residuals recomputed for every row."""
    is_support = coefs != 0
    sums = [
        np.exp(-gamma * squared_distances(chunk, points[is_support]))
        @ coefs[is_support]
        for chunk in np.array_split(points, 20)
    ]
    residual = np.sign(bound) - np.concatenate(sums)
    lower = bound.clip(max=0)
    upper = bound.clip(0)
    assert ((lower <= coefs) & (coefs <= upper)).all()
    assert coefs.sum() == pytest.approx(0, abs=1e-6)
    assert (
        residual[coefs < upper - 1e-6].max() - residual[coefs > lower + 1e-6].min()
        < 1e-3
    )


def test_fit_on_long_tailed_counters_limits_kernel_evaluations(
    monkeypatch, measured_pairs
):
    monkeypatch.setattr("spindlecast.numerics.working_sets._WORKING_SET", 256)
    rng = np.random.default_rng(4)
    points = np.floor(rng.exponential([30, 6, 4], (2500, 3)))
    bound = rng.choice([10.0, -10.0], len(points))
    coefs = LargeBlockSolver(
        points, 1 / 12, bound, np.zeros(len(points)), np.sign(bound)
    ).solve()
    assert_optimal(points, bound, 1 / 12, coefs)
    assert sum(measured_pairs) < 3 * len(points) ** 2


@pytest.mark.parametrize("cutoff", [4, 8.3, 11, 15.2, 20])
def test_approximate_kernel_sums_meet_error_bound_without_calling_exp(
    monkeypatch, cutoff
):
    points = np.sqrt(np.append(np.linspace(0, 12, 3000), np.arange(12, 800)))[:, None]
    expected = np.exp(-np.square(points[:, 0]))
    with monkeypatch.context() as patched:
        patched.delattr(np, "exp")
        sums = geometry.Patch(points, 1.0).sums(np.zeros((1, 1)), np.ones(1), cutoff)
    assert np.abs(sums - expected).max() < np.exp(-cutoff)


def test_large_update_does_not_widen_cutoff_radius_of_small_updates(measured_pairs):
    rng = np.random.default_rng(8)
    points = rng.uniform(0, 40, (12_000, 2))
    rows = np.arange(600)
    ones = np.ones(12_000)
    solver = LargeBlockSolver(points, 1 / 12, ones, 0 * ones, ones)
    small_deltas = np.full(len(rows), 1e-11)
    solver._effects(rows, small_deltas)
    baseline_pairs = sum(measured_pairs)
    deltas = np.append(10.0, small_deltas[1:])
    actual = solver._effects(rows, deltas)
    expected = np.exp(-squared_distances(points, points[rows]) / 12) @ deltas
    assert actual == pytest.approx(expected, rel=0, abs=1e-10)
    assert sum(measured_pairs) - baseline_pairs < 1.1 * baseline_pairs


def test_single_precision_kernel_sums_meet_error_bound(monkeypatch):
    monkeypatch.delattr(geometry, "_rough_exp")
    rng = np.random.default_rng(9)
    points = rng.uniform(0, 9, (900, 3)) + rng.choice([0, 0, 500, 2.0**47], (900, 1))
    patch = geometry.Patch(points, 1 / 12)
    for other in np.split(points[:20], 20):
        expected = np.exp(-squared_distances(points, other)[:, 0] / 12)
        assert np.abs(patch.sums(other, np.ones(1), 15) - expected).max() < np.exp(-15)


def test_dense_fit_propagates_few_updates_to_all_rows(monkeypatch):
    rng = np.random.default_rng(5)
    original_sums = geometry.PatchSet.sums
    update_counts = []

    def sums_spy(patch_set, support, cutoff):
        if sum(map(len, patch_set.rows)) == len(points):
            update_counts.append(len(support[0]))
        return original_sums(patch_set, support, cutoff)

    monkeypatch.setattr("spindlecast.numerics.working_sets._WORKING_SET", 256)
    monkeypatch.setattr(geometry.PatchSet, "sums", sums_spy)
    bound = np.repeat([10.0, -10.0], [1500, 14_500])
    points = rng.normal(size=(len(bound), 5)) + 2 * (bound > 0)[:, None]
    coefs = LargeBlockSolver(
        points, 1 / 5, bound, np.zeros(len(points)), np.sign(bound)
    ).solve()
    assert_optimal(points, bound, 1 / 5, coefs)
    assert sum(update_counts) < 3.2 * np.count_nonzero(coefs)


def test_approximate_solves_polish_without_fetching_kernel_row_per_neighbour(
    monkeypatch,
):
    rng = np.random.default_rng(10)
    fetches = []
    fetches_per_polish = []
    kernel_row = DualBlockSolver._kernel_row
    polish = DualBlockSolver._polish

    def polish_spy(solver, centre):
        fetches.clear()
        polish(solver, centre)
        fetches_per_polish.append(len(fetches))

    monkeypatch.setattr("spindlecast.numerics.working_sets._WORKING_SET", 256)
    monkeypatch.setattr(
        DualBlockSolver,
        "_kernel_row",
        lambda *args: fetches.append(1) or kernel_row(*args),
    )
    monkeypatch.setattr(DualBlockSolver, "_polish", polish_spy)
    points = np.floor(rng.exponential([9, 4, 2], (1200, 3)))
    bound = rng.choice([10.0, -10.0, -1e6], len(points))
    coefs = LargeBlockSolver(
        points, 1 / 6, bound, np.zeros(len(points)), np.sign(bound)
    ).solve()
    assert_optimal(points, bound, 1 / 6, coefs)
    assert max(fetches_per_polish) == 1


def test_nearest_within_matches_brute_force_inside_distance_bounds():
    rng = np.random.default_rng(7)
    lattice = rng.integers(0, 12, (5000, 3)) + rng.choice([0, 0, 0, 2.0**47], (5000, 3))
    points = lattice[:3000]
    centres = lattice[3000:]
    bounds = rng.integers(0, 4, 3000) * 1.0
    indices, sq_dists = boxes.nearest_within(points, centres, bounds)
    min_sq_dists = squared_distances(points, centres).min(axis=1)
    assert (
        indices.tolist()
        == np.where(min_sq_dists <= bounds, nearest(points, centres), -1).tolist()
    )
    assert sq_dists.tolist() == np.minimum(min_sq_dists, bounds).tolist()

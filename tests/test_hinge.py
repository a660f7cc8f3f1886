"""Tests for the smoothed hinge loss against its closed-form expressions."""

import numpy as np
import pytest

from spindlecast.numerics.hinge import hinge_sums


def test_batched_hinge_sums_match_closed_form():
    rng = np.random.default_rng(0)
    signed_features = rng.normal(size=(2500, 4))
    sample_weights = rng.random(2500) / 2500
    weights = rng.normal(size=(3, 4))
    widths = np.array([1, 0.1, 0.01])
    signed_features[0], weights[0] = [1, 0, 0, 0], [1, 2, 3, 4]
    rows = hinge_sums(signed_features, sample_weights, weights, widths)
    for row, trial_weights, width in zip(rows, weights, widths, strict=True):
        violation = 1 - signed_features @ trial_weights
        slope = (1 + np.tanh(violation / width / 2)) / 2
        loss = width * sample_weights @ np.logaddexp(0, violation / width)
        duality_gap = sample_weights @ (np.maximum(violation, 0) - slope * violation)
        hessian = (
            signed_features.T * sample_weights * slope * (1 - slope) / width
        ) @ signed_features
        expected = [
            loss,
            duality_gap,
            *(-(sample_weights * slope) @ signed_features),
            *hessian.ravel(),
        ]
        assert row == pytest.approx(expected, abs=1e-10)

"""Test that scoring skips only computations that cannot affect a decision value."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from spindlecast.numerics import geometry
from spindlecast.numerics.arrays import to_vectors
from spindlecast.operators import scoring
from tests.brute_force import squared_distances


def test_skips_kernel_terms_below_intercept_rounding_error(monkeypatch):
    rng = np.random.default_rng(0)
    term_counts = []
    decay = geometry.decay
    monkeypatch.setattr(
        geometry, "decay", lambda x, c: term_counts.append(len(x)) or decay(x, c)
    )
    points, support_vectors = rng.integers(0, [20_000, 5], (2, 1000, 2)).astype(float)
    coefs = rng.normal(size=1000)
    terms = [geometry.sort_support(support_vectors, coefs, 1 / 14)]
    exponents = squared_distances(points, support_vectors) / 14
    decisions = scoring._compute_decisions(to_vectors(points), terms, -0.8)
    assert decisions == pytest.approx(
        np.exp(-exponents) @ coefs - 0.8, rel=0, abs=1e-14
    )
    assert 0 < sum(term_counts) < (exponents < geometry.UNDERFLOW_EXPONENT).sum() / 3


@pytest.mark.parametrize("intercept", [0.0, 1e-310])
def test_tiny_kernel_terms_determine_sign_when_intercept_is_negligible(intercept):
    terms = [geometry.sort_support(np.zeros((100, 1)), np.full(100, -1.0), 1.0)]
    near, far = scoring._compute_decisions(
        to_vectors(np.array([[26.0], [28.0]])), terms, intercept
    )
    assert near < 0 <= far


def assert_partitioned_by_day(df):
    partition_days = {
        tuple(row[:2])
        for row in df.select(F.spark_partition_id(), "as_of", "*").collect()
    }
    partitions, days = map(set, zip(*partition_days))
    assert len(partitions) > 1 and len(partition_days) < len(partitions) + len(days)


@pytest.mark.parametrize("limits", ["configure", "crowded"])
def test_duplicate_vectors_are_scored_once(spark, monkeypatch, request, limits):
    request.getfixturevalue(limits)
    df = spark.range(600).selectExpr(
        "id", "nullif(id % 3, 0) key", "array(id % 5 / 2) features"
    )
    classifiers_df = spark.createDataFrame(
        [(None, 0.5, -0.4, [(1.0, [0.0])]), (1, 0.5, 0.3, [(-1.0, [2.0])])],
        "key long, gamma double, intercept double, "
        "support_vectors array<struct<coef: double, features: array<double>>>",
    )
    score, row_counts = scoring.score_svm, []
    monkeypatch.setattr(
        scoring,
        "score_svm",
        lambda *args: row_counts.append(args[0].count()) or score(*args),
    )
    actual = scoring.score_deduplicated(df, classifiers_df, ["key"]).collect()
    assert sorted(actual) == sorted(score(df, classifiers_df, ["key"]).collect())
    assert row_counts == [15]

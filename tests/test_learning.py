"""Tests for clustering, fitting and scoring on Spark, with one task per group and distributed."""

from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from spindlecast import settings
from spindlecast.errors import ConvergenceError
from spindlecast.operators import svm_blocks
from spindlecast.operators.cells import z_order_key
from spindlecast.operators.linear import fit_linear_svm
from spindlecast.operators.scoring import score_svm
from spindlecast.operators.svm import fit_svm
from spindlecast.workspace import materialize
from tests.brute_force import ExactSvm, group_by
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def classes() -> dict:
    """Return (failed, healthy) feature vectors for groups with very different distributions."""
    rng = np.random.default_rng(3)
    return {
        "overlapping": (rng.integers(3, 16, (90, 2)), rng.integers(0, 11, (400, 2))),
        None: (rng.integers(0, 2**48, (40, 2)), rng.integers(0, 2**48, (110, 2))),
        "only healthy": (np.empty((0, 2)), rng.integers(0, 50, (130, 2))),
        "only failed": (np.ones((3, 2)), np.empty((0, 2))),
        "contradictory": (np.ones((2, 2)), np.ones((5, 2))),
    }


@pytest.fixture(scope="module")
def examples(spark, classes):
    rows = [
        (name, label, point.astype(float).tolist())
        for name, (failed, healthy) in classes.items()
        for label, points in ((1, failed), (0, healthy))
        for point in points
    ]
    return materialize(
        spark.createDataFrame(rows, "name string, label int, features array<double>")
    )


@pytest.mark.parametrize("per_task", [100, 10_000])
def test_fit_matches_exact_svm_for_each_group(examples, classes, configure, per_task):
    configure(settings.SVM_VECTORS_PER_TASK, per_task)
    classifiers_df = fit_svm(examples, ["name"])
    blocks = group_by(classifiers_df.collect(), lambda row: row.name)
    scored = group_by(
        score_svm(examples, classifiers_df, ["name"]).collect(), lambda row: row.name
    )
    for name, (failed, healthy) in classes.items():
        exact_svm = ExactSvm(failed, healthy)
        expected = exact_svm.decide([row.features for row in scored[name]])
        assert [row.decision for row in scored[name]] == pytest.approx(
            expected, abs=0.05
        )
        for block in blocks[name]:
            assert block.intercept == pytest.approx(exact_svm.intercept, abs=0.02)
            assert (block.failed_samples, block.healthy_samples) == (
                len(failed),
                len(healthy),
            )
            assert len(block.support_vectors) <= per_task


def test_non_converging_kernel_fit_raises_and_writes_no_output(
    examples, configure, monkeypatch, tmp_path
):
    configure(settings.SVM_VECTORS_PER_TASK, 100)
    monkeypatch.setattr(svm_blocks, "_PATIENCE", 2)
    monkeypatch.setattr(
        svm_blocks._InterceptSearch, "balance", lambda _, totals: 0 * totals
    )
    with pytest.raises(ConvergenceError):
        fit_svm(examples, ["name"], path=str(tmp_path / "classifiers"))
    assert not (tmp_path / "classifiers").exists()


def test_non_converging_linear_fit_raises(spark, monkeypatch):
    monkeypatch.setattr("spindlecast.operators.linear._STEPS", (0.0,))
    df = spark.range(10, numPartitions=1).selectExpr("int(id > 5) AS label", "id AS x")
    with pytest.raises(ConvergenceError):
        fit_linear_svm(df, ["x"])


def test_fit_does_not_depend_on_partitioning(examples):
    fits = [
        fit_svm(df, ["name"]).sort("name").collect()
        for df in (examples, examples.repartition(7))
    ]
    assert fits[0] == fits[1]


def test_join_scoring_matches_broadcast_scoring(examples, configure, monkeypatch):
    monkeypatch.setattr("spindlecast.operators.cells._BRANCHING", 6)
    classifiers_df = fit_svm(examples.filter("NOT name <=> 'only failed'"), ["name"])
    broadcast_scores = score_svm(examples, classifiers_df, ["name"]).toArrow()
    assert broadcast_scores["prediction"].null_count == 3
    configure(settings.BROADCAST_VECTORS, 0)
    configure(settings.SVM_VECTORS_PER_TASK, 8)
    blocks_expr = (
        "explode(transform(sequence(1, 200, 10), i -> slice(support_vectors, i, 10)))"
    )
    blocks_df = classifiers_df.withColumn("support_vectors", F.expr(blocks_expr))
    assert_same_rows(score_svm(examples, blocks_df, ["name"]), broadcast_scores)


@pytest.mark.parametrize(("labels", "prediction"), [([1, 1], 1), ([0], 0), ([], 0)])
def test_linear_fit_predicts_constant_for_single_class_or_empty_input(
    spark, labels, prediction
):
    df = spark.createDataFrame([(label, 5) for label in labels], "label int, x bigint")
    assert (
        spark.range(1).select(fit_linear_svm(df, ["x"]).prediction()).first()[0]
        == prediction
    )


def test_z_order_keys_are_unaffected_by_mixed_vector_lengths_in_batch(spark):
    features_expr = "array_repeat(double(id), int(3 - id % 3)) AS features"
    df = spark.range(7, numPartitions=1).selectExpr("id", features_expr)
    mixed_keys = dict(df.select("id", z_order_key()).collect())
    for dim in (1, 2, 3):
        same_dim_keys = (
            df.filter(F.size("features") == dim).select("id", z_order_key()).collect()
        )
        assert same_dim_keys and all(
            mixed_keys[row_id] == key for row_id, key in same_dim_keys
        )


def test_scoring_skips_spatial_join_when_each_classifier_fits_in_one_task(
    examples, configure, monkeypatch
):
    classifiers_df = fit_svm(examples.filter("NOT name <=> 'only failed'"), ["name"])
    broadcast_scores = score_svm(examples, classifiers_df, ["name"]).toArrow()
    (max_support_vectors,) = classifiers_df.agg(
        F.max(F.size("support_vectors"))
    ).first()
    configure(settings.BROADCAST_VECTORS, max_support_vectors + 1)
    configure(settings.ROWS_PER_KEY, 2)
    monkeypatch.setattr("spindlecast.operators.scoring._decide_by_join", None)
    assert_same_rows(score_svm(examples, classifiers_df, ["name"]), broadcast_scores)

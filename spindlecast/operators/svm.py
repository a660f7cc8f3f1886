"""Fitting soft-margin Gaussian-kernel SVMs, one per group, all groups in the same jobs.

Equal examples are merged first. That is exact, since a merged example simply has a larger bound on
its coefficient, and it shrinks repetitive telemetry by orders of magnitude. Groups that then fit a
task are solved there, and the others by :mod:`spindlecast.operators.svm_blocks`.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spindlecast.numerics.arrays import in_vector_order, to_matrix, to_vectors
from spindlecast.numerics.boxes import build_kd_tree
from spindlecast.numerics.working_sets import LargeBlockSolver
from spindlecast.operators.cells import (
    MAX_CELL_SIZE,
    assign_cells,
    group_columns,
    group_key,
    split_by_size,
)
from spindlecast.operators.copies import row_weight
from spindlecast.operators.joins import lookup_join
from spindlecast.operators.metrics import sum_where
from spindlecast.operators.svm_blocks import solve_in_blocks
from spindlecast.schema import FAILED
from spindlecast.settings import SVM_VECTORS_PER_TASK
from spindlecast.workspace import materialize

COST = 10.0

_CLASSIFIER_SCHEMA = (
    "gamma double, intercept double, "
    "support_vectors array<struct<coef: double, features: array<double>>>, "
    "failed_samples bigint, healthy_samples bigint"
)


def fit_svm(
    examples: DataFrame,
    by: Sequence[str] = (),
    cost: Column | float = COST,
    gamma: Column | float | None = None,
    path: str | None = None,
) -> DataFrame:
    """Fit one classifier per group, save the classifiers and return them as loaded back.

    ``examples`` has ``label``, ``features`` and optionally ``weight``. ``cost`` and ``gamma`` may
    be columns that are constant within a group; gamma defaults to 1 / number of features. A group
    with one class gets no support vectors and an intercept of +1 or -1, so it predicts that class.

    The result is saved under ``path``, or in scratch space. It has the form that
    :func:`~spindlecast.operators.scoring.score_svm` takes, and also tells how many
    ``failed_samples`` and ``healthy_samples`` each classifier learnt from.
    """
    gamma = 1 / F.size("features") if gamma is None else F.lit(gamma).cast("double")
    signed_cost = F.when(F.col("label") == FAILED, 1.0).otherwise(-1.0) * cost
    weight = row_weight(examples)
    points = materialize(
        examples.groupBy(group_key(by), "features", "label")
        .agg(
            F.sum(weight).alias("weight"),
            (F.sum(weight) * F.max(signed_cost)).alias("bound"),
            F.max(gamma).alias("gamma"),
        )
        .drop("label")
    )
    capacity = SVM_VECTORS_PER_TASK.get(examples.sparkSession)
    small, large = split_by_size(points, capacity)
    schema = StructType(
        [points.schema["group"], *StructType.fromDDL(_CLASSIFIER_SCHEMA)]
    )
    classifiers = small.applyInArrow(_fit_group, schema)
    if large is not None:
        classifiers = classifiers.unionByName(
            _fit_large_groups(large, min(capacity, MAX_CELL_SIZE))
        )
    return materialize(
        classifiers.select(*group_columns(by), "*").drop("group"), path, bulky=True
    )


def _fit_group(points: pa.Table) -> pa.Table:
    points = in_vector_order(points)
    vectors = to_matrix(points["features"])
    gamma = points["gamma"][0].as_py()
    bound = points["bound"].to_numpy()
    weight = points["weight"].to_numpy()
    target = np.sign(bound)
    coef = np.zeros(len(bound))
    if target.min() == target.max():
        intercept = target[0]
    else:
        block = LargeBlockSolver(vectors, gamma, bound, coef, target)
        coef, intercept = block.solve(), block.intercept()
    blocks = [used := np.flatnonzero(coef)]
    if len(used) > MAX_CELL_SIZE:
        blocks = [
            leaf.rows for leaf in build_kd_tree(vectors, MAX_CELL_SIZE, used).leaves()
        ]
    used, ends = np.concatenate(blocks), np.cumsum(
        [0, *map(len, blocks)], dtype=np.int32
    )
    support = pa.StructArray.from_arrays(
        [coef[used], to_vectors(vectors[used])], ["coef", "features"]
    )
    return pa.table(
        {
            "group": points["group"].slice(0, len(blocks)),
            "gamma": [gamma] * len(blocks),
            "intercept": [intercept] * len(blocks),
            "support_vectors": pa.ListArray.from_arrays(ends, support),
            "failed_samples": [weight[bound > 0].sum()] * len(blocks),
            "healthy_samples": [weight[bound < 0].sum()] * len(blocks),
        }
    )


def _fit_large_groups(points: DataFrame, capacity: int) -> DataFrame:
    solved = solve_in_blocks(points, capacity)
    used = F.col("coef") != 0
    groups = solved.groupBy("group").agg(
        F.max("gamma").alias("gamma"),
        F.max("intercept").alias("intercept"),
        sum_where(F.col("bound") > 0, "weight").alias("failed_samples"),
        sum_where(F.col("bound") < 0, "weight").alias("healthy_samples"),
        F.some(used).alias("has_support"),
    )
    support = solved.filter(used).select("group", "coef", "features")
    blocks = (
        assign_cells(support, capacity)
        .groupBy("group", "cell")
        .agg(
            F.sort_array(F.collect_list(F.struct("coef", "features"))).alias(
                "support_vectors"
            )
        )
    )
    lone_classes = groups.filter(~F.col("has_support")).withColumn(
        "support_vectors", F.array()
    )
    fitted = lookup_join(blocks.drop("cell"), groups, ["group"])
    return fitted.unionByName(lone_classes).drop("has_support")

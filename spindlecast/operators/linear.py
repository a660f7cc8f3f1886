"""A linear SVM on standardized features.

The model is fitted by Newton's method on a smoothed hinge loss with a decreasing smoothing width.
Each iteration is one aggregation over the examples, and convergence takes about fifteen. Spark's
``LinearSVC`` has the same objective, but takes hundreds of passes and can stall well above the
minimum.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spindlecast.errors import ConvergenceError
from spindlecast.numerics.hinge import hinge_sums
from spindlecast.operators.partitioning import spread
from spindlecast.operators.scaling import moments, standard_score
from spindlecast.schema import FAILED
from spindlecast.settings import ROWS_PER_KEY
from spindlecast.workspace import materialize

# L2 strength: objective = mean hinge loss + REGULARIZATION / 2 * sum of squared weights.
REGULARIZATION = 0.01

_TOLERANCE = 1e-4

# A fit is considered stalled after this many consecutive passes without improvement.
_PATIENCE = 12

# All these step sizes are evaluated together, so the line search needs no extra pass.
_STEPS = (1.0, 0.5, 0.25, 0.1, 0.02)


@dataclass(frozen=True)
class LinearClassifier:
    """A linear model: ``decision = intercept + sum(weight * (value - mean) / stddev)``."""

    features: Sequence[str]
    means: Sequence[float]
    deviations: Sequence[float]
    weights: Sequence[float]
    intercept: float

    def decision(self) -> Column:
        z_scores = map(
            standard_score, map(F.col, self.features), self.means, self.deviations
        )
        terms = (
            z_score * weight
            for z_score, weight in zip(z_scores, self.weights, strict=True)
        )
        return sum(terms, F.lit(self.intercept))

    def prediction(self) -> Column:
        return (self.decision() >= 0).cast("int")

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the model parameters as one row per feature, each with the shared intercept."""
        params = {"mean": self.means, "stddev": self.deviations, "weight": self.weights}
        table = pa.table(
            {"feature": pa.array(self.features, pa.string())}
            | {name: pa.array(values, pa.float64()) for name, values in params.items()}
        )
        return spark.createDataFrame(table).withColumn(
            "intercept", F.lit(self.intercept)
        )


def fit_linear_svm(
    examples: DataFrame,
    features: Sequence[str],
    balanced: bool = False,
    regularization: float = REGULARIZATION,
) -> LinearClassifier:
    """Fit a linear SVM on rows with a ``label`` and the ``features`` columns.

    If ``balanced``, both classes get equal total weight. If either class is absent, the classifier
    has no features and always predicts the observed class, or healthy for empty input. The examples
    are scanned twice. Raises :class:`ConvergenceError` if the fit stalls before converging.
    """
    is_failed = F.col("label") == FAILED
    n_failed, n_healthy, means, stddevs = examples.agg(
        F.count_if(is_failed), F.count_if(~is_failed), *moments(features)
    ).first()
    if not n_failed or not n_healthy:
        return LinearClassifier((), (), (), (), 1.0 if n_failed else -1.0)

    class_weights = (
        (0.5 / n_failed, 0.5 / n_healthy)
        if balanced
        else (1 / (n_failed + n_healthy),) * 2
    )
    scales = np.array([1 / stddev if stddev else 0.0 for stddev in stddevs])

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, *values = (column.to_numpy() for column in batch.columns)
            z_scores = (np.column_stack(values) - means) * scales
            targets = np.where(labels == FAILED, 1.0, -1.0)[:, None]
            signed = np.hstack([z_scores * targets, targets])
            sample_weights = np.where(labels == FAILED, *class_weights)
            yield pa.record_batch(
                {"signed": [signed.tobytes()], "shares": [sample_weights.tobytes()]}
            )

    df = examples.select("label", *features)
    spark = examples.sparkSession
    # Only repartition mid-sized inputs: smaller ones fit one task, larger ones already use all cores.
    if (
        1
        < (n_failed + n_healthy) / ROWS_PER_KEY.get(spark)
        < spark.sparkContext.defaultParallelism
    ):
        df = spread(df)
    matrices = materialize(
        df.mapInArrow(pack_batches, "signed binary, shares binary"), bulky=True
    )
    penalty = np.append(np.full(len(features), regularization), 0.0)
    *weights, intercept = _Objective(matrices, penalty).minimize()
    return LinearClassifier(features, means, stddevs, weights, intercept)


@dataclass(frozen=True)
class _ObjectiveEvaluation:
    """The smoothed objective value and Newton step at the given weights."""

    weights: np.ndarray
    width: float
    value: float
    gap: float
    direction: np.ndarray
    decrement: float


@dataclass(frozen=True)
class _Objective:
    """The loss over examples, pre-packed into ``matrices`` to avoid converting rows on each pass."""

    matrices: DataFrame
    penalty: np.ndarray

    def minimize(self) -> list[float]:
        (best,) = self._probe([(np.zeros(len(self.penalty)), 1.0)])
        step_scale, stalled_passes = 1.0, 0
        while not (suboptimality := best.decrement + best.gap) < _TOLERANCE:
            if stalled_passes == _PATIENCE:
                raise ConvergenceError(
                    f"the linear fit stalled {suboptimality:.3g} above the minimum"
                )
            candidates = [
                best.weights + step_scale * step * best.direction for step in _STEPS
            ]
            evaluations = self._probe(
                list(product(candidates, [best.width, best.width / 4]))
            )
            same_width, narrower = min(
                batched(evaluations, 2), key=lambda pair: pair[0].value
            )
            stalled_passes = (
                0 if same_width.value < best.value - 1e-12 else stalled_passes + 1
            )
            if same_width.value > best.value + 1e-12:
                step_scale *= _STEPS[-1] / 2
            else:
                # Reduce the width once the smoothing error exceeds the gain left at this width.
                best, step_scale = (
                    narrower if same_width.decrement < same_width.gap else same_width
                ), 1.0
        return best.weights.tolist()

    def _probe(
        self, trials: Sequence[tuple[np.ndarray, float]]
    ) -> list[_ObjectiveEvaluation]:
        """Evaluate all (weights, smoothing width) pairs in one pass over the examples."""
        weights, widths = map(np.array, zip(*trials, strict=True))

        def compute_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for matrix in (row for batch in batches for row in batch.to_pylist()):
                sample_weights = np.frombuffer(matrix["shares"])
                signed = np.frombuffer(matrix["signed"]).reshape(
                    len(sample_weights), -1
                )
                sums = hinge_sums(signed, sample_weights, weights, widths).ravel()
                yield pa.record_batch({"slot": np.arange(len(sums)), "part": sums})

        partial_sums = self.matrices.mapInArrow(
            compute_partial_sums, "slot bigint, part double"
        )
        totals = (
            partial_sums.groupBy("slot")
            .agg(F.sum("part").alias("total"))
            .toArrow()
            .sort_by("slot")
        )
        per_trial = totals["total"].to_numpy().reshape(len(trials), -1)
        return [
            self._newton(*trial, sums)
            for trial, sums in zip(trials, per_trial, strict=True)
        ]

    def _newton(
        self, weights: np.ndarray, width: float, sums: np.ndarray
    ) -> _ObjectiveEvaluation:
        (loss, gap), gradient, hessian = np.split(sums, [2, 2 + len(weights)])
        gradient = gradient + self.penalty * weights
        hessian = hessian.reshape(len(weights), -1) + np.diag(self.penalty + 1e-9)
        direction = -np.linalg.solve(hessian, gradient)
        value = loss + self.penalty @ np.square(weights) / 2
        return _ObjectiveEvaluation(
            weights, width, value, gap, direction, -gradient @ direction
        )

"""Detection and false alarm metrics. Rows are weighted by ``weight`` if present, otherwise by 1."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spindlecast.operators.copies import row_weight
from spindlecast.schema import FAILED, HEALTHY

COUNTS = ("tp", "positives", "fp", "negatives")


def sum_where(condition: Column, value: Column | str) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if there are none."""
    value = F.col(value) if isinstance(value, str) else value
    return F.coalesce(F.sum(F.when(condition, value)), F.lit(0))


def confusion_aggregates(
    record_count: Column | str, alarm_count: Column | str
) -> list[Column]:
    """Build the :data:`COUNTS` aggregates for labelled rows that hold record and alarm counts."""
    is_failed = F.col("label") == FAILED
    is_healthy = F.col("label") == HEALTHY
    return [
        sum_where(is_failed, alarm_count).alias("tp"),
        sum_where(is_failed, record_count).alias("positives"),
        sum_where(is_healthy, alarm_count).alias("fp"),
        sum_where(is_healthy, record_count).alias("negatives"),
    ]


def confusion_counts(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the :data:`COUNTS` per group from rows with ``label`` and ``prediction``.

    ``positives`` and ``negatives`` count the failed and healthy records; ``tp`` and ``fp`` count
    how many of each were predicted to fail.
    """
    weight = row_weight(scored)
    return scored.groupBy(*by).agg(
        *confusion_aggregates(weight, weight * F.col("prediction"))
    )


def sum_confusion_counts(
    counts: DataFrame, by: Sequence[str] = (), extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Sum ``extra_cols`` and the :data:`COUNTS` per group. Ungrouped empty input yields zeros."""
    totals = [
        F.coalesce(F.sum(column), F.lit(0)).alias(column)
        for column in (*extra_cols, *COUNTS)
    ]
    return counts.groupBy(*by).agg(*totals)


def percentage(numerator: Column, denominator: Column) -> Column:
    """Return ``100 * numerator / denominator``, or 0 if ``denominator`` is 0."""
    return F.coalesce(F.try_divide(100.0 * numerator, denominator), F.lit(0.0))


def add_detection_rates(counts: DataFrame) -> DataFrame:
    """Add ``detection_pct`` and ``false_alarm_pct``, computed from the :data:`COUNTS`."""
    return counts.select(
        "*",
        percentage(F.col("tp"), F.col("positives")).alias("detection_pct"),
        percentage(F.col("fp"), F.col("negatives")).alias("false_alarm_pct"),
    )


def tradeoff_curve(
    scored: DataFrame, steps: int = 16, steps_per_unit: int = 8
) -> DataFrame:
    """Compute the ROC curve: counts and rates at each ``threshold`` of ``step / steps_per_unit``.

    ``step`` ranges from ``-steps`` to ``steps``. Rows are first binned by the highest step their
    ``decision`` reaches, so the whole curve takes one pass.
    """
    scaled_decision = F.col("decision") * steps_per_unit
    clamped = F.greatest(F.least(scaled_decision, F.lit(steps)), F.lit(-steps - 1))
    bins = scored.groupBy("label", F.floor(clamped).alias("reached")).agg(
        F.sum(row_weight(scored)).alias("weight")
    )
    # A zero-weight bin keeps every step in the result when the input is empty.
    empty_bin = scored.sparkSession.range(1).select(F.col("id").alias("weight"))
    predictions = (
        bins.unionByName(empty_bin, allowMissingColumns=True)
        .withColumn("step", F.explode(F.sequence(F.lit(-steps), F.lit(steps))))
        .withColumn("threshold", F.col("step") / steps_per_unit)
        .withColumn("prediction", (F.col("reached") >= F.col("step")).cast("int"))
    )
    return add_detection_rates(confusion_counts(predictions, ["step", "threshold"]))

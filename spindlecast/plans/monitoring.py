"""Backtest the saved per-model classifiers on the fleet's historical readings.

Scoring needs no shuffle. Labels are joined only for the few drives that ever set a failure flag.
"""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindlecast.functions.vectors import vector
from spindlecast.operators.drives import failed_drives, join_drive_readings
from spindlecast.operators.joins import lookup_join
from spindlecast.operators.labels import filter_labelled, with_forward_label
from spindlecast.operators.metrics import (
    confusion_counts,
    add_detection_rates,
    sum_confusion_counts,
    tradeoff_curve,
)
from spindlecast.operators.prepare import build_dated_feature_table
from spindlecast.operators.scoring import Scorer
from spindlecast.operators.windows import WEEK
from spindlecast.schema import (
    DRIVE,
    ERROR_FEATURES,
    FAILED,
    HEALTHY,
    Features,
    feature_columns,
)
from spindlecast.workspace import materialize


class Monitor:
    """Evaluate ``classifiers`` that are keyed by hardware model and trained on ``features``.

    An alarm is a reading with a failure prediction. Reports exclude models without a classifier.
    """

    def __init__(
        self,
        classifiers: DataFrame,
        features: Features = ERROR_FEATURES,
        horizon: int = WEEK,
    ):
        self.classifiers = classifiers
        self.features = feature_columns(features)
        self.horizon = horizon

    @cached_property
    def _scorer(self) -> Scorer:
        return Scorer(self.classifiers, ["model"])

    def score(self, readings: DataFrame) -> DataFrame:
        """Add ``decision`` and ``prediction``, which are null for models without a classifier."""
        vectors_df = readings.fillna(0, list(self.features)).select(
            "*", vector(self.features)
        )
        return self._scorer.score(vectors_df).drop("features")

    def covered(self, readings: DataFrame) -> DataFrame:
        """Return the feature table of dated readings for models that have a classifier."""
        models = self.classifiers.select("model").distinct()
        return lookup_join(
            build_dated_feature_table(readings, self.features),
            models,
            ["model"],
            "left_semi",
        )

    def _judged(self, readings: DataFrame) -> DataFrame:
        return self.score(with_forward_label(self.covered(readings), self.horizon))

    def rates_by_model(self, readings: DataFrame) -> DataFrame:
        """Compute record-level confusion counts and rates per model and overall (see ``scope``)."""
        model_counts = materialize(confusion_counts(self._judged(readings), ["model"]))
        total_counts = sum_confusion_counts(model_counts).withColumn(
            "scope", F.lit("total")
        )
        model_counts = model_counts.select(F.lit("model").alias("scope"), "*")
        return add_detection_rates(
            model_counts.unionByName(total_counts, allowMissingColumns=True)
        )

    def threshold_curve(self, readings: DataFrame) -> DataFrame:
        """Compute confusion counts and rates for decision thresholds from -2 to 2."""
        return tradeoff_curve(self._judged(readings))

    def drive_detection(self, readings: DataFrame) -> DataFrame:
        """Count failures detected within the horizon and healthy drives with alarms, per model."""
        features_df = self.covered(readings)
        scored_df = self.score(
            lookup_join(features_df, failed_drives(features_df), DRIVE)
        )
        is_alarm = F.col("prediction") == FAILED
        within_horizon = F.datediff("failure_date", "reading_date").between(
            0, self.horizon
        )
        drives = scored_df.groupBy(*DRIVE).agg(
            F.max("failure").alias("label"),
            F.some(is_alarm).alias("alarmed"),
            F.some(is_alarm & within_horizon).alias("caught"),
        )
        is_failed = F.col("label") == FAILED
        is_healthy = F.col("label") == HEALTHY
        return (
            filter_labelled(drives)
            .groupBy("model")
            .agg(
                F.count_if(is_failed).alias("failed_drives"),
                F.count_if(is_failed & F.col("caught")).alias("caught_drives"),
                F.count_if(is_healthy).alias("healthy_drives"),
                F.count_if(is_healthy & F.col("alarmed")).alias("false_alarm_drives"),
            )
        )

    def lead_times(self, readings: DataFrame) -> DataFrame:
        """Return each failed drive's first alarm, lead time and alarm-day count up to failure."""
        features_df = self.covered(readings)
        reading_date = F.col("reading_date")
        failure_history = join_drive_readings(
            features_df, failed_drives(features_df)
        ).filter(reading_date <= F.col("failure_date"))
        alarm_date = F.when(F.col("prediction") == FAILED, reading_date)
        return (
            self.score(failure_history)
            .groupBy(*DRIVE, "failure_date")
            .agg(
                F.min(alarm_date).alias("first_alarm_date"),
                F.datediff("failure_date", F.min(alarm_date)).alias("lead_days"),
                F.count_distinct(alarm_date).alias("alarm_days"),
            )
        )

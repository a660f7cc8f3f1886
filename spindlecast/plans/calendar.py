"""Backtest diagnostics: eligible dates, class balance and label censoring."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spindlecast.functions.draws import SEED
from spindlecast.operators.joins import lookup_join
from spindlecast.operators.labels import (
    drive_days,
    flagged_drives,
    forward_labels,
    trailing_labels,
)
from spindlecast.operators.metrics import sum_where
from spindlecast.operators.partitioning import spread
from spindlecast.operators.prepare import build_dated_feature_table
from spindlecast.operators.sampling import sample_fraction
from spindlecast.operators.windows import (
    WEEK,
    latest_day,
    observed_days,
    offset_date_literal,
    explode_as_of_dates,
    explode_trailing_windows,
)
from spindlecast.schema import DRIVE, DRIVE_DAY_KEY, FAILED, HEALTHY


def window_sizes(readings: DataFrame, days: int = WEEK) -> DataFrame:
    """Count rows on each observed date and in its trailing and forward windows.

    A date is ``eligible`` for evaluation if its trailing window is non-empty.
    """
    daily_counts = build_dated_feature_table(readings).groupBy("reading_date").count()
    day, as_of = F.col("reading_date"), F.col("as_of")
    return (
        explode_as_of_dates(daily_counts, -days, days)
        .groupBy("as_of")
        .agg(
            sum_where(day == as_of, "count").alias("day_rows"),
            sum_where(day < as_of, "count").alias("trailing_rows"),
            sum_where(day >= as_of, "count").alias("forward_rows"),
        )
        .filter(F.col("day_rows") > 0)
        .withColumn("eligible", F.col("trailing_rows") > 0)
    )


def daily_class_counts(readings: DataFrame, days: int = WEEK) -> DataFrame:
    """Return class counts for each eligible date's training window and for the date itself."""
    history = spread(drive_days(build_dated_feature_table(readings)), *DRIVE)
    is_failed = F.col("label") == FAILED
    is_healthy = F.col("label") == HEALTHY
    training_counts = (
        trailing_labels(history, days)
        .groupBy("as_of")
        .agg(
            F.count_if(is_failed).alias("failed_drives"),
            F.count_if(is_healthy).alias("healthy_drives"),
            sum_where(is_failed, "window_rows").alias("failed_rows"),
            sum_where(is_healthy, "window_rows").alias("healthy_rows"),
        )
    )
    scoring_counts = (
        forward_labels(history, days)
        .groupBy(F.col("reading_date").alias("as_of"))
        .agg(
            sum_where(is_failed, "readings").alias("positives"),
            sum_where(is_healthy, "readings").alias("negatives"),
        )
    )
    return training_counts.join(scoring_counts, "as_of")


def censored_labels(readings: DataFrame, horizon: int = WEEK) -> DataFrame:
    """Count ``confirmed`` and right-censored healthy labels per date.

    A label is censored if its horizon extends past the end of the data (``past_end``), or if the
    drive stopped reporting before the horizon ended (``vanished``).
    """
    history = forward_labels(drive_days(build_dated_feature_table(readings)), horizon)
    last_seen = F.max("reading_date").over(Window.partitionBy(*DRIVE))
    history = history.withColumn("last_seen", last_seen)
    is_healthy = F.col("label") == HEALTHY
    horizon_end = F.date_add("reading_date", horizon)
    past_data_end = horizon_end > offset_date_literal(latest_day(readings), 0)
    past_last_seen = horizon_end > F.col("last_seen")
    return history.groupBy(F.col("reading_date").alias("as_of")).agg(
        sum_where(is_healthy, "readings").alias("negatives"),
        sum_where(is_healthy & past_data_end, "readings").alias("past_end"),
        sum_where(is_healthy & ~past_data_end & past_last_seen, "readings").alias(
            "vanished"
        ),
        sum_where(is_healthy & ~past_data_end & ~past_last_seen, "readings").alias(
            "confirmed"
        ),
    )


def sample_failed_rows(
    readings: DataFrame,
    keep_pcts: Sequence[int] = (100,),
    days: int = WEEK,
    seed: int = SEED,
) -> DataFrame:
    """Return each date's failed training rows and whether each is ``kept`` at each ``keep_pct``."""
    feature_table = build_dated_feature_table(readings)
    history = drive_days(
        lookup_join(feature_table, flagged_drives(feature_table), DRIVE, "left_semi")
    )
    label = F.max("failure").over(Window.partitionBy(*DRIVE, "as_of"))
    candidates = (
        explode_trailing_windows(history, days, observed_days(readings))
        .withColumn("label", label)
        .filter(F.col("label") == FAILED)
        .select(
            F.explode(F.lit(list(keep_pcts))).alias("keep_pct"),
            "as_of",
            *DRIVE_DAY_KEY,
            F.col("readings").alias("weight"),
        )
    )
    return sample_fraction(candidates, F.col("keep_pct") / 100, seed)

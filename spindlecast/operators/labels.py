"""Time-based labels: whether a drive failed in the past week or will fail in the next.

Labels are computed on one row per drive and date, so the size of a window partition is bounded by
the number of calendar days, however many readings a drive has.
"""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spindlecast.operators.joins import lookup_join
from spindlecast.operators.partitioning import spread
from spindlecast.operators.windows import WEEK, explode_trailing_windows
from spindlecast.schema import DRIVE, DRIVE_DAY_KEY, FAILED, HEALTHY


def drive_days(readings: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate by drive and date: max ``failure``, a ``readings`` count and any ``aggregates``."""
    return readings.groupBy(*DRIVE_DAY_KEY).agg(
        F.max("failure").alias("failure"), F.count("*").alias("readings"), *aggregates
    )


def flagged_drives(readings: DataFrame) -> DataFrame:
    """Return the drives with any nonzero failure flag. All others are healthy in every window."""
    return readings.filter(F.col("failure") != 0).select(*DRIVE).distinct()


def failure_within_horizon(horizon: int = WEEK, flag_col: str = "failure") -> Column:
    """Return the drive's max ``flag_col`` from the row's date through ``horizon`` days later."""
    drive_window = Window.partitionBy(*DRIVE).orderBy(F.unix_date("reading_date"))
    return F.max(flag_col).over(drive_window.rangeBetween(0, horizon))


def forward_labels(daily_df: DataFrame, horizon: int = WEEK) -> DataFrame:
    """Add the ground truth ``label`` to the result of :func:`drive_days`."""
    return daily_df.withColumn("label", failure_within_horizon(horizon))


def trailing_labels(
    daily_df: DataFrame,
    window_days: int = WEEK,
    calendar: Collection[date] | None = None,
) -> DataFrame:
    """Aggregate drive days to a training ``label`` and ``window_rows`` per drive and ``as_of``."""
    # Repartition by drive first so that the exploded window rows are not shuffled.
    windows = explode_trailing_windows(spread(daily_df, *DRIVE), window_days, calendar)
    return windows.groupBy("as_of", *DRIVE).agg(
        F.sum("readings").alias("window_rows"), F.max("failure").alias("label")
    )


def filter_labelled(df: DataFrame) -> DataFrame:
    """Drop the rows whose ``label`` is neither failed nor healthy."""
    return df.filter(F.col("label").isin(HEALTHY, FAILED))


def attach_labels(df: DataFrame, labels: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join ``label`` onto each row by ``keys``.

    Keys missing from ``labels`` default to healthy, so only the rare non-healthy labels are joined.
    """
    non_healthy = labels.filter(F.col("label") != HEALTHY).select(*keys, "label")
    return lookup_join(df, non_healthy, keys).fillna(HEALTHY, "label")


def with_forward_label(readings: DataFrame, horizon: int = WEEK) -> DataFrame:
    """Label each dated reading by whether its drive fails that day or within ``horizon`` days."""
    flags = readings.select(*DRIVE_DAY_KEY, "failure")
    daily_df = drive_days(lookup_join(flags, flagged_drives(flags), DRIVE, "left_semi"))
    return filter_labelled(
        attach_labels(readings, forward_labels(daily_df, horizon), DRIVE_DAY_KEY)
    )

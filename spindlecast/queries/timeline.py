"""Time-series queries on readings: drive histories, deltas, date windows and their labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindlecast.functions.vectors import vector
from spindlecast.operators.drives import failed_drives, join_drive_readings
from spindlecast.operators.history import add_deltas, number_history
from spindlecast.operators.labels import (
    drive_days,
    filter_labelled,
    trailing_labels,
    with_forward_label,
)
from spindlecast.operators.prepare import build_dated_feature_table
from spindlecast.operators.windows import WEEK, latest_day, observed_days
from spindlecast.plans.calendar import (
    censored_labels,
    daily_class_counts,
    sample_failed_rows,
    window_sizes,
)
from spindlecast.plans.forecast import scoring_examples_for, training_examples_for
from spindlecast.queries import sql
from spindlecast.schema import DRIVE, DRIVE_DAY_KEY, ERROR_FEATURES, with_delta_columns
from spindlecast.sources.tables import read_readings


def failed_drive_histories(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ordered history of each failed drive, aligned on its failure date."""
    features_df = build_dated_feature_table(
        read_readings(spark, folder), ERROR_FEATURES
    )
    history = number_history(
        join_drive_readings(features_df, failed_drives(features_df)), ERROR_FEATURES
    )
    days_to_failure = F.datediff("failure_date", "reading_date").alias(
        "days_to_failure"
    )
    return history.select(
        *DRIVE,
        "seq",
        "reading_date",
        "failure",
        days_to_failure,
        vector(ERROR_FEATURES),
    )


FAILED_DRIVE_HISTORIES_SQL = f"""
    SELECT {sql.DRIVE_KEY}, seq, reading_date, failure,
           (failure_date - reading_date)::INT AS days_to_failure,
           [{sql.ERROR_COLUMNS}]::DOUBLE[] AS features
    FROM {sql.with_drive_label(sql.with_deltas("drive_readings"))}
    WHERE label = 1"""


def reading_deltas(spark: SparkSession, folder: str) -> DataFrame:
    """Return each drive's ordered history with feature deltas from the previous record."""
    features_df = build_dated_feature_table(
        read_readings(spark, folder), ERROR_FEATURES
    )
    columns = [
        *DRIVE,
        "seq",
        "reading_date",
        "failure",
        *with_delta_columns(ERROR_FEATURES),
    ]
    return add_deltas(features_df, ERROR_FEATURES).select(*columns)


READING_DELTAS_SQL = f"""
    SELECT {sql.DRIVE_KEY}, seq, reading_date, failure, {sql.ERROR_AND_DELTA_COLUMNS}
    FROM {sql.with_deltas("drive_readings")}"""


def backtest_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Return each observed date with its window row counts and backtest eligibility."""
    return window_sizes(read_readings(spark, folder))


BACKTEST_CALENDAR_SQL = f"""
    SELECT as_of,
           count(*) FILTER (reading_date = as_of) AS day_rows,
           count(*) FILTER (reading_date < as_of) AS trailing_rows,
           count(*) FILTER (reading_date >= as_of) AS forward_rows,
           trailing_rows > 0 AS eligible
    FROM {sql.CALENDAR} JOIN drive_readings ON reading_date BETWEEN as_of - 7 AND as_of + 7
    GROUP BY as_of"""


def trailing_week_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Return labelled training vectors from the seven days before the latest date."""
    readings = read_readings(spark, folder)
    return training_examples_for(readings, latest_day(readings))


TRAILING_WEEK_EXAMPLES_SQL = f"""
    WITH day AS (SELECT max(reading_date) AS as_of FROM drive_readings),
    week AS (
        SELECT * FROM {sql.with_deltas("drive_readings")}
        JOIN day ON reading_date BETWEEN as_of - 7 AND as_of - 1)
    SELECT as_of, {sql.DRIVE_KEY}, reading_date, label,
           [{sql.ERROR_AND_DELTA_COLUMNS}]::DOUBLE[] AS features
    FROM {sql.with_drive_label("week")}"""


def day_scoring_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Return test examples for the latest date with a complete seven-day label horizon."""
    readings = read_readings(spark, folder)
    return scoring_examples_for(readings, latest_day(readings, settled_for=WEEK))


DAY_SCORING_EXAMPLES_SQL = f"""
    WITH day AS (
        SELECT max(reading_date) AS as_of FROM drive_readings
        WHERE reading_date <= (SELECT max(reading_date) - 7 FROM drive_readings))
    SELECT as_of, {sql.DRIVE_KEY}, label, [{sql.ERROR_AND_DELTA_COLUMNS}]::DOUBLE[] AS features
    FROM {sql.with_forward_label(sql.with_deltas("drive_readings"))}
    JOIN day ON reading_date = as_of
    WHERE label IN (0, 1)"""


def trailing_window_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the labelled drives in the seven-day training window of every backtest date."""
    features_df = build_dated_feature_table(read_readings(spark, folder))
    return filter_labelled(
        trailing_labels(drive_days(features_df), WEEK, observed_days(features_df))
    )


TRAILING_WINDOW_LABELS_SQL = f"""
    SELECT as_of, {sql.DRIVE_KEY}, count(*) AS window_rows, label
    FROM {sql.training_windows()}
    WHERE label IN (0, 1)
    GROUP BY ALL"""


def forward_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Label each reading by whether its drive fails that day or within the next seven days."""
    features_df = build_dated_feature_table(read_readings(spark, folder))
    return with_forward_label(features_df).select(*DRIVE_DAY_KEY, "failure", "label")


FORWARD_LABELS_SQL = f"""
    SELECT {sql.DRIVE_KEY}, reading_date, failure, label
    FROM {sql.with_forward_label(sql.DATED_READINGS)}
    WHERE label IN (0, 1)"""


def backtest_class_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the training and scoring class counts for each backtest date."""
    return daily_class_counts(read_readings(spark, folder))


BACKTEST_CLASS_COUNTS_SQL = f"""
    WITH training AS (
        SELECT as_of,
               count(DISTINCT ({sql.DRIVE_KEY})) FILTER (label = 1) AS failed_drives,
               count(DISTINCT ({sql.DRIVE_KEY})) FILTER (label = 0) AS healthy_drives,
               count(*) FILTER (label = 1) AS failed_rows,
               count(*) FILTER (label = 0) AS healthy_rows
        FROM {sql.training_windows()}
        GROUP BY as_of),
    scoring AS (
        SELECT reading_date AS as_of,
               count(*) FILTER (label = 1) AS positives,
               count(*) FILTER (label = 0) AS negatives
        FROM {sql.with_forward_label(sql.DATED_READINGS)}
        GROUP BY as_of)
    SELECT * FROM training JOIN scoring USING (as_of)"""


def failed_rows_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return each day's failed-class training rows and which are sampled at 50% and 100%."""
    return sample_failed_rows(read_readings(spark, folder), keep_pcts=(50, 100))


def censored_label_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count each day's confirmed and right-censored healthy labels, by censoring reason."""
    return censored_labels(read_readings(spark, folder))


CENSORED_LABEL_AUDIT_SQL = f"""
    WITH judged AS (
        SELECT reading_date, label,
               CASE WHEN reading_date + 7 > max(reading_date) OVER () THEN 'past_end'
                    WHEN reading_date + 7 > max(reading_date) OVER (PARTITION BY {sql.DRIVE_KEY})
                        THEN 'vanished'
                    ELSE 'confirmed' END AS standing
        FROM {sql.with_forward_label(sql.DATED_READINGS)})
    SELECT reading_date AS as_of,
           count(*) FILTER (label = 0) AS negatives,
           count(*) FILTER (label = 0 AND standing = 'past_end') AS past_end,
           count(*) FILTER (label = 0 AND standing = 'vanished') AS vanished,
           count(*) FILTER (label = 0 AND standing = 'confirmed') AS confirmed
    FROM judged
    GROUP BY as_of"""

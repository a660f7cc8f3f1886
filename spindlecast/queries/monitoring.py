"""Queries that backtest the saved per-model classifiers on the fleet's historical readings."""

from pyspark.sql import DataFrame, SparkSession

from spindlecast.plans.monitoring import Monitor
from spindlecast.queries import sql
from spindlecast.schema import DRIVE_DAY_KEY
from spindlecast.sources.tables import read_readings, read_table


def load_monitor(spark: SparkSession, folder: str) -> Monitor:
    """Create a ``Monitor`` from the folder's ``model_classifiers`` table."""
    return Monitor(read_table(spark, folder, "model_classifiers"))


def stored_classifier_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each reading with the saved classifier for its hardware model."""
    scored_df = load_monitor(spark, folder).score(read_readings(spark, folder))
    return scored_df.select(*DRIVE_DAY_KEY, "decision", "prediction")


STORED_CLASSIFIER_SCORES_SQL = f"""
    SELECT {sql.DRIVE_KEY}, reading_date, {sql.decision(sql.ERROR_COLUMNS)} AS decision,
           (decision >= 0)::INT AS prediction
    FROM {sql.READINGS} LEFT JOIN model_classifiers USING (model)"""


def detection_rates_by_model(spark: SparkSession, folder: str) -> DataFrame:
    """Compute record-level detection and false alarm rates per hardware model and overall."""
    return load_monitor(spark, folder).rates_by_model(read_readings(spark, folder))


DETECTION_RATES_BY_MODEL_SQL = f"""
    SELECT CASE grouping(model) WHEN 0 THEN 'model' ELSE 'total' END AS scope, model,
           {sql.outcome_counts("decision >= 0")}, {sql.RATES}
    FROM {sql.with_forward_label(sql.SCORED_READINGS)}
    WHERE label IN (0, 1)
    GROUP BY ROLLUP (model)"""


def threshold_tradeoff_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute detection and false alarm rates across decision thresholds (the ROC curve)."""
    return load_monitor(spark, folder).threshold_curve(read_readings(spark, folder))


THRESHOLD_TRADEOFF_CURVE_SQL = f"""
    SELECT step::INT AS step, step / 8 AS threshold,
           {sql.outcome_counts("decision >= steps.step / 8")}, {sql.RATES}
    FROM range(-16, 17) steps(step) LEFT JOIN {sql.with_forward_label(sql.SCORED_READINGS)} ON true
    GROUP BY steps.step"""


def drive_level_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Count detected drive failures and healthy drives with false alarms, per model."""
    return load_monitor(spark, folder).drive_detection(read_readings(spark, folder))


DRIVE_LEVEL_DETECTION_SQL = f"""
    WITH drives AS (
        SELECT {sql.DRIVE_KEY}, label, bool_or(decision >= 0) AS alarmed,
               bool_or(decision >= 0 AND failure_date - reading_date BETWEEN 0 AND 7) AS caught
        FROM {sql.with_drive_label(sql.SCORED_READINGS)}
        GROUP BY ALL)
    SELECT model,
           count(*) FILTER (label = 1) AS failed_drives,
           count(*) FILTER (label = 1 AND caught) AS caught_drives,
           count(*) FILTER (label = 0) AS healthy_drives,
           count(*) FILTER (label = 0 AND alarmed) AS false_alarm_drives
    FROM drives
    GROUP BY model"""


def warning_lead_times(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the lead time in days from first alarm to failure for each failed drive."""
    return load_monitor(spark, folder).lead_times(read_readings(spark, folder))


WARNING_LEAD_TIMES_SQL = f"""
    SELECT {sql.DRIVE_KEY}, failure_date,
           min(reading_date) FILTER (decision >= 0) AS first_alarm_date,
           (failure_date - first_alarm_date)::INT AS lead_days,
           count(DISTINCT reading_date) FILTER (decision >= 0) AS alarm_days
    FROM {sql.with_drive_label(sql.SCORED_READINGS)}
    WHERE label = 1 AND reading_date <= failure_date
    GROUP BY {sql.DRIVE_KEY}, failure_date"""

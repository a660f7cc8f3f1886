"""Queries for fleet statistics and data quality audits."""

from pyspark.sql import DataFrame, SparkSession

from spindlecast.plans.audits import (
    attribute_quantiles,
    failure_rates,
    profile_attributes,
    reading_quality,
    window_drive_counts,
)
from spindlecast.queries import sql
from spindlecast.schema import SMART_COLUMNS
from spindlecast.sources.tables import read_readings, read_table


def model_failure_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute fleet size, failure count and annualized failure rate per hardware model."""
    return failure_rates(
        read_readings(spark, folder), read_table(spark, folder, "drive_models")
    )


MODEL_FAILURE_RATES_SQL = f"""
    WITH drives AS (
        SELECT {sql.DRIVE_KEY}, max(failure) AS label, count(DISTINCT reading_date) AS days
        FROM drive_readings
        GROUP BY ALL)
    SELECT model, maker, count(*) AS drives, count(*) FILTER (label = 1) AS failed_drives,
           sum(days)::BIGINT AS drive_days,
           coalesce(100e0 * 365 * failed_drives / nullif(drive_days, 0), 0) AS annual_failure_pct
    FROM drives LEFT JOIN drive_models USING (model)
    GROUP BY model, maker"""


def reading_quality_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count data quality issues per model.

    Covers null keys, null or invalid failure flags, duplicates, date gaps, serial numbers shared
    across models, and post-failure readings.
    """
    return reading_quality(read_readings(spark, folder))


READING_QUALITY_AUDIT_SQL = f"""
    WITH placed AS (
        SELECT *,
               min(reading_date) FILTER (failure = 1) OVER drive AS failure_date,
               lag(reading_date) OVER (drive ORDER BY reading_date) AS previous_date,
               count(DISTINCT [model]) OVER (PARTITION BY serial_number) AS models
        FROM drive_readings
        WINDOW drive AS (PARTITION BY {sql.DRIVE_KEY}))
    SELECT model, count(*) AS readings,
           count(*) FILTER (reading_date IS NULL) AS undated,
           count(*) FILTER (serial_number IS NULL) AS no_serial,
           count(*) FILTER (failure IS NULL) AS no_flag,
           count(*) FILTER (failure NOT IN (0, 1)) AS bad_flag,
           count(*) FILTER (reading_date > failure_date) AS after_failure,
           count(*) FILTER (reading_date = previous_date) AS surplus_rows,
           count(*) FILTER (reading_date > previous_date + 1) AS gaps,
           count(DISTINCT serial_number) FILTER (models > 1) AS shared_serials
    FROM placed
    GROUP BY model"""


def attribute_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each attribute for failed and healthy drives, per hardware model."""
    return profile_attributes(read_readings(spark, folder))


ATTRIBUTE_PROFILE_SQL = f"""
    SELECT model, label, feature, count(v) AS filled, count(*) - count(v) AS missing,
           min(v) AS min_value, max(v) AS max_value, avg(v) AS mean,
           CASE WHEN min_value = max_value THEN 0 ELSE stddev_pop(v) END AS stddev
    FROM {sql.with_drive_label("drive_readings")}
    UNPIVOT INCLUDE NULLS (v FOR feature IN ({", ".join(SMART_COLUMNS)}))
    GROUP BY model, label, feature"""


def approx_attribute_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and tail quantiles of each holdout feature, by model and label."""
    return attribute_quantiles(read_readings(spark, folder))


def approx_window_drive_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct drive count per model in each one-week training window."""
    return window_drive_counts(read_readings(spark, folder))

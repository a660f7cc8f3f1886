"""Queries for the predictive power and distribution drift of SMART attributes."""

from pyspark.sql import DataFrame, SparkSession

from spindlecast.plans.attributes import measure_drift, rank_attributes
from spindlecast.queries import sql
from spindlecast.schema import SMART_COLUMNS, with_delta_columns
from spindlecast.sources.tables import read_readings


def attribute_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank attributes and their deltas by univariate predictive power for failure within a week."""
    return rank_attributes(read_readings(spark, folder))


ATTRIBUTE_RANKING_SQL = f"""
    WITH cells AS (
        UNPIVOT {sql.with_forward_label(sql.with_deltas("drive_readings", SMART_COLUMNS))}
        ON {", ".join(with_delta_columns(SMART_COLUMNS))} INTO NAME feature VALUE amount),
    scoped AS (
        SELECT 'model' AS scope, model, feature, amount, label FROM cells
        UNION ALL SELECT 'total', NULL, feature, amount, label FROM cells),
    ranked AS (
        SELECT *, (rank() OVER by_amount + count(*) OVER by_amount)::HUGEINT AS twice_rank
        FROM scoped WHERE label IN (0, 1)
        WINDOW by_amount AS (PARTITION BY scope, model, feature ORDER BY amount)),
    summed AS (
        SELECT scope, model, feature,
               count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives,
               sum(twice_rank * label) - positives * (positives + 1) AS twice_won
        FROM ranked GROUP BY scope, model, feature)
    SELECT scope, model, feature, positives, negatives,
           twice_won / (2 * positives * negatives) AS auc,
           (row_number() OVER (
               PARTITION BY scope, model
               ORDER BY abs(twice_won - positives * negatives) DESC, feature))::INT AS place
    FROM summed WHERE positives > 0 AND negatives > 0"""


def attribute_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each attribute's daily drift from the preceding training week, per model."""
    return measure_drift(read_readings(spark, folder))


ATTRIBUTE_DRIFT_SQL = f"""
    WITH cells AS (
        SELECT as_of, model, feature, amount, reading_date = as_of AS today
        FROM (UNPIVOT {sql.DATED_READINGS} ON {", ".join(SMART_COLUMNS)} INTO NAME feature VALUE amount)
        JOIN {sql.CALENDAR} ON reading_date BETWEEN as_of - 7 AND as_of),
    compared AS (
        SELECT *,
               sum(today::INT) OVER so_far / sum(today::INT) OVER whole
                   - sum(1 - today::INT) OVER so_far / sum(1 - today::INT) OVER whole AS gap,
               amount NOT BETWEEN min(amount) FILTER (NOT today) OVER whole
                   AND max(amount) FILTER (NOT today) OVER whole AS outside
        FROM cells
        WINDOW whole AS (PARTITION BY as_of, model, feature),
               so_far AS (PARTITION BY as_of, model, feature ORDER BY amount))
    SELECT as_of, model, feature,
           count(*) FILTER (today) AS day_rows, count(*) FILTER (NOT today) AS window_rows,
           max(abs(gap)) AS distance, count(*) FILTER (outside) AS outside_rows
    FROM compared
    GROUP BY as_of, model, feature
    HAVING day_rows > 0 AND window_rows > 0"""

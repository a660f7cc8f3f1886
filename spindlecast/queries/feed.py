"""Queries that apply the feed of new, late-arriving and corrected readings to the stored history."""

from pyspark.sql import DataFrame, SparkSession

from spindlecast.plans.refresh import FeatureStore, ReadingStore, revised_labels
from spindlecast.queries import sql
from spindlecast.schema import READING_TYPES
from spindlecast.sources.tables import read_feed, read_readings
from spindlecast.workspace import scratch_path


def readings_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the feed into the stored readings and return the merged table."""
    store = ReadingStore(spark, scratch_path(spark, "readings"))
    store.build(read_readings(spark, folder))
    store.merge(read_feed(spark, folder), scratch_path(spark, "quarantine"))
    return store.read().drop("received_at")


READINGS_UPSERT_SQL = f"""
    SELECT {", ".join(READING_TYPES)}, NULL::BIGINT AS message_id
    FROM drive_readings ANTI JOIN {sql.LATEST_MESSAGES} USING ({sql.DRIVE_KEY}, reading_date)
    UNION ALL
    SELECT {", ".join(READING_TYPES)}, message_id FROM {sql.LATEST_MESSAGES}"""


def delta_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the feed to the stored features and deltas and return the added and removed rows."""
    store = FeatureStore(spark, scratch_path(spark, "features"))
    store.build(read_readings(spark, folder))
    return store.apply_feed(read_feed(spark, folder))


DELTA_REFRESH_SQL = f"""
    WITH merged AS ({READINGS_UPSERT_SQL}),
    old_rows AS {sql.feature_rows("drive_readings")},
    new_rows AS {sql.feature_rows("merged")}
    SELECT 'added' AS change, * FROM (FROM new_rows EXCEPT ALL FROM old_rows)
    UNION ALL
    SELECT 'removed' AS change, * FROM (FROM old_rows EXCEPT ALL FROM new_rows)"""


def label_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the historical ground-truth labels that change when the feed is applied."""
    return revised_labels(read_readings(spark, folder), read_feed(spark, folder))


LABEL_REVISIONS_SQL = f"""
    WITH merged AS ({READINGS_UPSERT_SQL}),
    old_days AS (
        SELECT DISTINCT {sql.DRIVE_KEY}, reading_date, label AS old_label
        FROM {sql.with_forward_label(sql.DATED_READINGS)}),
    new_days AS (
        SELECT DISTINCT {sql.DRIVE_KEY}, reading_date, label AS new_label
        FROM {sql.with_forward_label(sql.dated_rows("merged"))})
    SELECT * FROM old_days JOIN new_days USING ({sql.DRIVE_KEY}, reading_date)
    WHERE old_label != new_label"""

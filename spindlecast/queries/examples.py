"""Queries that build labelled examples: drive outcomes, splits, samples and feature vectors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindlecast.functions.vectors import vector
from spindlecast.operators.drives import (
    drive_split,
    failed_drives,
    labelled_drives,
    join_drive_readings,
    summarize_drives,
    with_drive_label,
)
from spindlecast.operators.examples import (
    SelectionConfig,
    pack_example_matrices,
    training_examples,
)
from spindlecast.operators.history import latest_records
from spindlecast.operators.prepare import build_feature_table
from spindlecast.plans.holdout import build_holdout_dataset, count_holdout_classes
from spindlecast.queries import sql
from spindlecast.schema import DRIVE, HEALTHY, HOLDOUT_FEATURES
from spindlecast.sources.tables import read_readings
from spindlecast.workspace import scratch_path


def holdout_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Select the keys, failure flag and holdout features, filling numeric nulls with 0."""
    return build_feature_table(read_readings(spark, folder), HOLDOUT_FEATURES)


HOLDOUT_FEATURE_TABLE_SQL = f"""
    SELECT reading_date, {sql.DRIVE_KEY}, failure, {sql.HOLDOUT_COLUMNS} FROM {sql.READINGS}"""


def drive_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each drive's failure outcome, reading count and date range."""
    drives = summarize_drives(read_readings(spark, folder))
    return drives.withColumnRenamed("label", "max_failure").drop("failure_date")


DRIVE_OUTCOMES_SQL = f"""
    SELECT {sql.DRIVE_KEY}, max(failure) AS max_failure,
           CASE max_failure WHEN 1 THEN 'failed' WHEN 0 THEN 'healthy' ELSE 'neither' END
               AS outcome,
           count(*) AS readings, min(reading_date) AS first_date, max(reading_date) AS last_date
    FROM {sql.READINGS}
    GROUP BY {sql.DRIVE_KEY}"""


def drive_train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Assign a 70/30 train/test split at the drive level to prevent data leakage."""
    drives = labelled_drives(read_readings(spark, folder))
    return drives.select(*DRIVE, "label", drive_split().alias("split"))


def failed_drive_last_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest ten records for each failed drive."""
    features_df = holdout_feature_table(spark, folder)
    history_df = join_drive_readings(features_df, failed_drives(features_df))
    latest_df = latest_records(
        history_df, HOLDOUT_FEATURES, SelectionConfig.failed_rows
    )
    return latest_df.select(*DRIVE, "recency", "reading_date", vector(HOLDOUT_FEATURES))


FAILED_DRIVE_LAST_RECORDS_SQL = f"""
    SELECT {sql.DRIVE_KEY},
           row_number() OVER (
               PARTITION BY {sql.DRIVE_KEY} ORDER BY reading_date DESC NULLS LAST, [{sql.HOLDOUT_COLUMNS}] DESC
           )::INT AS recency,
           reading_date, [{sql.HOLDOUT_COLUMNS}]::DOUBLE[] AS features
    FROM {sql.with_drive_label(sql.READINGS)}
    WHERE label = 1
    QUALIFY recency <= 10"""


def healthy_drive_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Sample four random records from each healthy drive."""
    examples = training_examples(holdout_feature_table(spark, folder), HOLDOUT_FEATURES)
    healthy_examples = examples.filter(F.col("label") == HEALTHY).drop("label")
    return healthy_examples.withColumnRenamed("example_no", "draw_no")


def labeled_feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return a feature vector and the drive label for each reading of a labelled drive."""
    labelled_df = with_drive_label(holdout_feature_table(spark, folder))
    return labelled_df.select(
        "model", "serial_number", "reading_date", "label", vector(HOLDOUT_FEATURES)
    )


LABELED_FEATURE_VECTORS_SQL = f"""
    SELECT model, serial_number, reading_date, label, [{sql.HOLDOUT_COLUMNS}]::DOUBLE[] AS features
    FROM {sql.with_drive_label(sql.READINGS)}"""


def holdout_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Write the holdout training and test sets and return each reading's assignment."""
    output_paths = scratch_path(spark, "train"), scratch_path(spark, "test")
    return build_holdout_dataset(read_readings(spark, folder), *output_paths)


def holdout_class_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Report each model's train and test class counts and whether it can be evaluated."""
    return count_holdout_classes(read_readings(spark, folder))


def model_training_matrices(spark: SparkSession, folder: str) -> DataFrame:
    """Pack each model's training examples into label lists and feature matrices, 1,000 per block."""
    examples = training_examples(holdout_feature_table(spark, folder), HOLDOUT_FEATURES)
    return pack_example_matrices(examples, ["model"])

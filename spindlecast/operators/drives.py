"""Drive-level labels, train/test splits and cross-validation folds.

A drive's label is its maximum failure flag: 1 is failed and 0 is healthy. A drive with any other
maximum has an invalid flag and belongs to neither class.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spindlecast.functions.draws import SEED, uniform, uniform_int
from spindlecast.operators.joins import lookup_join
from spindlecast.operators.labels import attach_labels, filter_labelled
from spindlecast.schema import DRIVE, FAILED, HEALTHY

TRAIN = "train"
TEST = "test"
TRAIN_SHARE = 0.7


def summarize_drives(readings: DataFrame) -> DataFrame:
    """Aggregate batch or streaming readings to one row per drive.

    Returns ``label``, ``outcome``, the number of ``readings``, ``first_date``, ``last_date``
    and ``failure_date``, the earliest date with a failure flag of 1.
    """
    label = F.max(F.coalesce("failure", F.lit(0)))
    outcome = F.when(label == FAILED, "failed").when(label == HEALTHY, "healthy")
    return readings.groupBy(*DRIVE).agg(
        label.alias("label"),
        outcome.otherwise("neither").alias("outcome"),
        F.count("*").alias("readings"),
        F.min("reading_date").alias("first_date"),
        F.max("reading_date").alias("last_date"),
        F.min(F.when(F.col("failure") == FAILED, F.col("reading_date"))).alias(
            "failure_date"
        ),
    )


def labelled_drives(readings: DataFrame) -> DataFrame:
    """Return the summaries of drives labelled failed or healthy."""
    return filter_labelled(summarize_drives(readings))


def failed_drives(readings: DataFrame) -> DataFrame:
    """Return the failed drives and their ``failure_date``. Only the few flagged rows are shuffled."""
    drives = summarize_drives(readings.filter(F.col("failure") > 0))
    return drives.filter(F.col("label") == FAILED).select(*DRIVE, "failure_date")


def join_drive_readings(readings: DataFrame, drives: DataFrame) -> DataFrame:
    """Inner join ``readings`` to ``drives`` on the drive key, adding the other ``drives`` columns."""
    return lookup_join(readings, drives, DRIVE, "inner")


def with_drive_label(readings: DataFrame) -> DataFrame:
    """Add each drive's ``label`` to its readings, dropping the readings of unlabelled drives."""
    return filter_labelled(attach_labels(readings, summarize_drives(readings), DRIVE))


def drive_split(train_fraction: float = TRAIN_SHARE, seed: int = SEED) -> Column:
    """Assign ``train`` or ``test`` deterministically from the drive key, so no join is needed."""
    return F.when(uniform("split", seed, DRIVE) < train_fraction, TRAIN).otherwise(TEST)


def drive_fold(num_folds: int, seed: int = SEED) -> Column:
    """Return the drive's zero-based cross-validation fold."""
    return uniform_int(num_folds, "fold", seed, DRIVE).cast("int")

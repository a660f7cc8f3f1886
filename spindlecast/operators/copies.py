"""Deduplicate rows into weighted rows, and expand weighted rows back into duplicates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spindlecast.operators.partitioning import spread

_MAX_LOCAL_COPIES = 16
_MIN_RUN_LENGTH = 4096


def row_weight(df: DataFrame) -> Column:
    """Return the number of records each row represents: ``weight`` if the column exists, else 1."""
    return F.col("weight") if "weight" in df.columns else F.lit(1).cast("bigint")


def collapse_duplicates(df: DataFrame) -> DataFrame:
    """Deduplicate rows, summing the ``weight`` of each row's duplicates."""
    group_cols = [column for column in df.columns if column != "weight"]
    return df.groupBy(*group_cols).agg(F.sum(row_weight(df)).alias("weight"))


def expand_duplicates(df: DataFrame) -> DataFrame:
    """Repeat each row ``weight`` times and number its copies from 1 in ``copy_no``.

    To avoid skew, high-weight rows are first split into chunks that are distributed across tasks.
    """
    weight = F.col("weight")
    first_copy = F.col("first_copy")
    chunk_size = F.greatest(F.ceil(F.sqrt(weight)), F.lit(_MIN_RUN_LENGTH))
    low_weight_rows = df.filter(weight.between(1, _MAX_LOCAL_COPIES)).withColumn(
        "first_copy", F.lit(1)
    )
    high_weight_rows = df.filter(weight > _MAX_LOCAL_COPIES)
    chunks = spread(
        high_weight_rows.withColumn(
            "first_copy", F.explode(F.sequence(F.lit(1), weight, chunk_size))
        )
    )
    copy_no = F.explode(
        F.sequence(first_copy, F.least(weight, first_copy + chunk_size - 1))
    )
    return (
        low_weight_rows.unionByName(chunks)
        .withColumn("copy_no", copy_no)
        .drop("weight", "first_copy")
    )

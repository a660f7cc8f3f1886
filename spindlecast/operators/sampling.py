"""Deterministic sampling in which duplicate rows are sampled independently."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spindlecast.functions.draws import SEED, position_in_sample, uniform
from spindlecast.operators.copies import expand_duplicates
from spindlecast.schema import DRIVE


def sample_rank(k: int, seed: int = SEED) -> Column:
    """Return the 1-based rank in a uniform sample of ``k`` rows per drive, or null if not sampled.

    Requires the ``seq`` and ``key_rows`` columns. For a given seed, the sampled positions depend
    only on the drive and its row count, so each row can be evaluated without another sort.
    """
    return position_in_sample(
        F.col("seq"), k, F.col("key_rows"), "rows of a drive", seed, DRIVE
    )


def sample_fraction(
    weighted_df: DataFrame, fraction: Column | float, seed: int = SEED
) -> DataFrame:
    """Expand distinct weighted rows and flag each copy ``kept`` with probability ``fraction``."""
    expanded_df = expand_duplicates(weighted_df)
    is_sampled = uniform("fraction", seed, expanded_df.columns) < fraction
    return expanded_df.withColumn("kept", is_sampled).drop("copy_no")

"""Partitioning helpers for workloads whose cost is not proportional to data size."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession

# Beyond this many task waves, load balancing across groups of unequal cost stops improving.
_MAX_WAVES = 8

# A task can sort or aggregate this many narrow rows in a few hundred MB of memory.
_ROWS_PER_TASK = 2_000_000


def _tasks_per_wave(rows: DataFrame) -> int:
    spark = rows.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions)


def max_tasks(rows: DataFrame) -> int:
    """Return the maximum useful number of tasks."""
    return _tasks_per_wave(rows) * _MAX_WAVES


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all tasks, by ``keys`` or round-robin, regardless of data size.

    Spark otherwise coalesces small partitions, which hurts when each row is expensive to process.
    """
    return rows.repartition(_tasks_per_wave(rows), *keys)


def repartition_sorted(rows: DataFrame, *order_by: Column | str) -> DataFrame:
    """Like :func:`spread`, but range-partition by ``order_by`` and sort within each partition."""
    return rows.repartitionByRange(
        _tasks_per_wave(rows), *order_by
    ).sortWithinPartitions(*order_by)


def repartition_and_group(rows: DataFrame, *keys: str, tasks: int = 0) -> GroupedData:
    """Repartition and group by ``keys`` for a solver, using ``tasks`` as a partition count hint.

    The caller must ensure that group sizes are bounded.
    """
    tasks = min(max(tasks, _tasks_per_wave(rows)), max_tasks(rows))
    return rows.repartition(tasks, *keys).groupBy(*keys)


@contextmanager
def shuffles_for(spark: SparkSession, rows: int) -> Iterator[None]:
    """Temporarily raise the shuffle partition count, if needed, to fit ``rows`` narrow rows."""
    conf_key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, max(int(original_value), rows // _ROWS_PER_TASK))
    try:
        yield
    finally:
        spark.conf.set(conf_key, original_value)

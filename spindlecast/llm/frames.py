"""Skew-resistant DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spindlecast.operators.joins import find_heavy_keys, null_safe_join
from spindlecast.workspace import materialize, scratch_path, scratch_scope

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MiB, unless the session already sets a limit.

    A task's working arrays are about 20 times the batch size, so Spark's 64 MiB is too large.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, 4 * 2**20)


def text_or_empty(column: str = "text") -> Column:
    """Return ``column`` as a string column named ``text``, replacing nulls with empty strings."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).alias("text")


def select_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select only ``doc_id``, ``text`` and ``extra_cols`` to prune reads and avoid name clashes."""
    limit_arrow_batch_size(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), text_or_empty(), *extra_cols)


def binary_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return one ``label`` per ``doc_id``, ignoring non-binary values and conflicting labels."""
    valid = labels.select(
        F.col("doc_id").cast("long"), F.col(column).cast("int").alias("label")
    )
    valid = valid.filter("doc_id IS NOT NULL AND label IN (0, 1)")
    return (
        valid.groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .filter("label IN (0, 1)")
    )


@contextmanager
def workbench(spark: SparkSession) -> Iterator[Callable[..., DataFrame]]:
    """Open a scope that cleans up shuffle files after each job and scratch tables on exit.

    Yields a function that materializes the single result table that outlives the scope.
    """
    path = scratch_path(spark)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with scratch_scope(spark):
            yield partial(materialize, path=path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)


def with_key_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    expand: Callable[[DataFrame], DataFrame] | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Add per-key aggregate columns to ``rows``, or to ``expand(rows)`` if ``expand`` is given.

    Non-skewed keys use a single window. Rows with skewed keys are not shuffled: they are partially
    aggregated map-side, and the result is attached with a broadcast join.
    """
    key_window = Window.partitionBy(*keys)
    window_cols = {name: expr.over(key_window) for name, expr in aggregates.items()}
    heavy_keys = find_heavy_keys(rows, keys, expand)
    rows = expand(rows) if expand else rows
    if heavy_keys is None:
        return rows.withColumns(window_cols)
    skewed = null_safe_join(rows, heavy_keys, keys, "left_semi")
    summary = skewed.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    joined = null_safe_join(rows, F.broadcast(materialize(summary)), keys)
    return (
        null_safe_join(rows, heavy_keys, keys, "left_anti")
        .withColumns(window_cols)
        .unionByName(joined)
    )


def bounded_sample(df: DataFrame, max_rows: int, *hash_cols: str) -> DataFrame:
    """Sample up to ``max_rows`` rows, taking those with the lowest hash of ``hash_cols``."""
    total = df.count()
    if total <= max_rows:
        return df
    sample_key = F.xxhash64(*hash_cols) / 2.0**64 + 0.5
    return (
        df.filter(sample_key < 1.1 * (max_rows + 100) / total)
        .orderBy(sample_key)
        .limit(max_rows)
    )


def is_finite_vector(vector: Column) -> Column:
    """Check that a vector is non-null and all its elements are non-null and finite."""
    finite = F.forall(
        vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))
    )
    return vector.isNotNull() & finite

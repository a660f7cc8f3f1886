"""Null-safe joins that handle key skew."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindlecast import files
from spindlecast.settings import BROADCAST_BYTES, ROWS_PER_KEY
from spindlecast.workspace import materialize, scratch_path

# Any key outside the top 10,000 holds under 0.01% of the rows, so it needs no skew handling.
_MAX_HEAVY_KEYS = 10_000

# Expected number of sampled rows for a key exactly at the skew threshold.
_SAMPLES_AT_THRESHOLD = 100


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe equi-join, keeping the left side's join keys."""
    aliases = {key: f"right_{key}" for key in keys}
    condition = " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    joined = left.join(right.withColumnsRenamed(aliases), F.expr(condition), how)
    return joined.drop(*aliases.values())


def find_heavy_keys(
    df: DataFrame,
    keys: Sequence[str],
    expand: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame | None:
    """Return the keys with too many rows for one task, with a broadcast hint, or ``None``.

    Row counts are estimated by sampling, in one pass with minimal shuffle. The estimate only
    selects the execution strategy for each key; both strategies give the same, complete result.

    If ``expand`` is given, the keys are those of ``expand(df)``, but only a sample is expanded.
    """
    spark = df.sparkSession
    threshold = ROWS_PER_KEY.get(spark)
    fraction = min(1.0, _SAMPLES_AT_THRESHOLD / threshold)
    expand_fraction = fraction**0.5 if expand else 1.0
    if expand:
        df = expand(df.sample(fraction=expand_fraction, seed=1))
    sampled_keys = df.select(*keys).sample(fraction=fraction / expand_fraction, seed=0)
    heavy_keys = (
        sampled_keys.groupBy(*keys)
        .count()
        .filter(F.col("count") > threshold * fraction)
    )
    top_keys = heavy_keys.orderBy(F.desc("count")).limit(_MAX_HEAVY_KEYS).select(*keys)
    collected = top_keys.toArrow()
    return (
        F.broadcast(spark.createDataFrame(collected, top_keys.schema))
        if len(collected)
        else None
    )


class LookupTable:
    """A table with at most one row per join key, materialized once so that its size is known.

    A small table is broadcast, so the left side is never shuffled. A large table uses a shuffle
    join, except for heavy keys, whose few matching lookup rows are broadcast to avoid skew.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str]):
        spark = df.sparkSession
        path = scratch_path(spark)
        self.rows, self.keys = materialize(df, path), keys
        self._small = files.size_in_bytes(spark, path) <= BROADCAST_BYTES.get(spark)

    def join(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Join ``df``, as the left side, to this table."""
        lookup_df, keys = self.rows, self.keys
        if self._small:
            return null_safe_join(df, F.broadcast(lookup_df), keys, how)
        heavy_keys = find_heavy_keys(df, keys)
        if heavy_keys is None:
            return null_safe_join(df, lookup_df, keys, how)
        heavy_lookup_df = F.broadcast(
            null_safe_join(lookup_df, heavy_keys, keys, "left_semi")
        )
        broadcast_joined = null_safe_join(
            null_safe_join(df, heavy_keys, keys, "left_semi"),
            heavy_lookup_df,
            keys,
            how,
        )
        shuffle_joined = null_safe_join(
            null_safe_join(df, heavy_keys, keys, "left_anti"), lookup_df, keys, how
        )
        return shuffle_joined.unionByName(broadcast_joined)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a single-use :class:`LookupTable` built from ``lookup_df``."""
    return LookupTable(lookup_df, keys).join(df, how)

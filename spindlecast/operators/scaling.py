"""Standardize features so that large raw counters do not dominate the others."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spindlecast.operators.joins import lookup_join


def deviation(column: str) -> Column:
    """Return the population standard deviation, which is exactly 0 for a constant column."""
    return F.when(F.min(column) == F.max(column), 0.0).otherwise(F.stddev_pop(column))


def moments(columns: Sequence[str]) -> list[Column]:
    """Build the ``means`` and ``deviations`` aggregates, as arrays in the order of ``columns``."""
    return [
        F.array(*map(F.avg, columns)).alias("means"),
        F.array(*map(deviation, columns)).alias("deviations"),
    ]


def standard_score(
    value: Column, mean: Column | float, spread: Column | float
) -> Column:
    """Return the z-score ``(value - mean) / spread``, or 0 for a constant feature."""
    return F.coalesce(F.try_divide(value - mean, F.lit(spread)), F.lit(0.0))


def standardize(
    df: DataFrame, train_df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Replace ``columns`` with z-scores, using per-group statistics from ``train_df``."""
    z_scores = {
        column: standard_score(F.col(column), F.col("means")[i], F.col("deviations")[i])
        for i, column in enumerate(columns)
    }
    joined = lookup_join(df, train_df.groupBy(*by).agg(*moments(columns)), by)
    return joined.withColumns(z_scores).drop("means", "deviations")


def weighted_moments(df: DataFrame, n_features: int, by: Sequence[str]) -> DataFrame:
    """Compute each group's weighted ``means`` and population ``stddevs`` of ``features``.

    Requires a ``weight`` column. Results are rounded to 12 significant digits to mask
    floating-point differences caused by summation order.
    """
    weight = F.col("weight")
    values = [F.col("features")[i] for i in range(n_features)]

    def weighted_mean(value: Column) -> Column:
        return F.sum(weight * value) / F.sum(weight)

    def round_array(array_col: Column) -> Column:
        return F.transform(
            array_col, lambda x: F.format_string("%.11e", x).cast("double")
        )

    # Use a constant feature's exact value as its mean, so its standard deviation is exactly 0.
    means = F.array(
        *(
            F.when(F.min(x) == F.max(x), F.min(x)).otherwise(weighted_mean(x))
            for x in values
        )
    )
    with_means = lookup_join(df, df.groupBy(*by).agg(means.alias("means")), by)
    variances = [
        weighted_mean((x - F.col("means")[i]) ** 2) for i, x in enumerate(values)
    ]
    stats = with_means.groupBy(*by, "means").agg(
        F.array(*map(F.sqrt, variances)).alias("stddevs")
    )
    return stats.withColumns(
        {name: round_array(F.col(name)) for name in ("means", "stddevs")}
    )


def standard_features() -> Column:
    """Return the z-scores of ``features``, using the row's ``means`` and ``stddevs``."""
    return F.transform(
        "features",
        lambda x, i: standard_score(x, F.col("means")[i], F.col("stddevs")[i]),
    )

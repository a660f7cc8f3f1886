"""Rank attributes by predictive power and measure their drift from the training window.

Both metrics use counts per distinct value and running totals, avoiding pairwise row comparisons.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spindlecast.operators.history import add_deltas
from spindlecast.operators.joins import LookupTable
from spindlecast.operators.labels import with_forward_label
from spindlecast.operators.metrics import sum_where
from spindlecast.operators.ordering import add_running_totals
from spindlecast.operators.partitioning import shuffles_for, spread
from spindlecast.operators.prepare import build_dated_feature_table
from spindlecast.operators.windows import WEEK
from spindlecast.schema import (
    FAILED,
    HEALTHY,
    SMART_COLUMNS,
    Features,
    feature_columns,
    with_delta_columns,
)
from spindlecast.workspace import materialize


def rank_attributes(
    readings: DataFrame, features: Features = SMART_COLUMNS, horizon: int = WEEK
) -> DataFrame:
    """Rank features and their deltas as univariate predictors of failure within ``horizon`` days.

    ``auc`` is the fraction of (failed, healthy) row pairs in which the failed row has the larger
    value, with ties counted as half. ``place`` ranks by the distance of ``auc`` from 0.5. Results
    are reported per model and fleet-wide (``scope`` is ``total``), wherever both classes occur.
    """
    feature_table = add_deltas(build_dated_feature_table(readings, features), features)
    unpivoted = with_forward_label(feature_table, horizon).unpivot(
        ["model", "label"], list(with_delta_columns(features)), "feature", "value"
    )
    model_counts = materialize(
        unpivoted.groupBy("model", "feature", "value").agg(
            F.count_if(F.col("label") == FAILED).alias("positives"),
            F.count_if(F.col("label") == HEALTHY).alias("negatives"),
        )
    )
    class_totals = [F.sum(name).alias(name) for name in ("positives", "negatives")]
    fleet_counts = (
        model_counts.groupBy("feature", "value")
        .agg(*class_totals)
        .withColumn("scope", F.lit("total"))
    )
    counts = fleet_counts.unionByName(model_counts, allowMissingColumns=True).fillna(
        "model", "scope"
    )

    keys = ["scope", "model", "feature"]
    max_group_size = (
        model_counts.groupBy("feature").count().agg(F.max("count")).first()[0] or 0
    )
    counts = add_running_totals(counts, keys, "value", ["negatives"], max_group_size)
    # Twice the Mann-Whitney U statistic. Count pairs as decimals to avoid overflow and rounding.
    twice_u = F.expr(
        "sum(CAST(positives AS DECIMAL(18)) * (2 * negatives_before + negatives))"
    )
    pair_count = F.sum("positives").cast("decimal(18)") * F.sum("negatives")
    feature_stats = counts.groupBy(*keys).agg(
        *class_totals, twice_u.alias("twice_won"), pair_count.alias("pairs")
    )
    separation = F.abs(F.col("twice_won") - F.col("pairs"))
    rank_window = Window.partitionBy("scope", "model").orderBy(
        separation.desc(), "feature"
    )
    return feature_stats.filter("pairs > 0").select(
        *keys,
        "positives",
        "negatives",
        F.expr("double(twice_won) / double(pairs) / 2").alias("auc"),
        F.row_number().over(rank_window).alias("place"),
    )


def measure_drift(
    readings: DataFrame, features: Features = SMART_COLUMNS, window: int = WEEK
) -> DataFrame:
    """Measure drift from the preceding ``window`` days for each day, model and feature.

    ``distance`` is the Kolmogorov-Smirnov statistic between the day's values and the window's.
    ``outside_rows`` counts the day's rows that fall outside the window's min-max range.
    """
    feature_table = build_dated_feature_table(readings, features)
    group_keys = ["as_of", "model"]

    sizes = _day_and_window_counts(feature_table, ["model"], window)
    sizes = sizes.withColumnsRenamed({"today": "day_rows", "earlier": "window_rows"})
    sizes = LookupTable(sizes.filter("day_rows > 0 AND window_rows > 0"), group_keys)
    totals = sizes.rows.agg(
        F.max(F.col("day_rows") + F.col("window_rows")), F.sum("day_rows")
    )
    max_group_size, row_count = (total or 0 for total in totals.first())
    columns = list(feature_columns(features))
    unpivoted = feature_table.unpivot(
        ["reading_date", "model"], columns, "feature", "value"
    )

    cdf_diff = F.expr(
        "abs((today_before + today) / day_rows - (earlier_before + earlier) / window_rows)"
    )
    is_out_of_range = F.expr(
        "earlier_before + earlier = 0 OR earlier_before = window_rows"
    )
    with shuffles_for(readings.sparkSession, row_count * len(columns)):
        counts = _day_and_window_counts(
            unpivoted, ["model", "feature", "value"], window
        )
        counts, keys = sizes.join(counts, "inner"), [*group_keys, "feature"]
        counts = add_running_totals(
            counts, keys, "value", ["today", "earlier"], max_group_size
        )
        drift = counts.groupBy(*keys, "day_rows", "window_rows").agg(
            F.max(cdf_diff).alias("distance"),
            sum_where(is_out_of_range, "today").alias("outside_rows"),
        )
        return materialize(drift)


def _day_and_window_counts(
    df: DataFrame, keys: Sequence[str], window: int
) -> DataFrame:
    """Count rows per key on ``as_of`` (``today``) and in the prior ``window`` days (``earlier``).

    Dates where both counts are zero are omitted. Each daily row is exploded only up to the day
    before its key's next observed date, so no aggregation is needed after the explode.
    """
    daily_counts = spread(df.groupBy("reading_date", *keys).count(), *keys)
    key_window = Window.partitionBy(*keys).orderBy("reading_date")
    day = F.col("reading_date")
    end_date = F.least(
        F.date_add(day, window), F.date_sub(F.lead(day).over(key_window), 1)
    )
    lags = {
        f"lag_{n}": F.lag(F.struct(day, "count"), n).over(key_window)
        for n in range(window + 1)
    }
    lagged = daily_counts.withColumns(lags | {"last": end_date})
    lagged = lagged.withColumn("as_of", F.explode(F.sequence(day, "last")))
    as_of = F.col("as_of")
    prior_counts = [
        F.expr(
            f"IF(datediff(as_of, {lag}.reading_date) BETWEEN 1 AND {window}, {lag}.count, 0)"
        )
        for lag in lags
    ]
    day_count = F.when(as_of == day, F.col("count")).otherwise(0)
    return lagged.select(
        as_of, *keys, day_count.alias("today"), sum(prior_counts).alias("earlier")
    )

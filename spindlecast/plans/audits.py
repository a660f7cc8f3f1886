"""Profile a fleet before training: failure rates, data quality and attribute statistics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spindlecast.operators.drives import with_drive_label
from spindlecast.operators.joins import lookup_join
from spindlecast.operators.labels import drive_days
from spindlecast.operators.metrics import percentage, sum_where
from spindlecast.operators.prepare import build_dated_feature_table, build_feature_table
from spindlecast.operators.scaling import deviation
from spindlecast.operators.windows import WEEK, observed_days, explode_trailing_windows
from spindlecast.schema import (
    DRIVE,
    FAILED,
    HOLDOUT_FEATURES,
    SMART_COLUMNS,
    Features,
    feature_columns,
)
from spindlecast.workspace import materialize

_QUANTILES = {"p01": 0.01, "p50": 0.5, "p99": 0.99}

# Approximate quantiles have a relative rank error of at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000

# HyperLogLog sketches use 2^14 registers, for a typical error of 0.8%.
_SKETCH_BITS = 14


def failure_rates(readings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each model's maker, drive and failure counts, drive-days and annualized failure rate."""
    drive_stats = (
        drive_days(build_feature_table(readings))
        .groupBy(*DRIVE)
        .agg(F.max("failure").alias("label"), F.count("reading_date").alias("days"))
    )
    model_stats = drive_stats.groupBy("model").agg(
        F.count("*").alias("drives"),
        F.count_if(F.col("label") == FAILED).alias("failed_drives"),
        F.sum("days").alias("drive_days"),
    )
    annual_failure_pct = percentage(F.col("failed_drives") * 365, F.col("drive_days"))
    return model_stats.join(catalog.select("model", "maker"), "model", "left").select(
        "model",
        "maker",
        *model_stats.columns[1:],
        annual_failure_pct.alias("annual_failure_pct"),
    )


def reading_quality(readings: DataFrame) -> DataFrame:
    """Count data quality violations per model.

    The evaluations assume non-null keys, one row per drive and day with no gaps, failure flags of
    0 or 1, no readings after a failure, and that each serial number belongs to one model.
    """
    day = F.col("reading_date")
    failure_flag = F.col("failure")
    daily_stats = drive_days(
        readings,
        F.count_if(failure_flag.isNull()).alias("no_flag"),
        F.count_if(~failure_flag.isin(0, 1)).alias("bad_flag"),
        F.some(failure_flag == FAILED).alias("fails"),
    )
    drive_window = Window.partitionBy(*DRIVE).orderBy("reading_date")
    daily_stats = daily_stats.withColumns(
        {
            "failure_date": F.min(F.when(F.col("fails"), day)).over(drive_window),
            "days_apart": F.datediff(day, F.lag(day).over(drive_window)),
        }
    )
    metrics = {
        "readings": F.sum("readings"),
        "undated": sum_where(day.isNull(), "readings"),
        "no_serial": sum_where(F.col("serial_number").isNull(), "readings"),
        "no_flag": F.sum("no_flag"),
        "bad_flag": F.sum("bad_flag"),
        "after_failure": sum_where(day > F.col("failure_date"), "readings"),
        "surplus_rows": sum_where(day.isNotNull(), F.col("readings") - 1),
        "gaps": F.count_if(F.col("days_apart") > 1),
    }
    drive_stats = materialize(
        daily_stats.groupBy(*DRIVE).agg(
            *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    serial_counts = (
        drive_stats.dropna(subset="serial_number").groupBy("serial_number").count()
    )
    return (
        lookup_join(
            drive_stats, serial_counts.filter(F.col("count") > 1), ["serial_number"]
        )
        .groupBy("model")
        .agg(
            *(F.sum(name).alias(name) for name in metrics),
            F.count("count").alias("shared_serials"),
        )
    )


def profile_attributes(
    readings: DataFrame, features: Features = SMART_COLUMNS
) -> DataFrame:
    """Compute each attribute's range, mean, stddev and null count, by model and drive label."""
    columns = feature_columns(features)
    values = F.posexplode(F.array(*columns)).alias("position", "value")
    stats = (
        with_drive_label(readings)
        .select("model", "label", values)
        .groupBy("model", "label", "position")
        .agg(
            F.count("value").alias("filled"),
            F.count_if(F.isnull("value")).alias("missing"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.avg("value").alias("mean"),
            deviation("value").alias("stddev"),
        )
    )
    named_stats = stats.withColumn("position", F.get(F.lit(list(columns)), "position"))
    return named_stats.withColumnRenamed("position", "feature")


def attribute_quantiles(
    readings: DataFrame, features: Features = HOLDOUT_FEATURES
) -> DataFrame:
    """Estimate the 1%, 50% and 99% quantiles of each attribute, by model and drive label.

    Aggregating in wide format keeps the group count low enough to avoid sort-based aggregation.
    """
    sketches = [
        F.struct(
            F.lit(column).alias("feature"),
            F.count(column).alias("filled"),
            F.percentile_approx(
                column, list(_QUANTILES.values()), _QUANTILE_ACCURACY
            ).alias("at"),
        )
        for column in feature_columns(features)
    ]
    return (
        with_drive_label(readings)
        .groupBy("model", "label")
        .agg(F.array(*sketches).alias("sketches"))
        .select("model", "label", F.inline("sketches"))
        .filter("filled > 0")
        .withColumns({name: F.col("at")[i] for i, name in enumerate(_QUANTILES)})
        .drop("at")
    )


def window_drive_counts(readings: DataFrame, days: int = WEEK) -> DataFrame:
    """Return the row count and approximate distinct drive count per model and training window.

    Daily HyperLogLog sketches are merged per window, so readings are never exploded or shuffled.
    """
    serial_hash = F.xxhash64("serial_number", F.isnull("serial_number"))
    daily_sketches = (
        build_dated_feature_table(readings)
        .groupBy("reading_date", "model")
        .agg(
            F.count("*").alias("readings"),
            F.hll_sketch_agg(serial_hash, _SKETCH_BITS).alias("sketch"),
        )
    )
    return (
        explode_trailing_windows(daily_sketches, days, observed_days(readings))
        .groupBy("as_of", "model")
        .agg(
            F.sum("readings").alias("window_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("drives"),
        )
    )

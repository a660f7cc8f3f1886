"""Tests for detecting heavy (skewed) keys, which have too many rows for a single task."""

from datetime import date

from pyspark.sql import functions as F

from spindlecast import settings
from spindlecast.operators.joins import find_heavy_keys, null_safe_join


def with_row_counter(df, accumulator):
    """Wrap ``df`` so that ``accumulator`` is incremented each time a row is computed."""

    def count_rows(batches):
        for batch in batches:
            accumulator.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema)


def test_reusing_heavy_keys_does_not_recompute_input(spark, configure):
    configure(settings.ROWS_PER_KEY, 50)
    row_counter = spark.sparkContext.accumulator(0)
    df = with_row_counter(
        spark.range(300).selectExpr("least(id, 200) AS key"), row_counter
    )
    heavy_keys_df = find_heavy_keys(df, ["key"])
    assert heavy_keys_df.collect() == [(200,)] and heavy_keys_df.count() == 1
    assert row_counter.value == 300


def test_heavy_keys_of_any_type_join_back_to_source_rows(spark, configure):
    configure(settings.ROWS_PER_KEY, 5)
    # The second name is deliberately not valid UTF-8.
    edge_case_keys = [
        (None, None, None),
        (b"\xff\x00", (None, date(9999, 12, 31)), [float("nan"), -0.0, None]),
        (b"", ("model", date(1, 1, 2)), []),
    ]
    schema = (
        "name binary, group struct<model: string, day: date>, features array<double>"
    )
    df = spark.createDataFrame([*edge_case_keys * 6, (b"light", None, None)], schema)
    df = df.withColumn("name", F.col("name").cast("string"))
    heavy_keys_df = find_heavy_keys(df, df.columns)
    assert null_safe_join(df, heavy_keys_df, df.columns, "left_anti").collect() == [
        ("light", None, None)
    ]


def test_heavy_key_detection_expands_only_a_sample(spark):
    sample_sizes = []

    def expand(sample_df):
        sample_sizes.append(sample_df.count())
        return sample_df.selectExpr("explode(array(id, -1)) AS key")

    heavy_keys_df = find_heavy_keys(spark.range(1_000_000), ["key"], expand)
    assert [row.key for row in heavy_keys_df.collect()] == [-1]
    assert sum(sample_sizes) < 50_000

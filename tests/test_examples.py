"""Tests for feature preparation, drive-level splits and training example sampling."""

from collections import Counter
from itertools import combinations
from math import sqrt

import pytest
from pyspark.sql import functions as F

from spindlecast.operators.drives import drive_fold, drive_split
from spindlecast.operators.examples import pack_example_matrices, training_examples
from spindlecast.operators.prepare import build_feature_table
from spindlecast.operators.sampling import sample_rank, sample_fraction
from spindlecast.queries import examples, timeline
from spindlecast.schema import HOLDOUT_FEATURES
from tests.brute_force import (
    between,
    drive_labels,
    drive_of,
    group_by,
    newest,
    to_vector,
)
from tests.compare import assert_same_rows


def count_records(rows) -> Counter:
    """Count (date, holdout feature vector) pairs in raw readings or result rows."""
    return Counter(
        (
            r["reading_date"],
            (
                to_vector(r, HOLDOUT_FEATURES)
                if isinstance(r, dict)
                else tuple(r.features)
            ),
        )
        for r in rows
    )


def assert_training_examples(rows, fleet, labels: dict) -> None:
    """Assert that each drive contributes its ten latest rows if it failed, otherwise up to four rows."""
    actual = group_by(rows, drive_of)
    histories = group_by(fleet.readings, drive_of)
    assert actual.keys() == labels.keys()
    for drive, label in labels.items():
        if label == 1:
            assert count_records(actual[drive]) == count_records(
                newest(histories[drive], HOLDOUT_FEATURES)
            )
        else:
            assert len(actual[drive]) == min(4, len(histories[drive]))
            assert count_records(actual[drive]) <= count_records(histories[drive])


def make_drives_df(spark, count: int):
    return spark.range(count).selectExpr(
        "concat('S', id) AS serial_number", "'Alpha' AS model"
    )


def test_features_are_selected_by_number_or_name(readings):
    features_df = build_feature_table(readings, [5, "smart_9_raw"])
    assert features_df.columns[4:] == [
        "smart_5_normalized",
        "smart_5_raw",
        "smart_9_raw",
    ]
    assert_same_rows(build_feature_table(features_df, [5, "smart_9_raw"]), features_df)


def test_unknown_feature_raises_error_with_column_names(readings):
    with pytest.raises(ValueError, match="smart_2_normalized, smart_2_raw"):
        build_feature_table(readings, [1, 2])


def test_all_null_string_column_is_filled_with_zero(readings):
    features_df = build_feature_table(
        readings.withColumn("empty", F.lit(None).cast("string")), ["empty"]
    )
    assert {row.empty for row in features_df.collect()} == {0}


def test_splits_and_folds_have_expected_proportions_and_depend_on_seed(spark):
    drives_df = make_drives_df(spark, 9000)
    rows = drives_df.select(drive_split(), drive_split(seed=1), drive_fold(3)).collect()
    assert sum(row[0] == "train" for row in rows) == pytest.approx(
        6300, abs=4 * sqrt(0.21 * 9000)
    )
    assert sum(row[0] != row[1] for row in rows) == pytest.approx(0.42 * 9000, rel=0.05)
    assert Counter(row[2] for row in rows) == pytest.approx(
        {0: 3000, 1: 3000, 2: 3000}, rel=0.06
    )


def test_history_subsets_are_sampled_uniformly(spark):
    df = make_drives_df(spark, 6000).selectExpr(
        "*", "explode(sequence(1L, 6L)) AS seq", "6L AS key_rows"
    )
    df = df.filter(sample_rank(4).isNotNull())
    samples_df = df.groupBy("serial_number").agg(F.collect_set("seq"))
    subsets = Counter(tuple(sorted(row[1])) for row in samples_df.collect())
    assert subsets == pytest.approx(
        dict.fromkeys(combinations(range(1, 7), 4), 400), abs=80
    )


def test_duplicate_rows_are_sampled_independently(spark):
    weighted_df = spark.createDataFrame([("same", 10_000)], "row string, weight bigint")
    assert sample_fraction(weighted_df, 0.25).filter("kept").count() == pytest.approx(
        2500, abs=175
    )


def test_examples_do_not_depend_on_row_order_or_skew_handling(readings, fleet, request):
    features_df = build_feature_table(readings, HOLDOUT_FEATURES)
    baseline_df = training_examples(features_df, HOLDOUT_FEATURES)
    assert_training_examples(baseline_df.collect(), fleet, drive_labels(fleet.readings))
    request.getfixturevalue("crowded")
    assert_same_rows(
        training_examples(features_df.repartition(5), HOLDOUT_FEATURES), baseline_df
    )


def test_healthy_samples_are_numbered_from_one(spark, fleet):
    rows = examples.healthy_drive_samples(spark, fleet.folder).collect()
    healthy = {
        drive: label
        for drive, label in drive_labels(fleet.readings).items()
        if label == 0
    }
    assert_training_examples(rows, fleet, healthy)
    for drive_rows in group_by(rows, drive_of).values():
        assert sorted(row.draw_no for row in drive_rows) == list(
            range(1, len(drive_rows) + 1)
        )


def test_matrices_are_full_aligned_blocks_with_healthy_examples_first(
    readings, crowded
):
    train_df = training_examples(
        build_feature_table(readings, HOLDOUT_FEATURES), HOLDOUT_FEATURES
    )
    expected = group_by(train_df.collect(), lambda row: row.model)
    matrices = (
        pack_example_matrices(train_df, ["model"], block_size=7)
        .sort("block_no")
        .collect()
    )
    assert {block.model for block in matrices} == expected.keys()
    for model, blocks in group_by(matrices, lambda block: block.model).items():
        assert [block.block_no for block in blocks] == list(range(1, len(blocks) + 1))
        assert all(block.examples == 7 for block in blocks[:-1])
        pairs = [
            pair
            for block in blocks
            for pair in zip(block.labels, block.matrix, strict=True)
        ]
        assert pairs == sorted((row.label, row.features) for row in expected[model])


def test_failed_rows_sample_includes_all_candidates(spark, fleet):
    expected = Counter()
    for as_of in {row["reading_date"] for row in fleet.readings} - {None}:
        prior_week = between(fleet.readings, as_of, -7, -1)
        labels = drive_labels(prior_week)
        expected.update(
            (as_of, *drive_of(r), r["reading_date"])
            for r in prior_week
            if labels.get(drive_of(r))
        )
    rows_by_pct = group_by(
        timeline.failed_rows_sample(spark, fleet.folder).collect(), lambda r: r.keep_pct
    )
    for keep_pct, tolerance in ((50, 2.5 * sqrt(expected.total())), (100, 0)):
        assert Counter(row[1:5] for row in rows_by_pct[keep_pct]) == expected
        n_sampled = sum(row.kept for row in rows_by_pct[keep_pct])
        assert n_sampled == pytest.approx(
            expected.total() * keep_pct / 100, abs=tolerance
        )

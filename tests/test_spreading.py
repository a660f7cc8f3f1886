"""Test the operators that prevent skewed keys and large tables from overloading one task."""

import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from spindlecast import settings
from spindlecast.operators.cells import assign_cells, group_key, split_by_size
from spindlecast.operators.copies import collapse_duplicates, expand_duplicates
from spindlecast.operators.joins import find_heavy_keys, lookup_join
from spindlecast.operators.ordering import add_row_numbers
from spindlecast.workspace import materialize
from tests.brute_force import group_by


@pytest.fixture(scope="module")
def lopsided(spark):
    """Build skewed data where the null key and one duplicated row each make up about a third."""
    rng = random.Random(1)
    rows = [(None, rng.randrange(1000), rng.randrange(5)) for _ in range(300)]
    rows += [("copies", 7, 1)] * 300 + [("copies", 3, 0), ("copies", 9, 4)]
    rows += [(f"key {i % 60}", rng.randrange(4), rng.randrange(5)) for i in range(300)]
    return rows, materialize(
        spark.createDataFrame(rows, "key string, time int, value int")
    )


def max_partition_rows(df) -> int:
    return max(
        Counter(
            row[0] for row in df.select(F.spark_partition_id(), "*").collect()
        ).values()
    )


@pytest.mark.parametrize("rows_per_key", [20, 10_000])
def test_add_row_numbers_matches_in_memory_sort(
    lopsided, crowded, configure, rows_per_key
):
    configure(settings.ROWS_PER_KEY, rows_per_key)
    rows, df = lopsided
    expected = []
    for group in group_by(rows, lambda row: row[0]).values():
        group = sorted(group, key=lambda row: row[1:])
        values = [None, *(row[2] for row in group)]
        expected += [
            (*row, i + 1, len(group), values[i], max(values[1:]))
            for i, row in enumerate(group)
        ]
    numbered_df = add_row_numbers(
        df, ["key"], ["time"], previous=["value"], largest=["value"]
    )
    assert Counter(map(tuple, numbered_df.collect())) == Counter(expected)


def test_add_row_numbers_splits_heavy_key_across_partitions(lopsided, crowded):
    heavy_key_df = lopsided[1].filter("key IS NULL")
    assert max_partition_rows(add_row_numbers(heavy_key_df, ["key"], ["time"])) < 300


def test_heavy_keys_are_detected_from_estimated_counts(spark, configure):
    configure(settings.ROWS_PER_KEY, 10_000)
    df = spark.range(300_000).selectExpr("if(id % 3 = 0, -1, id % 200) AS key")
    assert [row.key for row in find_heavy_keys(df, ["key"]).collect()] == [-1]
    assert find_heavy_keys(df.filter("key >= 0"), ["key"]) is None


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_lookup_join_is_null_safe_for_every_join_strategy(
    spark, lopsided, crowded, configure, how, broadcast_bytes
):
    configure(settings.BROADCAST_BYTES, broadcast_bytes)
    rows, df = lopsided
    notes = {None: "heavy", "key 1": "light", "absent": "unused"}
    expected = {
        "inner": [(*row, notes[row[0]]) for row in rows if row[0] in notes],
        "left": [(*row, notes.get(row[0])) for row in rows],
        "left_semi": [row for row in rows if row[0] in notes],
        "left_anti": [row for row in rows if row[0] not in notes],
    }[how]
    lookup_df = spark.createDataFrame(list(notes.items()), "key string, note string")
    assert Counter(
        map(tuple, lookup_join(df, lookup_df, ["key"], how).collect())
    ) == Counter(expected)


def test_large_lookup_join_keeps_heavy_key_distributed(spark, crowded):
    df = spark.range(0, 900, numPartitions=9).selectExpr(
        "if(id % 3 = 0, -1, id) AS key"
    )
    joined_df = lookup_join(df, df.distinct().withColumn("found", F.lit(True)), ["key"])
    assert joined_df.filter("found").count() == 900
    assert max_partition_rows(joined_df) < 300


def test_expanded_duplicates_round_trip_and_span_partitions(spark):
    weights = {"none": 0, "one": 1, "few": 16, "more": 17, "crowd": 100_001}
    expanded_df = expand_duplicates(
        spark.createDataFrame(list(weights.items()), "name string, weight bigint")
    )
    stats = (
        expanded_df.groupBy("name")
        .agg(F.count_distinct("copy_no"), F.max("copy_no"))
        .collect()
    )
    assert {row[0]: row[1:] for row in stats} == {
        k: (w, w) for k, w in weights.items() if w
    }
    collapsed_df = collapse_duplicates(expanded_df.drop("copy_no"))
    assert dict(collapsed_df.collect()) == {k: w for k, w in weights.items() if w}
    assert max_partition_rows(expanded_df) < 40_000


def test_assign_cells_respects_capacity_and_separates_distant_clusters(spark):
    rng = random.Random(2)
    points = [
        ([rng.random() * 9 + 2.0**40 * (i % 2), -rng.random()],) for i in range(200)
    ]
    df = spark.createDataFrame(points, "features array<double>").select(
        group_key([]), "*"
    )
    cells = group_by(
        assign_cells(df, capacity=80).collect(), lambda row: row.cell
    ).values()
    assert sum(map(len, cells)) == 200
    assert max(map(len, cells)) <= 80
    assert all(len({row.features[0] > 100 for row in cell}) == 1 for cell in cells)


def test_heavy_groups_get_dedicated_partitions_largest_first(spark):
    sizes = {
        None: 9000,
        **{key: 8000 - 200 * key for key in range(12)},
        20: 5,
        21: 7,
        22: 10_001,
    }
    sizes_df = spark.createDataFrame(list(sizes.items()), "key int, size int")
    small_groups, oversized_df = split_by_size(
        sizes_df.select(group_key(["key"]), F.expr("explode(sequence(1, size))")),
        capacity=10_000,
    )

    def get_partition_and_size(group: pa.Table) -> pa.Table:
        return pa.table(
            {"task": [TaskContext.get().partitionId()], "size": [len(group)]}
        )

    assignments = sorted(
        small_groups.applyInArrow(
            get_partition_and_size, "task long, size long"
        ).collect()
    )
    assert assignments[:13] == list(enumerate(sizes.values()))[:13]
    assert sorted(row.size for row in assignments[13:]) == [5, 7]
    assert oversized_df.count() == 10_001

import math
from collections import Counter

import numpy as np
import pytest

from spindlecast.llm.cosine_dedup import (
    _accumulate_cosines,
    cosine_components,
    principal_axes,
)
from spindlecast.llm.top_products import _candidates, top_inner_products
from tests.llm.corpus import components, make_df

INVALID_VECTORS = [None, [1.0, None], [math.nan, 1.0], [math.inf, 0.0]]


def brute_force_top_k(
    vectors: dict[int, list], query_ids: list[int], k: int
) -> list[tuple]:
    def inner_product(a: int, b: int):
        return sum(x * y for x, y in zip(vectors[a], vectors[b]))

    return [
        (query, rank, item, -score)
        for query in sorted(query_ids)
        for rank, (score, item) in enumerate(
            sorted(
                (-inner_product(query, item), item) for item in vectors if item != query
            )[:k],
            1,
        )
    ]


@pytest.mark.parametrize(
    ("width", "spread", "scale"), [(3, 0.01, 300), (24, 1.0, 9), (4, 0.1, 4e8)]
)
def test_top_inner_products_match_brute_force(spark, width, spread, scale):
    rng = np.random.default_rng(width)
    matrix = rng.normal(size=(600, width))
    matrix *= (
        scale
        * rng.lognormal(0, spread, (600, 1))
        / np.linalg.norm(matrix, axis=1)[:, None]
    )
    matrix[::3] = matrix[0]
    vectors = dict(
        enumerate(np.floor(matrix).astype(int).tolist() + [[0] * width, [], [7]])
    )
    rows = [
        *vectors.items(),
        *list(vectors.items())[:50],
        (None, [9] * width),
        (700, None),
    ]
    df = make_df(spark, [*rows, (710, [1, None])], "vec_id long, embedding array<long>")
    result_df = top_inner_products(
        df.filter("vec_id % 10 = 0 OR vec_id > 599"), df, block_rows=40
    )
    query_ids = [vec_id for vec_id in vectors if vec_id % 10 == 0 or vec_id > 599]
    assert sorted(map(tuple, result_df.collect())) == brute_force_top_k(
        vectors, query_ids, 5
    )


def test_fewer_than_k_items_are_all_returned_even_with_negative_scores(spark):
    vectors = {1: [1.0, 0.5], 2: [-2.0, 0.0], 3: [-0.25, -4.0]}
    rows = [*vectors.items(), *enumerate(INVALID_VECTORS, 10)]
    df = make_df(spark, rows, "vec_id long, embedding array<float>")
    actual = top_inner_products(df, df).collect()
    assert sorted(map(tuple, actual)) == brute_force_top_k(vectors, [1, 2, 3], 5)
    assert top_inner_products(df, df.limit(0)).collect() == []
    assert top_inner_products(df.limit(0), df).collect() == []


def test_local_threshold_selects_pruning_strategy():
    angles = np.linspace(0, 6, 500)
    norms = np.linspace(1.1, 1, 500)
    items = np.column_stack([np.cos(angles), np.sin(angles)]) * norms[:, None]
    queries = np.tile([1.0, 0.0], (3, 1))
    thresholds = np.array([0.5, 1.05, 1.2])
    candidates = {
        int(row): set(columns)
        for rows, columns in _candidates(queries, np.ones(3), thresholds, items, norms)
        for row in rows
    }
    assert candidates.keys() == {0, 1} and len(candidates[0]) == 500
    assert (
        set(np.flatnonzero(items[:, 0] >= 1.05)) <= candidates[1]
        and len(candidates[1]) < 30
    )


@pytest.mark.parametrize(
    ("limits", "block_rows"), [("configure", 4096), ("crowded", 30)]
)
def test_cosine_components_match_brute_force(spark, request, limits, block_rows):
    request.getfixturevalue(limits)
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(40, 40)) * np.geomspace(3, 0.3, 40)
    matrix = centres[np.maximum(rng.integers(-30, 40, 700), 0)] + rng.normal(
        0, 0.21, (700, 40)
    )
    matrix[100:160] = matrix[100]
    matrix = (
        (matrix * rng.choice([1, 1, 2**-20, 3], (700, 1)))
        .astype(np.float32)
        .astype(float)
    )
    labels = rng.choice([0, 0, 0, 1], 700).tolist()
    normalized = matrix / np.linalg.norm(matrix, axis=1)[:, None]
    edges = [
        (a, b)
        for a, b in np.argwhere(normalized @ normalized.T >= 0.98)
        if a != b and labels[a] == labels[b]
    ]

    rows = list(zip(range(700), matrix.tolist(), labels))
    rows += [
        (700 + n, vector, 0)
        for n, vector in enumerate([*INVALID_VECTORS, [], [0.0]] * 2)
    ]
    rows += [(720, rows[0][1], None), (721, rows[0][1], None)]
    component = components((row[0] for row in rows), edges)
    degree = Counter(a for a, _ in edges)
    schema = "vec_id long, embedding array<float>, label int"
    df = make_df(spark, [*rows, *rows[:30], (None, rows[0][1], 0)], schema)
    actual = cosine_components(df, within="label", block_rows=block_rows).collect()
    assert sorted(map(tuple, actual)) == [
        (n, degree[n], component[n], component[n] == n) for n in component
    ]


def test_cosine_threshold_is_inclusive_and_short_vectors_are_zero_padded(spark):
    rows = [(1, [3.0, 4.0]), (2, [1e300]), (3, [0.0, -1e-300, 0.0]), (4, [-0.0, -2.0])]
    df = make_df(spark, rows, "vec_id long, embedding array<double>")
    result_df = cosine_components(df, threshold=0.6).select(
        "vec_id", "n_links", "component_id"
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (1, 1, 1),
        (2, 1, 1),
        (3, 1, 3),
        (4, 1, 3),
    ]
    assert cosine_components(df.limit(0)).collect() == []


def test_principal_axes_are_sorted_by_descending_eigenvalue(spark):
    rows = [([0.0, 5.0, 0.0],)] * 3 + [([0.0, 0.0, -1.0],)] * 2 + [([9.0],)]
    axes = principal_axes(spark.createDataFrame(rows, "vector array<double>"))
    assert np.abs(axes).round(9).tolist() == [[0, 1, 0], [0, 0, 1], [1, 0, 0]]


def test_cosine_accumulation_stops_early_when_no_pair_can_reach_threshold():
    rotated = np.hstack([np.eye(2, 16), np.full((2, 16), np.inf)])
    rows, columns, _ = _accumulate_cosines(
        rotated, np.zeros((2, 17)), np.array([0]), np.array([1]), True, 0.9
    )
    assert len(rows) == len(columns) == 0

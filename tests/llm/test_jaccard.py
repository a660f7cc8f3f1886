import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spindlecast.llm.components import connected_components
from spindlecast.llm.jaccard import _Rule, drop_near_duplicates, jaccard_components
from spindlecast.llm.words import split_words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    components,
    documents,
    apply_random_edits,
    prose,
    shingle_set,
    split,
)


def families() -> dict[int, str | None]:
    """Build a corpus of edit chains, near and exact duplicates, boilerplate and edge cases."""
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Two words",
        "two  WORDS\n",
        "É x",
        "é x",
    ]
    for length in (8, 20, 45, 90, 200, 700, 12_000):
        texts.append(prose(rng, length))
        for _ in range(5):
            texts.append(
                apply_random_edits(rng, texts[-1], rng.randint(1, 1 + length // 40))
            )
    base_text = prose(rng, 120)
    footer = prose(rng, 60)
    texts += [
        apply_random_edits(rng, base_text, rng.randint(1, 5)) for _ in range(90)
    ] + [prose(rng, 30)] * 40
    texts += [f"{prose(rng, rng.randint(2, 60))}\n{footer}" for _ in range(40)]
    rng.shuffle(texts)
    return dict(zip(range(-20, 10**6, 7), texts))


@pytest.mark.parametrize(
    ("width", "percent", "count_links", "block_rows"),
    [(3, 90, False, 1024), (5, 80, False, 6), (5, 80, True, 25)],
)
def test_jaccard_components_match_brute_force(
    spark, request, width, percent, count_links, block_rows
):
    if count_links:
        request.getfixturevalue("crowded")
    texts = families()
    shingles = {doc_id: shingle_set(text, width) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if (overlap := len(shingles[a] & shingles[b]))
        and 100 * overlap >= percent * (len(shingles[a]) + len(shingles[b]) - overlap)
    ]
    component_ids = components(shingles, edges)
    degrees = Counter(node for edge in edges for node in edge)
    docs = documents(
        spark, [*texts.items(), *list(texts.items())[::3], (None, "no id")]
    )
    actual = jaccard_components(
        docs, width, percent / 100, count_links, block_rows
    ).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in actual) == [
        (doc_id, len(shingles[doc_id]), component_ids[doc_id])
        for doc_id in sorted(shingles)
    ]
    if count_links:
        assert {r.doc_id: r.n_links for r in actual if r.n_links} == degrees


def test_deduplication_threshold_is_inclusive_and_keeps_first_document(spark):
    rows = [
        (1, "a b c d"),
        (2, "a b c d e"),
        (3, "a b c x y"),
        (4, None),
        (5, ""),
        (None, "a"),
    ]
    docs = documents(spark, rows + [(6, "p q"), (6, "a b c x y")])
    deduped_df = drop_near_duplicates(docs, width=1)
    assert deduped_df.schema.simpleString() == docs.schema.simpleString()
    assert {row.doc_id for row in deduped_df.collect()} == {1, 3, 4, 5, None}


def test_jaccard_components_handles_empty_input(spark):
    assert jaccard_components(documents(spark, [])).collect() == []


@settings(deadline=None, max_examples=300)
@given(
    st.integers(1, 600),
    st.floats(0, 1),
    st.sampled_from([30, 50, 80, 90, 100]),
    st.integers(0),
)
def test_similar_sets_share_more_keys_than_their_slack(
    overlap, split_ratio, percent, seed
):
    rule = _Rule(1, Fraction(percent, 100))
    num_unshared = overlap * (100 - percent) // percent
    hashes = np.random.default_rng(seed).integers(
        0, 2**64, overlap + num_unshared, np.uint64
    )
    num_left_only = int(num_unshared * split_ratio)
    left = np.sort(hashes[: overlap + num_left_only])
    right = np.sort(hashes[num_left_only:])
    level = rule.levels(max(len(left), len(right)))[0]
    assert level in rule.levels(len(left)) and level in rule.levels(len(right))
    shared_keys = np.intersect1d(rule.keys(left, level), rule.keys(right, level))
    assert len(shared_keys) > max(rule.slack(len(left)), rule.slack(len(right)))


@settings(deadline=None)
@given(st.lists(st.none() | st.text("aAb é\x00\n\x0b\x1c", max_size=40), max_size=6))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    actual = split_words(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [split(text) for text in texts]
    assert np.diff(actual.offsets).tolist() == list(map(len, expected))
    words = sum(expected, [])
    assert (
        len(set(zip(words, actual.hashes)))
        == len(set(words))
        == len(set(actual.hashes))
    )


def test_connected_components_on_long_shuffled_path_and_star_graph(spark):
    nodes = random.Random(2).sample(range(1000), 120)
    edges = [*zip(nodes, nodes[1:]), *((2050, leaf) for leaf in range(2000, 2100))]
    expected = components({node for edge in edges for node in edge}, edges)
    actual = connected_components(
        spark.createDataFrame(edges, "id long, other long")
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(
        (n, c) for n, c in expected.items() if n != c
    )

import random

import numpy as np
import pyarrow as pa
import pytest

from spindlecast.llm.logistic import fit_logistic, compute_margins, sigmoid
from spindlecast.llm.quality import cotrain_quality
from spindlecast.llm.quality_views import describe
from spindlecast.llm.toxicity import train_toxicity
from tests.llm.corpus import (
    INSULTS,
    EDGE_CASE_TEXTS,
    documents,
    make_df,
    junk,
    prose,
    with_insults,
)


def make_labels_df(spark, rows, label_col: str):
    return make_df(spark, rows, f"doc_id long, {label_col} int")


def test_quality_classifier_generalizes_from_few_labels(spark):
    rng = random.Random(9)
    true_labels = {doc_id: int(rng.random() < 0.75) for doc_id in range(900)}
    rows = [
        (
            doc_id,
            (prose if is_good else junk)(rng, rng.randint(20, 400)),
            rng.choices(
                ["journal", "forum", "link-farm", None],
                [5, 3, 0, 1] if is_good else [0, 3, 5, 1],
            )[0],
        )
        for doc_id, is_good in true_labels.items()
    ]
    edge_cases = [
        *enumerate(EDGE_CASE_TEXTS, 1000),
        (1100, prose(rng, 20_000)),
        (None, rows[0][1]),
        rows[1],
    ]
    docs = documents(spark, rows + edge_cases)
    label_rows = [
        *list(true_labels.items())[:150],
        (1000, 1),
        (200, None),
        (201, 0),
        (201, 1),
        (5000, 0),
        (None, 1),
    ]
    classifier = cotrain_quality(
        docs, make_labels_df(spark, label_rows, "quality"), growth=40, most_labelled=100
    )
    assert classifier.pseudo_labels == (120, 120)

    scored = docs.select("doc_id", classifier.score()).collect()
    scores = dict(scored)
    assert len(scored) == len(rows + edge_cases) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert (
        np.mean([(scores[n] >= 0.5) == true_labels[n] for n in range(150, 900)]) >= 0.99
    )
    assert np.mean([(scores[n] - true_labels[n]) ** 2 for n in range(150, 900)]) < 0.01
    assert [scores[n] for n in (1000, 1001, 1002)] == [0, 0, 0] and scores[1100] > 0.5
    filtered_df = classifier.keep(docs)
    assert filtered_df.columns == docs.columns and filtered_df.count() == sum(
        s >= 0.5 for _, s in scored
    )


def test_content_view_learns_unlabelled_junk_from_metadata_pseudo_labels(spark):
    rng = random.Random(10)
    rows = [(n, prose(rng, 100), "journal") for n in range(300)]
    rows += [(n, prose(rng, 100).upper(), "link-farm") for n in range(300, 400)]
    vowels_to_digits = str.maketrans("aeiou", "43107")
    rows += [
        (n, prose(rng, 100).translate(vowels_to_digits), "link-farm")
        for n in range(400, 500)
    ]
    label_rows = [(n, int(n < 300)) for n in range(200, 400)]
    docs = documents(spark, rows)
    labels = make_labels_df(spark, label_rows, "quality")
    features = describe(
        pa.array([prose(rng, 100).translate(vowels_to_digits)]), pa.array([""])
    )[0]
    baseline, cotrained = (
        cotrain_quality(docs, labels, rounds=n, growth=100) for n in (0, 2)
    )
    assert (
        compute_margins(features, baseline.content)
        > 0
        > compute_margins(features, cotrained.content)
    )


@pytest.mark.parametrize("known", [[], [(1, 1)], [(1, 0)]])
def test_quality_classifier_accepts_nonempty_text_when_a_class_is_missing(spark, known):
    docs = documents(spark, [(1, "some words"), (2, "more words"), (3, None)])
    classifier = cotrain_quality(docs, make_labels_df(spark, known, "quality"))
    assert dict(docs.select("doc_id", classifier.score()).collect()) == {
        1: 1,
        2: 1,
        3: 0,
    }


def test_toxicity_model_learns_from_document_labels_and_locates_toxic_sentences(spark):
    rng = random.Random(11)
    true_labels = {doc_id: int(rng.random() < 0.2) for doc_id in range(900)}
    texts = {
        n: (with_insults if is_toxic else prose)(rng, rng.randint(30, 400))
        for n, is_toxic in true_labels.items()
    }
    texts |= dict(enumerate(EDGE_CASE_TEXTS, 1000))
    texts[1100] = prose(rng, 40_000)
    texts[1101] = (
        f"{texts[1100]}. Né {INSULTS[0].upper()}! Calm words. You {INSULTS[1]}, you"
    )
    noisy_labels = [(n, true_labels[n] or int(n % 60 == 0)) for n in range(600)]
    label_rows = [
        *noisy_labels,
        (1000, 0),
        (600, None),
        (601, 0),
        (601, 1),
        (5000, 1),
        (None, 1),
    ]
    docs = documents(spark, [*texts.items(), *[(0, texts[0])] * 50, (None, "no id")])
    model = train_toxicity(
        docs, make_labels_df(spark, label_rows, "toxic"), most_labelled=550
    )

    results = dict(docs.select("doc_id", model.assess()).collect())
    assert (
        np.mean([(results[n].score >= 0.7) == true_labels[n] for n in range(600, 900)])
        >= 0.99
    )
    assert all(0 <= results[n].score < 0.1 for n in (*range(1000, 1008), 1100, None))
    assert results[1101].score >= 0.7
    toxic_sentences = [
        texts[1101].encode()[s.start : s.stop].decode() for s in results[1101].sentences
    ]
    assert toxic_sentences == [f"Né {INSULTS[0].upper()}! ", f"You {INSULTS[1]}, you"]
    filtered_df = model.keep(docs)
    assert filtered_df.columns == docs.columns
    assert {row.doc_id for row in filtered_df.collect()} == {
        n for n in results if results[n].score < 0.7
    }


def test_toxicity_score_counts_distinct_words_of_a_stem_and_ignores_repeats(spark):
    rng = random.Random(14)

    def make_insults(count: int) -> str:
        """Generate ``count`` random, almost always unique inflections of a synthetic insult."""
        return " ".join(INSULTS[0] + str(rng.randrange(10**6)) for _ in range(count))

    counts = {n: (3, 1, *[0] * 8)[n % 10] for n in range(600)}
    rows = [
        (n, f"{prose(rng, 40)}. {make_insults(count)}.") for n, count in counts.items()
    ]
    label_rows = [(n, int(count == 3)) for n, count in counts.items()]
    model = train_toxicity(
        documents(spark, rows), make_labels_df(spark, label_rows, "toxic")
    )
    test_docs = documents(
        spark, enumerate([make_insults(3), make_insults(1), f"{make_insults(1)} " * 30])
    )
    scores = dict(test_docs.select("doc_id", model.assess()["score"]).collect())
    assert (
        scores[0] >= 0.7 and scores[1] == pytest.approx(scores[2]) and scores[2] < 0.3
    )


@pytest.mark.parametrize("known", [[], [(1, 1)], [(1, 0)]])
def test_toxicity_model_keeps_all_documents_when_a_class_is_missing(spark, known):
    docs = documents(spark, [(1, "some words"), (2, None)])
    assert (
        train_toxicity(docs, make_labels_df(spark, known, "toxic")).keep(docs).count()
        == 2
    )


def test_classifiers_handle_empty_input(spark):
    docs = documents(spark, [])
    labels = make_df(spark, [(1, 1, 1)], "doc_id long, quality int, toxic int")
    assert cotrain_quality(docs, labels).keep(docs).collect() == []
    assert train_toxicity(docs, labels).keep(docs).collect() == []


def test_fit_logistic_converges_to_zero_gradient():
    rng = np.random.default_rng(12)
    features = rng.normal(size=(5000, 4))
    targets = (rng.random(5000) < sigmoid(features @ [2, -1, 0, 0.5] + 1)).astype(float)
    weights = fit_logistic(features, targets, penalty=3.0)
    residuals = sigmoid(compute_margins(features, weights)) - targets
    assert np.abs(residuals @ features + 3.0 * weights[:-1]).max() < 1e-2

"""Document quality classifier trained with co-training (Blum and Mitchell, 1998).

One classifier uses content features and the other uses metadata features. In each round, both score
all unlabelled documents, and a sample of each one's high-confidence predictions becomes
pseudo-labels for the other. Finally, each view is calibrated on out-of-fold predictions, and the
blend weights are fitted on those same predictions, so an uninformative view gets a low weight.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spindlecast.functions.draws import SEED, uniform
from spindlecast.llm.arrays import from_binary, to_binary
from spindlecast.llm.frames import (
    binary_labels,
    bounded_sample,
    limit_arrow_batch_size,
    select_texts,
    text_or_empty,
    workbench,
)
from spindlecast.llm.logistic import calibrate, fit_logistic, compute_margins, sigmoid
from spindlecast.llm.memory import releasing_memory
from spindlecast.llm.quality_views import describe
from spindlecast.operators.joins import lookup_join
from spindlecast.operators.ordering import top_k_per_key
from spindlecast.workspace import materialize

_VIEWS = ("content", "about")
_PENALTY = {"content": 0.05, "about": 0.5}
_FOLDS = 3
_PACKED_VIEWS_SCHEMA = "doc_id long, content binary, about binary"


@dataclass(frozen=True)
class QualityClassifier:
    """Calibrated weights for both views, and the ``blend`` weights that combine their log-odds."""

    metadata: tuple[str, ...]
    content: np.ndarray | None = None
    about: np.ndarray | None = None
    blend: np.ndarray | None = None
    pseudo_labels: tuple[int, int] = (
        0,
        0,
    )  # Number of pseudo-labels each view received

    def score(self) -> Column:
        """Return the probability that a document is high quality, given its ``text`` and metadata.

        Null, empty or blank texts score 0, and null metadata values are skipped. If the training
        labels did not include both classes, the model is untrained and all other texts score 1.
        """

        @F.arrow_udf("double")
        def quality(texts: pa.Array, metadata: pa.Array) -> pa.Array:
            content_features, metadata_features, has_words = describe(texts, metadata)
            if self.blend is None:
                return pa.array(has_words.astype(np.float64))
            margins = compute_margins(content_features, self.content), compute_margins(
                metadata_features, self.about
            )
            return pa.array(
                sigmoid(compute_margins(np.column_stack(margins), self.blend))
                * has_words
            )

        return quality(text_or_empty(), _metadata_text(self.metadata))

    def keep(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter to rows that score at least ``threshold``, preserving all columns."""
        limit_arrow_batch_size(docs.sparkSession)
        return docs.filter(self.score() >= threshold)


def cotrain_quality(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = ("source", "lang"),
    label_col: str = "quality",
    rounds: int = 3,
    growth: int = 300,
    min_confidence: float = 0.95,
    most_labelled: int = 20_000,
) -> QualityClassifier:
    """Co-train a classifier on ``labels`` (1 is good, 0 is bad) and all unlabelled ``docs``.

    ``metadata`` lists descriptive columns, such as a source or a URL. Training uses a hash-based
    sample of at most ``most_labelled`` labelled rows. In each round, each view pseudo-labels
    ``growth`` more documents, stratified by class. These are sampled by hash from all predictions
    that reach ``min_confidence``, so tied scores do not affect the result.

    Texts are never truncated, and those without words are excluded from training. Null, conflicting
    and unmatched labels are ignored. Rows are not deduplicated. Other columns are ignored, and
    empty inputs produce an untrained classifier.
    """
    texts = select_texts(docs, _metadata_text(metadata))
    with workbench(docs.sparkSession):
        views = texts.mapInArrow(_pack_views, _PACKED_VIEWS_SCHEMA)
        views = materialize(
            lookup_join(views, binary_labels(labels, label_col), ["doc_id"])
        )
        labelled = bounded_sample(
            views.filter("label IS NOT NULL"), most_labelled, "doc_id"
        )
        labelled = materialize(labelled.withColumn("teacher", F.lit("")))
        positive_rate = labelled.agg(F.avg("label")).first()[0]
        if positive_rate in (None, 0, 1):
            return QualityClassifier(tuple(metadata))

        quotas = [round(growth * prior) for prior in (1 - positive_rate, positive_rate)]
        model = _fit_views(labelled, final=not rounds)
        for round_number in range(1, rounds + 1):
            pseudo_labelled_ids = F.broadcast(
                labelled.filter("teacher <> ''").select("doc_id")
            )
            unlabelled = views.filter("label IS NULL").join(
                pseudo_labelled_ids, "doc_id", "left_anti"
            )
            new_examples = _select_pseudo_labels(
                unlabelled, model, min_confidence, quotas
            )
            labelled = materialize(labelled.unionByName(new_examples))
            model = _fit_views(labelled, final=round_number == rounds)
    counts = tuple(map(int, model.pop("pseudo_labels")))
    return QualityClassifier(tuple(metadata), **model, pseudo_labels=counts)


def _metadata_text(columns: Sequence[str]) -> Column:
    """Concatenate the columns, prefixing each word with its column index to keep them distinct."""
    prefixed = (
        F.regexp_replace(F.col(name).cast("string"), r"[\p{L}\p{N}]+", f"{index}x$0")
        for index, name in enumerate(columns)
    )
    return F.concat_ws(" ", *prefixed).alias("metadata")


@releasing_memory
def _pack_views(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        *views, has_words = describe(batch["text"], batch["metadata"])
        packed = {
            name: to_binary(
                view.astype("<f2").ravel(), np.arange(len(view) + 1) * view.shape[1]
            )
            for name, view in zip(_VIEWS, views)
        }
        yield pa.record_batch({"doc_id": batch["doc_id"], **packed}).filter(has_words)


def _unpack_view(view: pa.Array) -> np.ndarray:
    return from_binary(view, "<f2")[0].reshape(len(view), -1).astype(np.float32)


def _predict_probability(view: str, weights: np.ndarray) -> Column:
    @F.arrow_udf("double")
    def predict(packed: pa.Array) -> pa.Array:
        return pa.array(
            sigmoid(compute_margins(_unpack_view(packed).astype(np.float64), weights))
        )

    return predict(view)


def _select_pseudo_labels(
    unlabelled: DataFrame, model: dict, min_confidence: float, quotas: Sequence[int]
) -> DataFrame:
    """Sample high-confidence rows up to the quota for each ``teacher`` view and ``label``.

    Candidates are counted and downsampled first, so only slightly more than the quota is shuffled.
    """
    probability_entries = [
        expr
        for view in _VIEWS
        for expr in (F.lit(view), _predict_probability(view, model[view]))
    ]
    candidates = (
        unlabelled.withColumn("chances", F.create_map(*probability_entries))
        .select("*", F.explode("chances").alias("teacher", "chance"))
        .filter(F.greatest("chance", 1 - F.col("chance")) >= min_confidence)
        .withColumn("label", F.round("chance"))
    )
    keys = ["teacher", "label"]
    quota = F.lit(quotas)[F.col("label").cast("int")]
    random_value = uniform("pseudo-label", SEED, ["doc_id"])
    sampled = lookup_join(candidates, candidates.groupBy(*keys).count(), keys)
    sampled = sampled.filter(random_value * F.col("count") < 1.1 * (quota + 100))
    ranked = top_k_per_key(sampled, keys, [random_value], max(quotas))
    return ranked.filter(F.col("rank") <= quota).select("doc_id", *_VIEWS, *keys)


def _fit_views(examples: DataFrame, final: bool) -> dict[str, np.ndarray]:
    """Fit each view to the true labels and the other view's pseudo-labels, in one bounded task."""

    def fit(examples: pa.Table) -> pa.Table:
        examples = examples.sort_by([("teacher", "ascending"), ("doc_id", "ascending")])
        labels = examples["label"].to_numpy()
        teacher = examples["teacher"].to_numpy()
        is_ground_truth = teacher == ""
        fold_ids = np.full(len(labels), -1)
        fold_ids[np.argsort(labels[is_ground_truth], kind="stable")] = (
            np.arange(is_ground_truth.sum()) % _FOLDS
        )
        model, out_of_fold_margins = {}, []
        for view in _VIEWS:
            features = _unpack_view(examples[view].combine_chunks())
            is_eligible = teacher != view
            model[view] = fit_logistic(
                features[is_eligible], labels[is_eligible], _PENALTY[view]
            )
            if final:
                margins = np.zeros(len(labels))
                for validation_mask in (fold_ids == fold for fold in range(_FOLDS)):
                    train_mask = is_eligible & ~validation_mask
                    weights = fit_logistic(
                        features[train_mask],
                        labels[train_mask],
                        _PENALTY[view],
                        model[view],
                    )
                    margins[validation_mask] = compute_margins(
                        features[validation_mask], weights
                    )
                slope, intercept = calibrate(
                    margins[is_ground_truth, None], labels[is_ground_truth]
                )
                model[view] *= slope
                model[view][-1] += intercept
                out_of_fold_margins.append(slope * margins[is_ground_truth] + intercept)
        if final:
            model["blend"] = calibrate(
                np.column_stack(out_of_fold_margins), labels[is_ground_truth]
            )
            model["pseudo_labels"] = [
                float((~is_ground_truth & (teacher != view)).sum()) for view in _VIEWS
            ]
        return pa.table(
            {"part": list(model), "values": [list(values) for values in model.values()]}
        )

    model_rows = (
        examples.groupBy()
        .applyInArrow(fit, "part string, values array<double>")
        .collect()
    )
    return {name: np.array(values) for name, values in model_rows}

"""Toxicity classification trained on document labels, with sentence-level attribution.

Spark counts every word and word stem in the labelled documents, and selects as *cues* the features
strongly associated with the toxic ones. A :mod:`~spindlecast.llm.noisy_or` model then learns which
cues make a sentence toxic. Scoring is a single pass with no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spindlecast.llm.arrays import (
    find,
    from_binary,
    offsets_to_row_indices,
    rank_in_run,
    to_binary,
)
from spindlecast.llm.frames import (
    binary_labels,
    bounded_sample,
    limit_arrow_batch_size,
    select_texts,
    text_or_empty,
    workbench,
)
from spindlecast.llm.memory import releasing_memory
from spindlecast.llm.noisy_or import chance, fit_noisy_or, compute_hazards
from spindlecast.llm.words import ALPHANUMERIC, PREFIX_BYTE_MASKS, Words, split_words
from spindlecast.numerics.arrays import splitmix64
from spindlecast.operators.joins import lookup_join
from spindlecast.workspace import materialize

# Prefix lengths in bytes used as stems, so that inflections of a word share features.
_STEM_LENGTHS = (4, 5, 6, 7)

# Minimum log-likelihood ratio of a cue's association with toxic documents.
_MIN_EVIDENCE = 4.0

_WORD_COLUMNS = ("word", "head", "length")
_COUNTS_SCHEMA = "texts long, toxic double"
_ASSESSMENT_SCHEMA = (
    "score double, sentences array<struct<start: long, stop: long, score: double>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """Cue hashes in ascending order, their weights, and the baseline hazard of a text with no cues."""

    cues: np.ndarray
    weights: np.ndarray
    leak: float

    def assess(self, sentence_threshold: float = 0.3) -> Column:
        """Score the ``text`` column, returning a struct of its ``score`` and flagged ``sentences``.

        The score is the probability that the text is toxic. Each sentence scoring at least
        ``sentence_threshold`` is listed with its ``start`` and ``stop`` UTF-8 byte offsets. Texts
        are never truncated. A null or empty text gets the baseline score of any text without cues.
        """

        @F.arrow_udf(f"struct<{_ASSESSMENT_SCHEMA}>")
        def toxicity(texts: pa.Array) -> pa.Array:
            return self._assess(texts, sentence_threshold)

        return toxicity(F.make_valid_utf8(text_or_empty()))

    def keep(self, docs: DataFrame, threshold: float = 0.7) -> DataFrame:
        """Return the rows that score below ``threshold``, preserving all columns."""
        limit_arrow_batch_size(docs.sparkSession)
        return docs.filter(self.assess()["score"] < threshold)

    def _assess(self, texts: pa.Array, sentence_threshold: float) -> pa.StructArray:
        sentences, offsets = split_sentences(texts)
        sentence_idx, cue_idx = _find_cue_occurrences(sentences, self.cues)
        hazards = compute_hazards(
            np.bincount(sentence_idx, self.weights[cue_idx], len(sentences))
        )
        text_idx = offsets_to_row_indices(offsets)
        byte_offsets = from_binary(sentences)[1]
        flagged = np.flatnonzero(chance(hazards) >= sentence_threshold)
        text_starts = byte_offsets[offsets[text_idx[flagged]]]
        spans = pa.StructArray.from_arrays(
            [
                byte_offsets[flagged] - text_starts,
                byte_offsets[flagged + 1] - text_starts,
                chance(hazards[flagged]),
            ],
            ["start", "stop", "score"],
        )
        scores = chance(self.leak + np.bincount(text_idx, hazards, len(texts)))
        spans_per_text = pa.ListArray.from_arrays(
            np.searchsorted(flagged, offsets), spans
        )
        return pa.StructArray.from_arrays(
            [scores, spans_per_text], ["score", "sentences"]
        )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_cues: int = 20_000,
    most_labelled: int = 100_000,
) -> ToxicityModel:
    """Train a model on the ``text`` of the documents that ``labels`` marks as toxic (1) or not (0).

    Cues are counted over all labelled texts, and the ``max_cues`` strongest are selected. Their
    weights are fitted on a hash-based sample of at most ``most_labelled`` texts.

    Identical texts are deduplicated and their labels averaged. Null texts are treated as empty.
    Null, conflicting and unmatched labels are ignored, as are other columns. Without labels, every
    text scores 0.
    """
    labelled = lookup_join(
        select_texts(docs), binary_labels(labels, label_col), ["doc_id"], "inner"
    )
    with workbench(docs.sparkSession):
        examples = labelled.groupBy(F.make_valid_utf8("text").alias("text"))
        examples = materialize(examples.agg(F.avg("label").alias("label")), bulky=True)
        cues, evidence = _select_cues(examples, max_cues)
        bags = examples.withColumn("key", F.xxhash64("text")).mapInArrow(
            partial(_build_cue_bags, cues),
            "key long, label double, sentences array<int>, cues array<int>",
        )

        def fit(bags: pa.Table) -> pa.Table:
            return _fit_cue_weights(
                bags.sort_by("key").combine_chunks().to_batches()[0], evidence
            )

        sample = bounded_sample(materialize(bags), most_labelled, "key")
        fitted = (
            sample.groupBy()
            .applyInArrow(fit, "weights array<double>, leak double")
            .first()
        )
    weights, leak = (
        (np.array(fitted.weights), fitted.leak) if fitted else (np.zeros(0), 0.0)
    )
    return ToxicityModel(cues[weights > 0], weights[weights > 0], leak)


def split_sentences(texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
    """Split texts into a flat array of sentences and per-text offsets, preserving every byte.

    A sentence ends with a line break, or with a space after ``.``, ``!`` or ``?``.
    """
    data, byte_offsets = from_binary(texts)
    boundaries = np.append(False, data == ord("\n"))
    is_terminator = np.isin(np.arange(256), list(b".!?"))
    before_spaces = np.flatnonzero(data[1:] == ord(" "))
    boundaries[before_spaces[is_terminator[data[before_spaces]]] + 2] = boundaries[
        byte_offsets
    ] = True
    boundaries = np.flatnonzero(boundaries)
    return to_binary(data, boundaries), np.searchsorted(boundaries, byte_offsets)


def _split_lowercase_words(texts: pa.Array) -> Words:
    return split_words(
        pc.utf8_lower(texts.cast(pa.binary()).view(pa.string())), ALPHANUMERIC
    )


def _features(
    hashes: np.ndarray, prefixes: np.ndarray, lengths: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield word indices and feature hashes, first for whole words and then for each stem length."""
    yield np.arange(len(hashes)), hashes.view(np.int64)
    for length in _STEM_LENGTHS:
        word_indices = np.flatnonzero(lengths >= length)
        stem_hashes = splitmix64(
            prefixes[word_indices].view(np.uint64) & PREFIX_BYTE_MASKS[length]
        )
        yield word_indices, stem_hashes.view(np.int64)


def _find_cue_occurrences(
    sentences: pa.Array, cues: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sentence index and cue index of each cue occurrence, sorted in that order.

    A cue counts once per distinct matching word in a sentence, so two different insults with the
    same stem count twice, while a repeated word counts only once.
    """
    prefilter = np.zeros(2**18, bool)
    prefilter[cues % len(prefilter)] = True
    words = _split_lowercase_words(sentences)
    matches = []
    sentence_idx = offsets_to_row_indices(words.offsets)
    word_hashes = words.hashes.view(np.int64)
    for word_indices, hashes in _features(
        words.hashes, words.heads, words.stops - words.starts
    ):
        candidates = np.flatnonzero(prefilter[hashes & (len(prefilter) - 1)])
        candidate_words = word_indices[candidates]
        cue_idx = find(cues, hashes[candidates])
        matches.append(
            np.column_stack(
                [sentence_idx[candidate_words], cue_idx, word_hashes[candidate_words]]
            )[cue_idx >= 0]
        )
    sentence_idx, cue_idx, _ = np.unique(np.concatenate(matches), axis=0).T
    return sentence_idx, cue_idx


@releasing_memory
def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute each word's document frequency per batch, both overall and among toxic texts."""
    for batch in batches:
        words = _split_lowercase_words(batch["text"])
        encoded = pa.array(words.hashes.view(np.int64)).dictionary_encode()
        codes = encoded.indices.to_numpy()
        pairs = np.sort(offsets_to_row_indices(words.offsets) << 32 | codes)
        text_idx, vocab_idx = np.divmod(pairs[rank_in_run(pairs) == 0], 2**32)
        occurrence_idx = np.zeros(len(encoded.dictionary), np.int64)
        occurrence_idx[codes] = np.arange(len(codes))
        yield pa.record_batch(
            {
                "word": encoded.dictionary,
                "head": words.heads[occurrence_idx].view(np.int64),
                "length": words.stops[occurrence_idx] - words.starts[occurrence_idx],
                "texts": np.bincount(vocab_idx),
                "toxic": np.bincount(
                    vocab_idx, batch["label"].to_numpy()[text_idx]
                ).astype(np.float64),
            }
        )


@releasing_memory
def _emit_feature_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit each word's counts once for the word itself and once for each of its stems."""
    for batch in batches:
        for word_indices, hashes in _features(
            *(batch[name].to_numpy() for name in _WORD_COLUMNS)
        ):
            counts = batch.select(["texts", "toxic"]).take(word_indices)
            yield counts.append_column("feature", pa.array(hashes))


def _select_cues(examples: DataFrame, max_cues: int) -> tuple[np.ndarray, np.ndarray]:
    """Select the features most strongly associated with toxic texts.

    Returns their hashes in ascending order and their log-likelihood ratios. Only words are counted
    in the texts; a stem's counts are summed over the words that share it.
    """
    sum_exprs = [F.sum(name).alias(name) for name in ("texts", "toxic")]
    words = examples.mapInArrow(
        _count_words, f"word long, head long, length long, {_COUNTS_SCHEMA}"
    )
    words = materialize(words.groupBy(*_WORD_COLUMNS).agg(*sum_exprs))
    base_rate = (
        words.filter("texts > 1")
        .agg(F.try_divide(F.sum("toxic"), F.sum("texts")))
        .first()[0]
    )
    if base_rate in (None, 0, 1):
        return np.zeros(0, np.int64), np.zeros(0)
    counts = words.mapInArrow(_emit_feature_counts, f"{_COUNTS_SCHEMA}, feature long")
    counts = counts.groupBy("feature").agg(*sum_exprs).filter("texts > 1")
    toxic_rate = F.col("toxic") / F.col("texts")
    nontoxic_log_ratio = F.nvl(F.log((1 - toxic_rate) / (1 - base_rate)), F.lit(0))
    evidence = F.col("texts") * (
        toxic_rate * F.log(toxic_rate / base_rate)
        + (1 - toxic_rate) * nontoxic_log_ratio
    )
    candidates = counts.filter(toxic_rate >= min(3 * base_rate, (1 + base_rate) / 2))
    significant = candidates.select("feature", evidence.alias("evidence")).filter(
        evidence >= _MIN_EVIDENCE
    )
    cues = (
        significant.orderBy(F.desc("evidence"), "feature")
        .limit(max_cues)
        .toArrow()
        .sort_by("feature")
    )
    return cues["feature"].to_numpy(), cues["evidence"].to_numpy()


@releasing_memory
def _build_cue_bags(
    cues: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode each labelled text as the cue occurrences in its sentences."""
    for batch in batches:
        sentences, offsets = split_sentences(batch["text"])
        sentence_idx, cue_idx = _find_cue_occurrences(sentences, cues)
        bag_offsets = np.searchsorted(sentence_idx, offsets)
        sentence_idx -= offsets[offsets_to_row_indices(bag_offsets)]
        yield pa.record_batch(
            {
                "key": batch["key"],
                "label": batch["label"],
                "sentences": pa.ListArray.from_arrays(
                    bag_offsets, sentence_idx.astype(np.int32)
                ),
                "cues": pa.ListArray.from_arrays(bag_offsets, cue_idx.astype(np.int32)),
            }
        )


def _fit_cue_weights(bags: pa.RecordBatch, evidence: np.ndarray) -> pa.Table:
    text_idx = pc.list_parent_indices(bags["cues"]).to_numpy()
    local_sentence_idx = bags["sentences"].flatten().to_numpy()
    sentence_keys, sentence_idx = np.unique(
        text_idx << 32 | local_sentence_idx, return_inverse=True
    )
    weights, leak = fit_noisy_or(
        bags["label"].to_numpy(),
        sentence_keys >> 32,
        sentence_idx,
        bags["cues"].flatten().to_numpy(),
        prices=0.05 + _MIN_EVIDENCE / evidence,
    )
    return pa.table(
        {"weights": pa.array([weights], pa.list_(pa.float64())), "leak": [leak]}
    )

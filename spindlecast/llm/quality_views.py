"""Feature extraction for the quality classifier's two views. The feature sets are disjoint.

Content
    Hashed word frequencies, character-class bigram frequencies, and repetition rates of words and
    word trigrams.
Metadata
    Hashed word frequencies from the metadata columns, plus layout features based on the number and
    length of the document's words and lines.
"""

from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spindlecast.llm.arrays import from_binary, offsets_to_row_indices
from spindlecast.llm.words import ALPHANUMERIC, Words, shingles, split_words

# Character classes. Non-ASCII bytes count as lowercase; other unlisted bytes share an extra class.
_CHAR_CLASSES = (
    ascii_lowercase,
    ascii_uppercase,
    digits,
    " \t",
    "\r\n",
    ".,;:'\"-()",
    "!?",
)
_BYTE_TO_CHAR_CLASS = bytes(
    next(
        (n for n, chars in enumerate(_CHAR_CLASSES) if chr(b) in chars),
        0 if b > 127 else len(_CHAR_CLASSES),
    )
    for b in range(256)
)
_N_CHAR_CLASSES = len(_CHAR_CLASSES) + 1

_WORD_BUCKETS = 256
_METADATA_BUCKETS = 128
_LAYOUT_BINS = 16


def describe(
    texts: pa.Array, metadata: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return content and metadata features for the full texts, and a mask of texts with words."""
    words = split_words(texts)
    n_words = np.diff(words.offsets)
    content_features = [
        _sqrt_frequencies(_bucket_counts(words, _WORD_BUCKETS)),
        2 * _sqrt_frequencies(_count_char_class_bigrams(texts)),
        2 * _repetition_features(words),
    ]
    n_bytes = pc.binary_length(texts).to_numpy() + 1
    n_lines = pc.count_substring(texts.cast(pa.binary()), "\n").to_numpy() + 1
    metadata_features = [
        _sqrt_frequencies(
            _bucket_counts(split_words(metadata, ALPHANUMERIC), _METADATA_BUCKETS)
        ),
        _thermometer_encode(n_bytes, 16, 2**19),
        _thermometer_encode(n_lines, 1, 2**12),
        _thermometer_encode((n_words + 1) / n_lines, 1, 2**10),
        _thermometer_encode(n_bytes / np.maximum(n_words, 1), 2, 16),
    ]
    return (
        np.hstack(content_features, dtype=np.float32),
        np.hstack(metadata_features, dtype=np.float32),
        n_words > 0,
    )


def _bucket_counts(words: Words, n_buckets: int) -> np.ndarray:
    flat_indices = offsets_to_row_indices(words.offsets) * n_buckets + (
        words.hashes % n_buckets
    ).view(np.int64)
    return np.bincount(
        flat_indices, minlength=(len(words.offsets) - 1) * n_buckets
    ).reshape(-1, n_buckets)


def _sqrt_frequencies(counts: np.ndarray) -> np.ndarray:
    """Return square roots of relative frequencies, a unit vector independent of text length."""
    return np.sqrt(
        counts / np.maximum(counts.sum(axis=1, keepdims=True), 1), dtype=np.float32
    )


def _count_char_class_bigrams(texts: pa.Array) -> np.ndarray:
    data, offsets = from_binary(texts)
    char_classes = np.frombuffer(
        data.tobytes().translate(_BYTE_TO_CHAR_CLASS), np.uint8
    )
    bigrams = np.roll(char_classes, 1) * _N_CHAR_CLASSES + char_classes
    counts = [
        np.bincount(row[1:], minlength=_N_CHAR_CLASSES**2)
        for row in np.split(bigrams, offsets[1:-1])
    ]
    return np.reshape(counts, (len(texts), _N_CHAR_CLASSES**2))


def _repetition_features(words: Words) -> np.ndarray:
    """Return each text's fractions of consecutive duplicate words and duplicate word trigrams."""
    trigrams, offsets = shingles(words, 3)
    for start, stop in zip(offsets, offsets[1:]):
        trigrams[start:stop].sort()
    return np.column_stack(
        [
            _duplicate_fraction(words.hashes, words.offsets),
            _duplicate_fraction(trigrams, offsets),
        ]
    )


def _duplicate_fraction(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    row_indices = offsets_to_row_indices(offsets)
    duplicate_row_indices = row_indices[1:][
        (values[1:] == values[:-1]) & (row_indices[1:] == row_indices[:-1])
    ]
    return np.bincount(duplicate_row_indices, minlength=len(offsets) - 1) / np.maximum(
        np.diff(offsets), 1
    )


def _thermometer_encode(values: np.ndarray, low: float, high: float) -> np.ndarray:
    """Flag the log-spaced thresholds each value exceeds, so a linear model can fit nonlinearity."""
    return values[:, None] > np.geomspace(low, high, _LAYOUT_BINS)

"""Deterministic, hash-based random sampling that depends only on a seed and the data.

Unlike ``rand`` and ``randomSplit``, results are independent of row order and partitioning, and
are stable across task retries.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 42


def _seeded_hash(salt: str, seed: int, columns: Sequence[str]) -> Column:
    # xxhash64 skips nulls, so add null flags to distinguish (null, "a") from ("a", null).
    null_flags = [F.isnull(column) for column in columns]
    return F.xxhash64(F.lit(f"{salt}/{seed}"), *columns, *null_flags)


def uniform(salt: str, seed: int, columns: Sequence[str]) -> Column:
    """Return a uniform value in [0, 1) keyed by ``columns``. Each salt samples independently."""
    return F.shiftrightunsigned(_seeded_hash(salt, seed, columns), 11) / float(2**53)


def uniform_int(bound: int, salt: str, seed: int, columns: Sequence[str]) -> Column:
    """Return a uniform integer in [0, ``bound``) keyed by ``columns``."""
    return F.pmod(_seeded_hash(salt, seed, columns), F.lit(bound))


def position_in_sample(
    index: Column,
    k: int,
    population_size: Column,
    salt: str,
    seed: int,
    columns: Sequence[str],
) -> Column:
    """Return the 1-based position of ``index`` in a random sample, or null if it is not sampled.

    Samples ``k`` integers from 1 to ``population_size`` without replacement. Every subset is
    equally likely, and the cost depends only on ``k`` (Bentley and Floyd 1987). If
    ``population_size`` is at most ``k``, the entire population is sampled.
    """
    n_unsampled = F.greatest(population_size - k, F.lit(0))
    key_hash = _seeded_hash(salt, seed, columns)
    candidates = [
        1 + F.pmod(F.xxhash64(key_hash, F.lit(i)), n_unsampled + i)
        for i in range(1, k + 1)
    ]

    def add_to_sample(acc: Column, candidate: Column) -> Column:
        fallback = n_unsampled + F.size(acc) + 1
        selected = F.when(F.array_contains(acc, candidate), fallback).otherwise(
            candidate
        )
        return F.concat(acc, F.array(selected))

    sample = F.aggregate(
        F.array(*candidates), F.array().cast("array<bigint>"), add_to_sample
    )
    # This cheap check rules out most indices before the slower array functions are evaluated.
    may_be_sampled = (index > n_unsampled) | index.isin(*candidates)
    position = F.array_position(sample, index)
    return F.when(may_be_sampled & (position > 0), position)

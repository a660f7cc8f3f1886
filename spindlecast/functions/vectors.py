"""Column expressions for ``array<double>`` feature vectors and their bounding boxes."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def vector(columns: Sequence[str]) -> Column:
    """Assemble the columns, in order and unscaled, into an array column named ``features``."""
    values = ", ".join(f"double(`{column}`)" for column in columns)
    return F.expr(f"array({values})").alias("features")


def squared_norm(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x * x)


def _elementwise_subtract(left: Column, right: Column) -> Column:
    return F.zip_with(left, right, lambda a, b: a - b)


def _elementwise_max(left: Column, right: Column) -> Column:
    return F.zip_with(left, right, lambda a, b: F.greatest(a, b))


def _elementwise_min(left: Column, right: Column) -> Column:
    return F.zip_with(left, right, lambda a, b: F.least(a, b))


def bounding_box(vectors: Column) -> Column:
    """Return the ``low`` and ``high`` bounding box corners of a non-empty array of vectors."""
    first = F.get(vectors, 0)
    return F.struct(
        F.aggregate(vectors, first, _elementwise_min).alias("low"),
        F.aggregate(vectors, first, _elementwise_max).alias("high"),
    )


def min_squared_distance(a: Column, b: Column) -> Column:
    """Return the minimum squared distance between a point in box ``a`` and one in box ``b``."""
    gaps = _elementwise_max(
        _elementwise_subtract(a["low"], b["high"]),
        _elementwise_subtract(b["low"], a["high"]),
    )
    return squared_norm(F.filter(gaps, lambda gap: gap > 0))


def max_squared_distance(a: Column, b: Column) -> Column:
    """Return the maximum squared distance between a point in box ``a`` and one in box ``b``."""
    return squared_norm(
        _elementwise_max(
            _elementwise_subtract(a["high"], b["low"]),
            _elementwise_subtract(b["high"], a["low"]),
        )
    )

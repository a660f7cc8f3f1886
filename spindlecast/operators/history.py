"""Per-drive time series operators: row ordering and deltas between consecutive readings.

Inputs must have no missing numeric values. Rows are ordered by date and then by feature values, so
the order is deterministic even with duplicate dates. ``keys`` identifies each series.
"""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindlecast.operators.joins import LookupTable
from spindlecast.operators.ordering import top_k_per_key, add_row_numbers
from spindlecast.operators.windows import is_in_dates, offset_date_literal
from spindlecast.schema import DELTA_PREFIX, DRIVE, Features, feature_columns

# For nearly every drive, consecutive readings are at most this many days apart.
TYPICAL_GAP_DAYS = 3

# Returns the last-seen dates of drives with no readings in the lookback window before ``since``.
LastSeenLookup = Callable[[DataFrame], Sequence[date]]


def number_history(
    readings: DataFrame, features: Features, keys: Sequence[str] = DRIVE
) -> DataFrame:
    """Add ``seq``, the 1-based row number within each drive's history."""
    order_by = ["reading_date", *feature_columns(features)]
    return add_row_numbers(readings, keys, order_by).drop("key_rows")


def latest_records(
    readings: DataFrame, features: Features, k: int, keys: Sequence[str] = DRIVE
) -> DataFrame:
    """Return each drive's latest ``k`` rows with a 1-based ``recency``. Null dates rank oldest."""
    newest_first = [
        F.desc(column) for column in ("reading_date", *feature_columns(features))
    ]
    return top_k_per_key(readings, keys, newest_first, k, rank="recency")


def add_deltas(
    readings: DataFrame,
    features: Features,
    keys: Sequence[str] = DRIVE,
    largest: Sequence[str] = (),
) -> DataFrame:
    """Add ``seq`` and ``del_<feature>``, the delta from the drive's previous row.

    The first row's delta is 0. Deltas are not normalized by elapsed days. The same pass also adds
    ``largest_<name>``, the per-drive maximum, for each column in ``largest``.
    """
    columns = feature_columns(features)
    lagged = add_row_numbers(
        readings, keys, ["reading_date", *columns], columns, largest
    )
    deltas = [
        f"coalesce(`{c}` - `previous_{c}`, 0) AS `{DELTA_PREFIX}{c}`" for c in columns
    ]
    return lagged.selectExpr("*", *deltas).drop(
        "key_rows", *(f"previous_{c}" for c in columns)
    )


def with_lookback(
    target_history: DataFrame,
    history: DataFrame,
    start_date: date | None,
    keys: Sequence[str] = DRIVE,
    last_seen_lookup: LastSeenLookup | None = None,
) -> DataFrame:
    """Return each drive's rows from ``since`` onward, plus the lookback rows needed for deltas.

    ``target_history`` is the ``history`` of the target drives with a ``since`` column, which must
    not precede ``start_date``. Only the few drives with a gap just before ``since`` need older
    history, so it is scanned but not shuffled. ``last_seen_lookup`` prunes that scan by date.
    """
    day, since = F.col("reading_date"), F.col("since")
    recent = target_history.filter(
        day >= offset_date_literal(start_date, -TYPICAL_GAP_DAYS)
    ).filter(day >= since - TYPICAL_GAP_DAYS)
    gap_drives = recent.groupBy(*keys, "since").agg(
        F.every(day >= since).alias("silent")
    )
    gap_drives = LookupTable(gap_drives.filter("silent").drop("silent"), keys)
    if last_seen_lookup:
        history = history.filter(
            is_in_dates("reading_date", last_seen_lookup(gap_drives.rows))
        )
    return recent.unionByName(gap_drives.join(history, "inner").filter(day < since))


def deltas_from_lookback(
    df: DataFrame,
    features: Features,
    keys: Sequence[str] = DRIVE,
    largest: Sequence[str] = (),
) -> DataFrame:
    """Add deltas to the result of :func:`with_lookback`, then drop the lookback rows."""
    with_deltas = add_deltas(df, features, keys, largest)
    return with_deltas.filter("reading_date >= since").drop("seq", "since")

"""Date windows relative to a backtest date, ``as_of``.

The trailing (training) window covers the ``days`` dates before ``as_of``. The forward
(verification) window covers ``as_of`` itself and the ``days`` dates after it.
"""

from collections.abc import Collection, Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WEEK = 7


def offset_date_literal(day: date | None, days: int) -> Column:
    """Return the date ``days`` after ``day`` as a constant, which allows predicate pushdown."""
    return F.date_add(F.lit(day).cast("date"), days)


def filter_trailing_window(df: DataFrame, days: int = WEEK) -> DataFrame:
    """Keep rows within the training window of their ``as_of`` date."""
    return _filter_date_range(df, -days, -1)


def filter_forward_window(df: DataFrame, days: int = WEEK) -> DataFrame:
    """Keep rows within the verification window of their ``as_of`` date."""
    return _filter_date_range(df, 0, days)


def filter_as_of_day(df: DataFrame) -> DataFrame:
    """Keep rows whose ``reading_date`` equals their ``as_of`` date."""
    return _filter_date_range(df, 0, 0)


def _filter_date_range(df: DataFrame, start_offset: int, end_offset: int) -> DataFrame:
    return df.filter(
        F.col("reading_date").between(
            F.col("as_of") + start_offset, F.col("as_of") + end_offset
        )
    )


def observed_days(readings: DataFrame) -> list[date]:
    """Return the distinct reading dates in ascending order.

    Collecting is safe because the result grows with the date range, not with the fleet size.
    """
    date_rows = readings.select("reading_date").dropna().distinct().collect()
    return sorted(row.reading_date for row in date_rows)


def latest_day(readings: DataFrame, settled_for: int = 0) -> date | None:
    """Return the latest observed date at least ``settled_for`` days before the maximum date."""
    days = observed_days(readings)
    return max(
        (day for day in days if (days[-1] - day).days >= settled_for), default=None
    )


def eligible_days(calendar: Sequence[date], days: int = WEEK) -> list[date]:
    """Return the dates in an ascending ``calendar`` that have a non-empty training window."""
    return [
        day
        for previous_day, day in pairwise(calendar)
        if (day - previous_day).days <= days
    ]


def explode_as_of_dates(df: DataFrame, start_offset: int, end_offset: int) -> DataFrame:
    """Repeat each row for every ``as_of`` ``start_offset`` to ``end_offset`` days after its date.

    Equivalent to a range join with a date table, but avoids Spark's nested loop join.
    """
    offsets = F.explode(F.sequence(F.lit(start_offset), F.lit(end_offset)))
    exploded = df.withColumn("as_of", offsets)
    return exploded.withColumn("as_of", F.date_add("reading_date", "as_of"))


def explode_trailing_windows(
    df: DataFrame, days: int = WEEK, calendar: Collection[date] | None = None
) -> DataFrame:
    """Repeat each row for every ``as_of`` date whose training window contains it.

    If ``calendar`` is omitted, all dates are included, even those without readings.
    """
    windows = explode_as_of_dates(df, 1, days)
    return (
        windows if calendar is None else windows.filter(is_in_dates("as_of", calendar))
    )


def is_in_dates(column: str, days: Collection[date]) -> Column:
    """Build an ``IN`` predicate matching a date column to ``days``. Supports partition pruning."""
    date_literals = ", ".join(f"DATE'{day.isoformat()}'" for day in sorted(days))
    return F.expr(f"{column} IN ({date_literals})") if days else F.lit(False)


def add_days(day: date, days: int) -> date:
    """Add ``days`` to a date, clamping to the valid range so sentinel dates do not overflow."""
    return date.fromordinal(min(max(day.toordinal() + days, 1), date.max.toordinal()))


def days_around(
    days: Collection[date], start_offset: int, end_offset: int
) -> set[date]:
    """Return all dates ``start_offset`` to ``end_offset`` days after any of ``days``, inclusive."""
    return {
        add_days(day, offset)
        for day in days
        for offset in range(start_offset, end_offset + 1)
    }

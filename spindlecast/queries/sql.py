"""Shared subqueries and expressions used to build the reference SQL for each query."""

from collections.abc import Sequence

from spindlecast.schema import (
    ERROR_FEATURES,
    HOLDOUT_FEATURES,
    READING_TYPES,
    SMART_COLUMNS,
    with_delta_columns,
)

DRIVE_KEY = "serial_number, model"
ERROR_COLUMNS = ", ".join(ERROR_FEATURES)
ERROR_AND_DELTA_COLUMNS = ", ".join(with_delta_columns(ERROR_FEATURES))
HOLDOUT_COLUMNS = ", ".join(HOLDOUT_FEATURES)

_ZERO_FILLED = ", ".join(
    f"coalesce({c}, 0) AS {c}" for c in ("failure", *SMART_COLUMNS)
)


def zero_filled(table: str) -> str:
    return f"(SELECT * REPLACE ({_ZERO_FILLED}) FROM {table})"


def dated_rows(table: str) -> str:
    return f"(SELECT * FROM {zero_filled(table)} WHERE reading_date IS NOT NULL)"


def deltas(columns: Sequence[str]) -> str:
    """Build expressions for each column's delta from the previous row in the ``history`` window."""
    return ", ".join(
        f"coalesce({c} - lag({c}) OVER history, 0) AS del_{c}" for c in columns
    )


def with_deltas(table: str, columns: Sequence[str] = ERROR_FEATURES) -> str:
    """Build a subquery that adds ``seq`` and deltas for ``columns`` to a table's dated rows."""
    return f"""(
        SELECT *, row_number() OVER history AS seq, {deltas(columns)}
        FROM {dated_rows(table)}
        WINDOW history AS (
            PARTITION BY {DRIVE_KEY} ORDER BY reading_date, {", ".join(columns)}, failure))"""


def feature_rows(table: str) -> str:
    """Build a subquery for each dated row's drive key, date and ``features``, including deltas."""
    return f"""(
        SELECT {DRIVE_KEY}, reading_date, [{ERROR_AND_DELTA_COLUMNS}]::DOUBLE[] AS features
        FROM {with_deltas(table)})"""


def with_drive_label(table: str) -> str:
    """Build a subquery that adds ``label`` and ``failure_date``, keeping only labelled drives."""
    return f"""(
        SELECT *, max(coalesce(failure, 0)) OVER drive AS label,
               min(reading_date) FILTER (failure = 1) OVER drive AS failure_date
        FROM {table}
        WINDOW drive AS (PARTITION BY {DRIVE_KEY})
        QUALIFY label IN (0, 1))"""


def with_forward_label(table: str) -> str:
    """Build a subquery that adds a forward-looking ``label`` to dated rows.

    The label is the drive's maximum failure flag from the reading date through 7 days later.
    """
    return f"""(
        SELECT *, max(failure) OVER (
            PARTITION BY {DRIVE_KEY} ORDER BY reading_date
            RANGE BETWEEN CURRENT ROW AND INTERVAL 7 DAYS FOLLOWING) AS label
        FROM {table})"""


def decision(columns: str) -> str:
    """Build the RBF SVM decision function over ``columns``, using the joined classifier row."""
    squared_distance = f"list_distance(s.features, [{columns}]::DOUBLE[]) ** 2"
    kernel_terms = (
        f"[s.coef * exp(-gamma * {squared_distance}) FOR s IN support_vectors]"
    )
    return f"intercept + coalesce(list_sum({kernel_terms}), 0)"


def outcome_counts(alarm_condition: str) -> str:
    """Build confusion count aggregates, treating ``alarm_condition`` as a failure prediction."""
    return f"""
        count(*) FILTER (label = 1 AND {alarm_condition}) AS tp, count(*) FILTER (label = 1) AS positives,
        count(*) FILTER (label = 0 AND {alarm_condition}) AS fp, count(*) FILTER (label = 0) AS negatives"""


RATES = """
    coalesce(100e0 * tp / nullif(positives, 0), 0) AS detection_pct,
    coalesce(100e0 * fp / nullif(negatives, 0), 0) AS false_alarm_pct"""

READINGS = zero_filled("drive_readings")
DATED_READINGS = dated_rows("drive_readings")
CALENDAR = f"(SELECT DISTINCT reading_date AS as_of FROM {DATED_READINGS})"


def training_windows(calendar: str = CALENDAR) -> str:
    """Build a subquery for the 7 days before each ``as_of``, labelled per drive and window."""
    return f"""(
        SELECT *, max(failure) OVER (PARTITION BY as_of, {DRIVE_KEY}) AS label
        FROM {DATED_READINGS} JOIN {calendar} ON reading_date BETWEEN as_of - 7 AND as_of - 1)"""


SCORED_READINGS = f"""(
    SELECT {DRIVE_KEY}, reading_date, failure, {decision(ERROR_COLUMNS)} AS decision
    FROM {DATED_READINGS} JOIN model_classifiers USING (model))"""

LATEST_MESSAGES = f"""(
    SELECT * FROM reading_feed
    WHERE serial_number IS NOT NULL AND model IS NOT NULL AND reading_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY {DRIVE_KEY}, reading_date ORDER BY received_at DESC, message_id DESC) = 1)"""


def parse_integer(expr: str, data_type: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '-?[0-9]+') THEN try_cast({expr} AS {data_type}) END"


def parse_number_or_zero(expr: str) -> str:
    is_decimal = rf"regexp_full_match({expr}, '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')"
    number = f"try_cast({expr} AS DOUBLE)"
    return f"CASE WHEN {is_decimal} AND isfinite({number}) THEN {number} ELSE 0 END"


def parse_iso_date(expr: str) -> str:
    is_iso = f"regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {expr} >= '0001'"
    return f"CASE WHEN {is_iso} THEN try_cast({expr} AS DATE) END"


def field(name: str) -> str:
    return f"nullif(fields[list_position(names, '{name}')], '')"


_SPLIT_LINES = """(
    SELECT *, CASE WHEN (len(line_text) - len(replace(line_text, '"', ''))) % 2 = 0 THEN [
        CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END
        FOR f IN regexp_extract_all(line_text || ',', '((?:"[^"]*"|[^",])*),', 1)] END AS fields
    FROM csv_lines)"""

CSV_HEADERS = f"""(
    SELECT file_name, line_no AS header_no, line_text AS header_text, coalesce(fields, []) AS names
    FROM {_SPLIT_LINES}
    QUALIFY line_no = min(line_no) OVER (PARTITION BY file_name))"""

_INTEGER_TYPES = {
    name: data_type
    for name, data_type in READING_TYPES.items()
    if data_type.endswith("int")
}

# All data lines, parsed into typed reading columns with a rejection reason (null if valid).
CSV_LINES = f"""(
    SELECT file_name, line_no, names, fields,
           {parse_iso_date(field("date"))} AS reading_date,
           {field("serial_number")} AS serial_number,
           {field("model")} AS model,
           {", ".join(f"{parse_integer(field(name), data_type)} AS {name}" for name, data_type in _INTEGER_TYPES.items())},
           CASE WHEN len(fields) IS DISTINCT FROM len(names) THEN 'bad_shape'
                WHEN {field("date")} IS NOT NULL AND reading_date IS NULL THEN 'bad_date'
                WHEN {" OR ".join(f"{field(name)} IS NOT NULL AND {name} IS NULL" for name in _INTEGER_TYPES)}
                    THEN 'bad_number' END AS reason
    FROM {_SPLIT_LINES} JOIN {CSV_HEADERS} USING (file_name)
    WHERE line_no > header_no)"""

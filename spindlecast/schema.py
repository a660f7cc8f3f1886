"""Column names, column types and the standard feature sets."""

from collections.abc import Iterable, Mapping, Sequence

# Composite drive key: serial numbers are not unique across hardware models.
DRIVE = ("serial_number", "model")
DRIVE_DAY_KEY = (*DRIVE, "reading_date")

# Training granularities for the daily classifiers, mapped to their grouping columns.
FLEET = "fleet"
GROUP_KEYS = {FLEET: (), "model": ("model",)}

HEALTHY = 0
FAILED = 1

Features = Sequence[int | str]


def feature_columns(features: Iterable[int | str]) -> tuple[str, ...]:
    """Resolve feature names or S.M.A.R.T. attribute numbers to unique column names.

    A number expands to the attribute's normalized column followed by its raw column.
    """
    columns: list[str] = []
    for feature in features:
        if isinstance(feature, int):
            columns += [f"smart_{feature}_normalized", f"smart_{feature}_raw"]
        else:
            columns.append(feature)
    return tuple(dict.fromkeys(columns))


DELTA_PREFIX = "del_"


def with_delta_columns(features: Features) -> tuple[str, ...]:
    """Return the feature column names followed by their delta column names."""
    columns = feature_columns(features)
    return (*columns, *(DELTA_PREFIX + column for column in columns))


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to SQL types."""
    return ", ".join(f"{name} {dtype}" for name, dtype in column_types.items())


# All S.M.A.R.T. attributes stored in the readings table.
SMART_COLUMNS = feature_columns([1, 3, 5, 7, 9, 12, 187, 188, 194, 197, 198])

# Holdout evaluation features: read errors, spin-up time, reallocated sectors, seek errors,
# power-on hours, temperature and pending sectors.
HOLDOUT_FEATURES = feature_columns([1, 3, 5, 7, 9, 194, 197])

# Error indicators used by the backtest, which also adds their deltas from the previous record.
ERROR_FEATURES = (
    "smart_1_normalized",
    "smart_5_raw",
    "smart_187_normalized",
    "smart_188_raw",
    "smart_197_normalized",
    "smart_198_raw",
)

READING_TYPES = {
    "reading_date": "date",
    "serial_number": "string",
    "model": "string",
    "capacity_bytes": "bigint",
    "failure": "int",
    **dict.fromkeys(SMART_COLUMNS, "bigint"),
}

# Feed message schema: the reading columns plus delivery metadata.
MESSAGE_TYPES = {**READING_TYPES, "message_id": "bigint", "received_at": "timestamp"}

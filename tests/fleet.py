"""A small drive fleet with a wide range of data quality issues. All data is synthetic."""

import random
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from spindlecast.schema import (
    ERROR_FEATURES,
    MESSAGE_TYPES,
    READING_TYPES,
    SMART_COLUMNS,
)

PLACEHOLDER_SERIAL = "0000000000"

# Day offsets: one trial day, a long gap, then two weeks with one day missing.
DAYS = [-12, *range(7), *range(8, 15)]

_ARROW_TYPES = {
    "date": pa.date32(),
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "support": pa.list_(
        pa.struct({"coef": pa.float64(), "features": pa.list_(pa.float64())})
    ),
}
_CLASSIFIER_TYPES = {
    "gamma": "double",
    "intercept": "double",
    "support_vectors": "support",
}
_TABLE_SCHEMAS = {
    "drive_readings": READING_TYPES,
    "reading_feed": MESSAGE_TYPES,
    "csv_lines": {"file_name": "string", "line_no": "bigint", "line_text": "string"},
    "drive_models": {"model": "string", "maker": "string", "product_family": "string"},
    "model_classifiers": {"model": "string", **_CLASSIFIER_TYPES},
    "day_classifiers": {"as_of": "date", **_CLASSIFIER_TYPES},
}

CATALOG = [
    {"model": "Alpha", "maker": "Aster", "product_family": "Dawn"},
    {"model": "Bëta 2", "maker": "Aster", "product_family": None},
    {"model": "Retired", "maker": "Borage", "product_family": "Dusk"},
]


@dataclass(frozen=True)
class Fleet:
    """A data directory and its rows. The well-formed CSV lines contain the same readings."""

    folder: str
    readings: list[dict]
    messages: list[dict]


def day(offset: int | None) -> date | None:
    return None if offset is None else date(2024, 2, 20) + timedelta(offset)


def reading(
    serial: str | None, model: str | None, day_offset: int | None, failure=0, **values
) -> dict:
    keys = {"reading_date": day(day_offset), "serial_number": serial, "model": model}
    return dict.fromkeys(READING_TYPES) | keys | {"failure": failure} | values


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for name, column_types in _TABLE_SCHEMAS.items():
        schema = pa.schema(
            {column: _ARROW_TYPES[dtype] for column, dtype in column_types.items()}
        )
        table = pa.Table.from_pylist(tables.get(name, []), schema)
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def _make_smart_values(rng: random.Random, wear: int = 0) -> dict:
    values = {
        column: 100 if column.endswith("normalized") else 0 for column in SMART_COLUMNS
    }
    values |= {
        "capacity_bytes": 4 * 10**12,
        "smart_1_normalized": 100 + rng.randrange(4),
        "smart_5_raw": wear + rng.randrange(2),
        "smart_194_raw": 30 + rng.randrange(5),
        "smart_198_raw": wear // 2,
        "smart_12_raw": None,
    }
    if rng.random() < 0.05:
        values[rng.choice(ERROR_FEATURES)] = None
    return values


def _make_history(
    rng: random.Random, serial, model, days, flags=None, **overrides
) -> list[dict]:
    """Generate a drive's readings on ``days``. Wear rises near the earliest day in ``flags``."""
    flags = flags or {}
    failure_day = min(flags, default=1000)
    return [
        reading(
            serial,
            model,
            n,
            flags.get(n, 0),
            **_make_smart_values(rng, max(0, 6 + n - failure_day)) | overrides,
        )
        for n in days
    ]


def _make_readings(rng: random.Random) -> list[dict]:
    rows = []
    for drive_index in range(36):
        model = ("Alpha", "Bëta 2", None)[drive_index % 3]
        failure_day = rng.choice(DAYS[4:]) if drive_index % 4 == 0 else 1000
        days = [
            n
            for n in DAYS
            if n == failure_day or (n < failure_day and rng.random() < 0.9)
        ]
        rows += _make_history(rng, f"S{drive_index}", model, days, {failure_day: 1})
    rows += _make_history(rng, PLACEHOLDER_SERIAL, "Alpha", DAYS * 4)
    rows += _make_history(rng, PLACEHOLDER_SERIAL, "Alpha", [5]) * 40
    rows += _make_history(rng, PLACEHOLDER_SERIAL, "Bëta 2", DAYS * 2, {13: 1})
    rows += _make_history(rng, None, "Alpha", DAYS)
    rows += _make_history(rng, None, None, DAYS, {9: 1})
    rows += _make_history(rng, "S1", "alpha", DAYS[:3])
    rows += _make_history(rng, " S2 ", "Alpha ", [3, 4], {4: 1})
    rows += _make_history(rng, "twice", "Alpha", DAYS, {3: 1, 12: 1})
    rows += _make_history(rng, "bad flag", "Alpha", DAYS, {4: 1, 10: 2})
    rows += _make_history(rng, "only negative", "Alpha", [1, 2], {1: -1, 2: -1})
    rows += _make_history(rng, "ends negative", "Alpha", [0, 1, 13], {13: -1})
    rows += _make_history(rng, "no flag", "Bëta 2", [1, 2], {1: None, 2: None})
    rows += _make_history(rng, "long silence", "Bëta 2", [-12, 6, 14])
    rows += _make_history(
        rng, "huge", "Alpha", DAYS, smart_188_raw=2**48 - 1, smart_1_raw=2**48 - 1
    )
    rows += [reading("undated", "Alpha", None), reading("S3", "Alpha", None, 1)]
    rows += [reading("S5", None, 5), *rng.sample(rows, 25)]
    delay_days = [0] * 9 + [9]
    return sorted(
        rows,
        key=lambda r: (r["reading_date"] or day(5)) + timedelta(rng.choice(delay_days)),
    )


def _make_messages(rng: random.Random, readings: list[dict]) -> list[dict]:
    active_drives = {
        (r["serial_number"], r["model"]): None
        for r in readings
        if r["reading_date"] == day(14)
    }
    events = [
        (n, reading(*drive, n, int(rng.random() < 0.05), **_make_smart_values(rng)))
        for n in (15, 16, 17)
        for drive in active_drives
    ]
    events += [
        (rng.choice([15, 16, 17]), r | _make_smart_values(rng, 3))
        for r in rng.sample(readings, 25)
    ]
    events += [
        (15, reading(PLACEHOLDER_SERIAL, "Alpha", 5, **_make_smart_values(rng))),
        (15, reading("S1", "Bëta 2", 7, 1, **_make_smart_values(rng, 5))),
        (16, reading("twice", "Alpha", 12, 1)),
        (16, reading("twice", "Alpha", 12, None)),
        (17, reading("long silence", "Bëta 2", 2, **_make_smart_values(rng, 9))),
        (17, reading("newcomer", "Alpha", None)),
    ]
    messages = [
        row
        | {
            "message_id": i,
            "received_at": datetime(2024, 2, 20, 12, tzinfo=UTC) + timedelta(n),
        }
        for i, (n, row) in enumerate(events)
    ]
    messages += rng.sample(messages, 30)
    return rng.sample(messages, len(messages))


def _make_csv_lines(readings: list[dict]) -> list[dict]:
    base_header = ["date", *list(READING_TYPES)[1:]]
    headers = {
        "a.csv": base_header,
        "_b 100%+c.csv": base_header,
        "reordered.csv": base_header[::-1],
        "extended.csv": [
            *(name for name in base_header if name != "smart_12_raw"),
            "bay",
            "load",
            "model",
        ],
    }

    def format_line(row: dict, header: list[str]) -> str:
        row = {"date": row["reading_date"], "bay": '"R1,S2"', "load": "0.5"} | row
        return ",".join("" if row[name] is None else str(row[name]) for name in header)

    files = {
        name: [
            ",".join(header),
            *(format_line(row, header) for row in readings[i :: len(headers)]),
        ]
        for i, (name, header) in enumerate(headers.items())
    }
    valid_line = format_line(readings[0], base_header)
    invalid_fields = [
        ("date", "2024-02-30"),
        ("date", "2024-2-3"),
        ("failure", "3000000000"),
    ]
    invalid_fields += [
        ("smart_5_raw", text) for text in ("N/A", "1.2E+08", " 7", "+7", "-", "9" * 20)
    ]
    files["a.csv"] += [
        "",
        valid_line[:30],
        valid_line + valid_line,
        ",".join(base_header),
        ",".join(base_header),
        f'"{valid_line}',
    ]
    files["a.csv"] += [
        format_line(readings[0] | {name: text}, base_header)
        for name, text in invalid_fields
    ]
    files["header only.csv"] = [",".join(base_header)]
    return [
        {"file_name": name, "line_no": 3 * line_index - 5, "line_text": text}
        for name, lines in files.items()
        for line_index, text in enumerate(lines)
    ][::-1]


def _make_classifier(
    rng: random.Random, num_features: int, num_vectors: int, intercept: float
) -> dict:
    support_vectors = []
    for _ in range(num_vectors):
        wear = rng.choice([0, 5])
        features = [
            _make_smart_values(rng, wear)[column] or 0 for column in ERROR_FEATURES
        ]
        features += [0] * (num_features - len(features))
        support_vectors.append(
            {"coef": rng.uniform(0.1, 1) * (1 if wear else -1), "features": features}
        )
    return {
        "gamma": 2 / num_features,
        "intercept": intercept,
        "support_vectors": support_vectors,
    }


def build_fleet(data_dir: Path) -> Fleet:
    rng = random.Random(7)
    readings = _make_readings(rng)
    messages = _make_messages(rng, readings)
    models = [
        ("Alpha", 9, 0.6),
        ("Bëta 2", 5, -0.125),
        ("alpha", 0, 1.0),
        ("Retired", 3, 0.2),
    ]
    write_tables(
        data_dir,
        drive_readings=readings,
        reading_feed=messages,
        csv_lines=_make_csv_lines(readings),
        drive_models=CATALOG,
        model_classifiers=[
            {"model": name} | _make_classifier(rng, 6, *params)
            for name, *params in models
        ],
        day_classifiers=[
            {"as_of": day(n)} | _make_classifier(rng, 12, n - 2, 0.3)
            for n in range(2, 13)
        ],
    )
    return Fleet(str(data_dir), readings, messages)

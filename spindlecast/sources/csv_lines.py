"""Parse and validate CSV lines from files with differing headers."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spindlecast.functions.csv_fields import split_fields, parse_strict_date
from spindlecast.schema import READING_TYPES
from spindlecast.session import RECOMMENDED_CONFIG

BAD_SHAPE = "bad_shape"
BAD_DATE = "bad_date"
BAD_NUMBER = "bad_number"
REASONS = (BAD_SHAPE, BAD_DATE, BAD_NUMBER)

# CSV header name for each column of the readings table.
HEADER_NAMES = tuple(
    "date" if column == "reading_date" else column for column in READING_TYPES
)

_NUMBERS = {
    column: dtype
    for column, dtype in READING_TYPES.items()
    if dtype in ("int", "bigint")
}


@dataclass(frozen=True)
class CsvLines:
    """Headers and data lines from a set of CSV files. A ``source`` is one physical file.

    ``headers`` has one row per source, as returned by :func:`describe_headers`. ``data`` has the
    ``line_text`` of all remaining lines, joined with their header metadata.
    """

    headers: DataFrame
    data: DataFrame


def describe_headers(headers: DataFrame) -> DataFrame:
    """Parse ``header_text`` into ``names`` and add the ``positions`` of the reading columns.

    Duplicate names resolve to the first occurrence. Missing columns have position -1.
    """
    names = F.coalesce(split_fields(F.col("header_text")), F.array())
    positions = F.transform(
        F.lit(list(HEADER_NAMES)), lambda n: F.array_position("names", n) - 1
    )
    return headers.withColumn("names", names).withColumn(
        "positions", positions.cast("array<int>")
    )


def named_field(name: str) -> Column:
    """Get a raw field by header name from :func:`parse_lines` output; null if empty or missing."""
    if name in HEADER_NAMES:
        position = F.col("positions")[HEADER_NAMES.index(name)]
    else:
        position = F.array_position("names", name).cast("int") - 1
    return F.nullif(F.get("fields", position), F.lit(""))


@contextmanager
def compiled_parsing(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the codegen method size so the JVM can JIT-compile :func:`parse_lines`."""
    config_key = "spark.sql.codegen.hugeMethodLimit"
    original_limit = spark.conf.get(config_key)
    spark.conf.set(
        config_key, min(int(original_limit), int(RECOMMENDED_CONFIG[config_key]))
    )
    try:
        yield
    finally:
        spark.conf.set(config_key, original_limit)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add ``fields``, the typed reading columns and a rejection ``reason`` to each data line.

    Empty fields and missing columns become null. ``reason`` is null for valid lines; otherwise it
    is the first applicable entry in :data:`REASONS`.
    """
    field_exprs = [
        f"nullif(get(fields, positions[{i}]), '') AS {column}_text"
        for i, column in enumerate(READING_TYPES)
    ]
    raw_df = lines.withColumn("fields", split_fields(F.col("line_text"))).selectExpr(
        "*", *field_exprs
    )
    typed_df = raw_df.withColumn(
        "reading_date", parse_strict_date(F.col("reading_date_text"))
    ).selectExpr(
        "*",
        "serial_number_text AS serial_number",
        "model_text AS model",
        *(
            f"try_cast({column}_text AS {dtype}) AS {column}"
            for column, dtype in _NUMBERS.items()
        ),
    )

    # try_cast accepts padding and plus signs. Catch them with one regex over all numeric fields.
    numeric_text = (
        f"concat_ws('', {', '.join(f'{column}_text' for column in _NUMBERS)})"
    )
    cast_failed = " OR ".join(
        f"({column}_text IS NOT NULL AND {column} IS NULL)" for column in _NUMBERS
    )
    reason = (
        F.when(
            F.col("fields").isNull() | (F.size("fields") != F.size("names")), BAD_SHAPE
        )
        .when(
            F.col("reading_date_text").isNotNull() & F.col("reading_date").isNull(),
            BAD_DATE,
        )
        .when(F.expr(f"{cast_failed} OR {numeric_text} RLIKE '[^0-9-]'"), BAD_NUMBER)
    )
    output_cols = [*lines.columns, "fields", *READING_TYPES, "reason"]
    return typed_df.withColumn("reason", reason).selectExpr(*output_cols)

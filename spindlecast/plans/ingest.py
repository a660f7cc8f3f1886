"""Validate and ingest the daily CSV files."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spindlecast.functions.csv_fields import (
    parse_finite_number,
    compatible_type_bits,
    narrowest_type,
)
from spindlecast.operators.history import add_deltas
from spindlecast.operators.prepare import build_dated_feature_table
from spindlecast.schema import (
    DRIVE,
    DRIVE_DAY_KEY,
    READING_TYPES,
    Features,
    to_ddl,
    feature_columns,
    with_delta_columns,
)
from spindlecast.sources.csv_folder import (
    CsvLoad,
    read_folder_lines,
    load_csv_folder,
    split_off_headers,
)
from spindlecast.sources.csv_lines import (
    HEADER_NAMES,
    REASONS,
    CsvLines,
    compiled_parsing,
    named_field,
    parse_lines,
)
from spindlecast.sources.stored_table import StoredTable
from spindlecast.workspace import materialize

log = logging.getLogger(__name__)

# More distinct column names than this indicates that data rows are being parsed as headers.
_MOST_COLUMNS = 10_000


def ingested_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the date-partitioned table of typed readings and their source file names."""
    return StoredTable(
        spark, path, to_ddl({"file_name": "string", **READING_TYPES}), "reading_date"
    )


def write_csv_load(csv_load: CsvLoad, table_path: str, quarantine_path: str) -> None:
    """Overwrite the readings and quarantine tables, so that reruns are idempotent."""
    ingested_table(csv_load.readings.sparkSession, table_path).write(csv_load.readings)
    materialize(csv_load.rejected, quarantine_path)


def ingest_csv_folder(
    spark: SparkSession, folder: str, table_path: str, quarantine_path: str
) -> DataFrame:
    """Load a CSV folder into a typed table, quarantine malformed lines, and return the table."""
    csv_load = load_csv_folder(spark, folder)
    write_csv_load(csv_load, table_path, quarantine_path)
    return ingested_table(spark, table_path).read()


def audit_files(csv_lines: CsvLines) -> DataFrame:
    """Report header drift, missing columns and malformed line counts for each file.

    Each header is compared with the most common one. A ``reordered`` header would silently swap
    values in any reader that maps columns by position.
    """
    file_headers = csv_lines.headers.groupBy("file_name").agg(
        F.min("header_text").alias("header_text"),
        F.min_by("names", "header_text").alias("names"),
    )
    header_counts = file_headers.groupBy("header_text", "names").count()
    reference_header = header_counts.sort(F.desc("count"), "header_text").first()
    reference_names = F.lit(reference_header.names if reference_header else []).cast(
        "array<string>"
    )
    header_status = (
        F.when(F.col("names") == reference_names, "same")
        .when(F.sort_array("names") == F.sort_array(reference_names), "reordered")
        .otherwise("different")
    )
    missing_count = F.size(F.array_except(F.lit(list(HEADER_NAMES)), "names"))
    line_counts = (
        parse_lines(csv_lines.data)
        .groupBy("file_name")
        .agg(
            F.count("*").alias("data_lines"),
            *(
                F.count_if(F.col("reason") == reason).alias(reason)
                for reason in REASONS
            ),
            F.count_if(F.col("reason").isNull()).alias("well_formed"),
        )
    )
    header_audit = file_headers.select(
        "file_name",
        header_status.alias("header_status"),
        missing_count.alias("missing_columns"),
    )
    return header_audit.join(line_counts, "file_name", "left").fillna(0)


def infer_schema(csv_lines: CsvLines) -> DataFrame:
    """Infer the narrowest type that fits each column's values across all well-formed lines."""
    valid_fields = F.when(F.col("reason").isNull(), F.col("fields"))
    position_stats = (
        parse_lines(csv_lines.data)
        .select("source", F.posexplode(valid_fields).alias("position", "value"))
        .filter(F.col("value") != "")
        .groupBy("source", "position")
        .agg(
            F.count("*").alias("filled"),
            F.bit_and(compatible_type_bits(F.col("value"))).alias("types"),
        )
    )
    name = F.col("column_name")
    header_columns = csv_lines.headers.select(
        "*", F.posexplode("names").alias("position", "column_name")
    ).filter((name != "") & (F.array_position("names", name) == F.col("position") + 1))
    return (
        header_columns.drop("names", "header_text")
        .join(position_stats, ["source", "position"], "left")
        .groupBy("column_name")
        .agg(
            F.count_distinct("file_name").alias("files"),
            F.coalesce(F.sum("filled"), F.lit(0)).alias("filled_values"),
            narrowest_type(F.bit_and("types")).alias("inferred_type"),
        )
    )


def _inferred_columns(
    spark: SparkSession, folder: str
) -> tuple[dict[str, str], dict[str, Column]]:
    """Return mappings from header name to column name and from column name to typed expression.

    Name collisions are detected case-insensitively and resolved by appending underscores.
    """
    schema_df = infer_schema(split_off_headers(read_folder_lines(spark.read, folder)))
    with compiled_parsing(spark):
        schema_rows = (
            schema_df.select("column_name", "inferred_type")
            .limit(_MOST_COLUMNS + 1)
            .collect()
        )
    if len(schema_rows) > _MOST_COLUMNS:
        raise ValueError(
            f"the headers in {folder} have more than {_MOST_COLUMNS} names"
        )
    header_to_column = {"date": "reading_date", **{key: key for key in DRIVE}}
    column_exprs = {column: F.col(column) for column in header_to_column.values()}
    for name, data_type in sorted(
        row for row in schema_rows if row.column_name not in header_to_column
    ):
        column, used_names = name, {"file_name", *map(str.lower, column_exprs)}
        while column.lower() in used_names:
            column += "_"
        header_to_column[name], column_exprs[column] = column, named_field(
            name
        ).try_cast(data_type)
    return header_to_column, column_exprs


def build_features_with_inferred_schema(
    spark: SparkSession,
    folder: str,
    table_path: str,
    quarantine_path: str,
    features: Features,
) -> DataFrame:
    """Load a CSV folder with an inferred schema and build a table of features and their deltas.

    All columns from all files are written to ``table_path``, each with a type that fits all its
    values. Any header name can be a feature. Values that are not finite numbers default to 0.
    Features missing from every file also default to 0, and a warning is logged.
    """
    header_to_column, column_exprs = _inferred_columns(spark, folder)
    csv_load = load_csv_folder(spark, folder, column_exprs)
    feature_names = feature_columns(features)
    readings = materialize(csv_load.readings, table_path)
    materialize(csv_load.rejected, quarantine_path)
    if missing_features := [
        name for name in feature_names if name not in header_to_column
    ]:
        log.warning("no file has the column %s", ", ".join(missing_features))

    def get_string_column(name: str) -> Column:
        field = (
            F.struct("*")[header_to_column[name]]
            if name in header_to_column
            else F.lit(None)
        )
        return field.cast("string")

    # Header names may contain special characters, so use safe aliases for the intermediate steps.
    aliases = [f"feature_{index}" for index in range(len(feature_names))]
    feature_exprs = [
        parse_finite_number(get_string_column(name)).alias(alias)
        for name, alias in zip(feature_names, aliases)
    ]
    features_df = readings.select(
        *DRIVE_DAY_KEY,
        get_string_column("failure").cast("int").alias("failure"),
        *feature_exprs,
    )
    base_columns = [*DRIVE, "seq", "reading_date", "failure"]
    deltas_df = add_deltas(build_dated_feature_table(features_df, aliases), aliases)
    return deltas_df.select(*base_columns, *with_delta_columns(aliases)).toDF(
        *base_columns, *with_delta_columns(feature_names)
    )

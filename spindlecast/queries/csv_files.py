"""Queries that validate and ingest the daily CSV files archived in the ``csv_lines`` table."""

from pyspark.sql import DataFrame, SparkSession

from spindlecast.plans.ingest import (
    audit_files,
    build_features_with_inferred_schema,
    infer_schema,
    ingest_csv_folder,
)
from spindlecast.queries import sql
from spindlecast.schema import READING_TYPES
from spindlecast.sources.csv_archive import read_archived_csv, unpack_archive
from spindlecast.sources.csv_lines import HEADER_NAMES
from spindlecast.sources.tables import read_table
from spindlecast.workspace import scratch_path

# Covers a standard attribute, one present only in later files, an always-empty one, and a decimal.
_NONSTANDARD_FEATURES = (
    "smart_5_raw",
    "smart_22_normalized",
    "smart_22_raw",
    "smart_255_raw",
    "load_share",
)


def unpack_csv_folder(spark: SparkSession, folder: str) -> str:
    """Extract the archived lines to a scratch folder of CSV files and return its path."""
    csv_folder = scratch_path(spark, "csv")
    unpack_archive(read_table(spark, folder, "csv_lines"), csv_folder)
    return csv_folder


def csv_folder_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Load CSV files with schema drift into one typed table and quarantine malformed lines."""
    output_paths = scratch_path(spark, "readings"), scratch_path(spark, "quarantine")
    return ingest_csv_folder(spark, unpack_csv_folder(spark, folder), *output_paths)


CSV_FOLDER_INGEST_SQL = f"""
    SELECT file_name, {", ".join(READING_TYPES)} FROM {sql.CSV_LINES} WHERE reason IS NULL"""


def csv_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report header drift, missing columns and malformed line counts for each CSV file."""
    return audit_files(read_archived_csv(read_table(spark, folder, "csv_lines")))


CSV_FILE_AUDIT_SQL = f"""
    WITH usual AS (
        SELECT names FROM {sql.CSV_HEADERS}
        GROUP BY header_text, names ORDER BY count(*) DESC, header_text LIMIT 1)
    SELECT file_name,
           CASE WHEN h.names = (FROM usual) THEN 'same'
                WHEN list_sort(h.names) = list_sort((FROM usual)) THEN 'reordered'
                ELSE 'different' END AS header_status,
           len([n FOR n IN {list(HEADER_NAMES)} IF n NOT IN h.names])::INT AS missing_columns,
           count(line_no) AS data_lines,
           count(*) FILTER (reason = 'bad_shape') AS bad_shape,
           count(*) FILTER (reason = 'bad_date') AS bad_date,
           count(*) FILTER (reason = 'bad_number') AS bad_number,
           count(line_no) FILTER (reason IS NULL) AS well_formed
    FROM {sql.CSV_HEADERS} h LEFT JOIN {sql.CSV_LINES} USING (file_name)
    GROUP BY file_name, h.names"""


def csv_schema_inference(spark: SparkSession, folder: str) -> DataFrame:
    """Infer a merged schema for all CSV files, showing which columns are empty or need 64 bits."""
    return infer_schema(read_archived_csv(read_table(spark, folder, "csv_lines")))


CSV_SCHEMA_INFERENCE_SQL = rf"""
    WITH named AS (
        SELECT column_name, count(DISTINCT file_name) AS files
        FROM (SELECT file_name, unnest(names) AS column_name FROM {sql.CSV_HEADERS})
        WHERE column_name != ''
        GROUP BY column_name),
    cells AS (
        SELECT column_name, fields[list_position(names, column_name)] AS cell
        FROM (SELECT names, fields, unnest(list_distinct(names)) AS column_name
              FROM {sql.CSV_LINES} WHERE reason IS NULL))
    SELECT column_name, files, count(cell) AS filled_values,
           CASE WHEN filled_values = 0 THEN 'string'
                WHEN count({sql.parse_integer("cell", "int")}) = filled_values THEN 'int'
                WHEN count({sql.parse_integer("cell", "bigint")}) = filled_values THEN 'bigint'
                WHEN bool_and(regexp_full_match(cell, '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?'))
                    THEN 'double'
                WHEN count({sql.parse_iso_date("cell")}) = filled_values THEN 'date'
                ELSE 'string' END AS inferred_type
    FROM named LEFT JOIN (FROM cells WHERE cell != '') USING (column_name)
    GROUP BY column_name, files"""


def csv_any_column_features(spark: SparkSession, folder: str) -> DataFrame:
    """Load all CSV columns and build features, including from columns present in few files."""
    output_paths = scratch_path(spark, "readings"), scratch_path(spark, "quarantine")
    csv_folder = unpack_csv_folder(spark, folder)
    return build_features_with_inferred_schema(
        spark, csv_folder, *output_paths, _NONSTANDARD_FEATURES
    )


CSV_ANY_COLUMN_FEATURES_SQL = f"""
    WITH numbers AS (
        SELECT {sql.DRIVE_KEY}, reading_date, coalesce(failure, 0) AS failure,
               {", ".join(f"{sql.parse_number_or_zero(sql.field(name))} AS {name}" for name in _NONSTANDARD_FEATURES)}
        FROM {sql.CSV_LINES} WHERE reason IS NULL AND reading_date IS NOT NULL)
    SELECT {sql.DRIVE_KEY}, row_number() OVER history AS seq, reading_date, failure,
           {", ".join(_NONSTANDARD_FEATURES)}, {sql.deltas(_NONSTANDARD_FEATURES)}
    FROM numbers
    WINDOW history AS (
        PARTITION BY {sql.DRIVE_KEY} ORDER BY reading_date, {", ".join(_NONSTANDARD_FEATURES)}, failure)"""

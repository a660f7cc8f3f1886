"""Load a folder of daily CSV files in batch or streaming mode.

The folder is searched recursively for ``*.csv`` and ``*.csv.gz``. Spark-style multipart output is
also supported: ``part-*`` files, each with a header, under ``file_name=<name>``.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from spindlecast import files
from spindlecast.functions.csv_fields import parse_finite_number
from spindlecast.operators.copies import collapse_duplicates, expand_duplicates
from spindlecast.operators.joins import LookupTable
from spindlecast.schema import (
    DRIVE,
    READING_TYPES,
    SMART_COLUMNS,
    Features,
    feature_columns,
)
from spindlecast.sources.csv_lines import (
    CsvLines,
    compiled_parsing,
    describe_headers,
    named_field,
    parse_lines,
)
from spindlecast.workspace import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CsvLoad:
    """CSV load result. Every data line is in either the typed ``readings`` or ``rejected``."""

    headers: DataFrame
    readings: DataFrame
    rejected: DataFrame

    def absent(self, names: Sequence[str]) -> list[str]:
        """Return the column ``names`` that are missing from every file's header."""
        header_names = self.headers.select(F.explode("names").alias("name")).distinct()
        found = {
            row.name
            for row in header_names.filter(F.col("name").isin(*names)).collect()
        }
        return [name for name in names if name not in found]

    def count_rejected(self) -> dict[str, int]:
        """Count rejected lines by reason."""
        return dict(sorted(self.rejected.groupBy("reason").count().collect()))


def read_folder_lines(
    reader: DataFrameReader | DataStreamReader, folder: str
) -> DataFrame:
    """Read a folder's CSV files as text lines. Large files are split across tasks as usual.

    Spark skips files whose names start with ``_`` or ``.``, so such CSV files raise ``ValueError``.
    For streams, this check only runs at startup.
    """
    if hidden_files := files.glob_recursive(
        reader._spark, folder, "[_.]*.{csv,csv.gz}"
    ):
        raise ValueError(
            f"rename these files, which Spark would skip: {', '.join(hidden_files)}"
        )
    reader = reader.options(
        recursiveFileLookup=True, pathGlobFilter="{*.csv,*.csv.gz,part-*}"
    )
    return reader.text(folder).select(
        F.col("_metadata.file_path").alias("source"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("value").alias("line_text"),
    )


def _build_header_lookup(lines: DataFrame) -> LookupTable:
    # Row IDs follow line order but are not stable across scans, which may split files differently.
    # Use the ID to find the header here, then filter it out by text later.
    first_splits = lines.filter("split_start = 0").withColumn(
        "row_id", F.monotonically_increasing_id()
    )
    first_lines = first_splits.groupBy("source").agg(
        F.min_by("line_text", "row_id").alias("header_text")
    )
    headers = first_lines.withColumn("file_name", _file_name(F.col("source")))
    return LookupTable(describe_headers(headers), ["source"])


def _find_repeated_headers(header_matches: DataFrame) -> DataFrame:
    """Return duplicate header lines, dropping one occurrence per source for the header itself."""
    duplicates = collapse_duplicates(header_matches).withColumn(
        "weight", F.col("weight") - 1
    )
    return expand_duplicates(duplicates).drop("copy_no")


def split_off_headers(lines: DataFrame) -> CsvLines:
    """Split :func:`read_folder_lines` output, or one micro-batch of it, into headers and data."""
    header_lookup = _build_header_lookup(lines)
    joined = header_lookup.join(lines.drop("split_start"), "inner")
    matches_header = F.col("line_text") == F.col("header_text")
    data = joined.filter(~matches_header).union(
        _find_repeated_headers(joined.filter(matches_header))
    )
    return CsvLines(header_lookup.rows, data)


def _percent_decode(text: Column) -> Column:
    return F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def _file_name(uri: Column) -> Column:
    path = _percent_decode(uri)
    partition_value = F.regexp_extract(path, "/file_name=([^/]+)/", 1)
    basename = F.substring_index(path, "/", -1)
    return F.when(partition_value != "", _percent_decode(partition_value)).otherwise(
        basename
    )


def load_lines(
    lines: DataFrame, columns: Mapping[str, Column] | None = None
) -> CsvLoad:
    """Parse lines into valid readings and rejected records in a single pass.

    ``lines`` is the output of :func:`read_folder_lines`, or one micro-batch of it. The readings
    contain ``file_name`` plus ``columns``, which are expressions over :func:`parse_lines` output
    and default to the readings table's columns. Only the selected columns are materialized, and
    the selection does not affect validation.
    """
    columns = columns or {name: F.col(name) for name in READING_TYPES}
    reading = F.struct(
        "file_name", *(expr.alias(name) for name, expr in columns.items())
    )
    header_lookup = _build_header_lookup(lines)
    is_valid = F.col("reason").isNull()
    classified = parse_lines(header_lookup.join(lines, "inner")).select(
        F.when(F.col("line_text") == F.col("header_text"), F.col("source")).alias(
            "header_of"
        ),
        F.when(is_valid, reading).alias("reading"),
        F.when(~is_valid, F.struct("file_name", "reason", "line_text")).alias(
            "rejected"
        ),
    )
    with compiled_parsing(lines.sparkSession):
        parsed = materialize(classified)

    def extract_records(struct_col: str) -> DataFrame:
        rows = parsed.select("header_of", struct_col).filter(
            F.col(struct_col).isNotNull()
        )
        header_matches = rows.filter("header_of IS NOT NULL")
        if not header_matches.isEmpty():
            rows = rows.filter("header_of IS NULL").union(
                _find_repeated_headers(header_matches)
            )
        return rows.select(f"{struct_col}.*")

    return CsvLoad(
        header_lookup.rows, extract_records("reading"), extract_records("rejected")
    )


def load_csv_folder(
    spark: SparkSession, folder: str, columns: Mapping[str, Column] | None = None
) -> CsvLoad:
    """Parse all CSV files in a folder and log the number of rejected lines."""
    result = load_lines(read_folder_lines(spark.read, folder), columns)
    counts = result.count_rejected()
    log.info(
        "set aside %d lines that are not well formed: %s", sum(counts.values()), counts
    )
    return result


def read_csv_folder(
    spark: SparkSession,
    folder: str,
    features: Features = ("capacity_bytes", *SMART_COLUMNS),
) -> DataFrame:
    """Return the valid readings from a folder's CSV files with the given ``features``.

    Any CSV column can be a feature. Columns outside the readings schema are parsed as doubles,
    with null for non-numeric values. Raises ``ValueError`` if no file contains such a column.
    """
    names = ["reading_date", *DRIVE, "failure", *feature_columns(features)]
    extra_cols = {
        name: parse_finite_number(named_field(name))
        for name in names
        if name not in READING_TYPES
    }
    result = load_csv_folder(
        spark, folder, {name: F.col(name) for name in names} | extra_cols
    )
    if extra_cols and (missing_cols := result.absent(list(extra_cols))):
        raise ValueError(f"no file has the column {', '.join(missing_cols)}")
    return result.readings

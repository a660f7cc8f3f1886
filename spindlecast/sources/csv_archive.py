"""Read and unpack CSV files archived as rows of ``file_name``, ``line_no`` and ``line_text``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindlecast.operators.joins import LookupTable
from spindlecast.operators.partitioning import spread
from spindlecast.settings import ROWS_PER_KEY
from spindlecast.sources.csv_lines import CsvLines, describe_headers


def _summarize_files(archive: DataFrame) -> DataFrame:
    return archive.groupBy("file_name").agg(
        F.min("line_no").alias("header_no"),
        F.min_by("line_text", "line_no").alias("header_text"),
        F.max("line_no").alias("last_no"),
        F.count("*").alias("lines"),
    )


def read_archived_csv(archive: DataFrame) -> CsvLines:
    """Split archived files into headers and data. Each file's lowest ``line_no`` is its header."""
    headers = describe_headers(
        _summarize_files(archive).withColumn("source", F.col("file_name"))
    )
    lookup = LookupTable(headers, ["file_name"])
    return CsvLines(
        lookup.rows, lookup.join(archive, "inner").filter("line_no > header_no")
    )


def unpack_archive(archive: DataFrame, folder: str) -> None:
    """Append the archived files to ``folder`` as text part files under ``file_name=<name>``.

    Large files are split into multiple parts, each starting with the header.
    """
    num_parts = F.ceil(F.col("lines") / ROWS_PER_KEY.get(archive.sparkSession))
    lookup = LookupTable(
        _summarize_files(archive).withColumn("parts", num_parts), ["file_name"]
    )
    headers = lookup.rows.selectExpr(
        "file_name",
        "explode(sequence(0, parts - 1)) AS part",
        "header_no AS line_no",
        "header_text AS line_text",
    )
    relative_position = (
        "(double(line_no) - header_no) / (double(last_no) - header_no + 1)"
    )
    data_lines = (
        lookup.join(archive, "inner")
        .filter("line_no > header_no")
        .withColumn(
            "part", F.expr(f"least(floor({relative_position} * parts), parts - 1)")
        )
    )
    (
        spread(
            headers.unionByName(data_lines.select(*headers.columns)),
            "file_name",
            "part",
        )
        .sortWithinPartitions("file_name", "part", "line_no")
        .drop("line_no")
        .write.mode("append")
        .option("maxRecordsPerFile", 0)
        .partitionBy("file_name", "part")
        .text(folder)
    )

"""Tests for parsing and ingesting CSV folders on disk. All lines, even malformed ones, are synthetic."""

import gzip
import re
from collections import Counter
from datetime import date
from itertools import product
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from spindlecast.functions import csv_fields
from spindlecast.functions.csv_fields import (
    compatible_type_bits,
    narrowest_type,
    split_fields,
)
from spindlecast.plans.ingest import (
    audit_files,
    build_features_with_inferred_schema,
    ingest_csv_folder,
)
from spindlecast.sources import csv_folder
from spindlecast.sources.csv_folder import (
    read_folder_lines,
    read_csv_folder,
    split_off_headers,
)
from spindlecast.sources.csv_lines import named_field
from spindlecast.sources.daily_counts import write_daily_counts


def evaluate(spark, expression, texts) -> dict:
    df = spark.range(1).select(F.explode(F.lit(list(texts))).alias("text"))
    return dict(df.select("text", expression(F.col("text"))).collect())


@pytest.fixture
def folder(tmp_path):
    folder = tmp_path / "csv"
    (folder / "older").mkdir(parents=True)
    (folder / "a b+c.csv").write_text(
        "date,model,smart_5_raw\n2024-01-01, A ,1\n\n2024-01-02,A,x\n"
    )
    (folder / "swapped.csv").write_bytes(
        b'smart_5_raw,date,model\r\n2,2024-01-03,"B,2"\r\n'
    )
    (folder / "older" / "zipped.csv.gz").write_bytes(
        gzip.compress(b"model\nC\nmodel\n")
    )
    (folder / "notes.txt").write_text("date\nnot a reading\n")
    return str(folder)


def test_split_fields_handles_quoted_and_empty_fields(spark):
    expected = {
        "": [""],
        " a,,b ,": [" a", "", "b ", ""],
        '"a,b","",c': ["a,b", "", "c"],
        '"say ""hi""",é': ['say "hi"', "é"],
        'a,"b': None,
        '"x",' * 20_000: ["x"] * 20_000 + [""],
    }
    assert evaluate(spark, split_fields, expected) == expected


def test_split_fields_matches_regex_reference_on_all_short_lines(spark):
    def split_with_regex(line: str) -> list[str] | None:
        parts = re.split(r',(?=(?:[^"]*"[^"]*")*[^"]*$)', line)
        unquoted = [
            p[1:-1].replace('""', '"') if p[:1] == p[-1:] == '"' else p for p in parts
        ]
        return None if line.count('"') % 2 else unquoted

    lines = [
        "".join(chars) for size in range(7) for chars in product('é,"', repeat=size)
    ]
    df = spark.createDataFrame(zip(lines), "text string")
    actual = dict(df.select("text", split_fields(F.col("text"))).collect())
    assert actual == {line: split_with_regex(line) for line in lines}


def test_fields_before_first_quote_skip_unquoting(spark, monkeypatch):
    monkeypatch.setattr(csv_fields, "_unquote", lambda field: F.lit("unquoted"))
    expected = {'a,,b,"c,d",e': ["a", "", "b", "unquoted", "unquoted"]}
    assert evaluate(spark, split_fields, expected) == expected


def test_infers_narrowest_type(spark):
    expected = {
        "-2147483648": "int",
        "0" * 30 + "7": "int",
        "2147483648": "bigint",
        "9223372036854775808": "double",
        "1.2E+08": "double",
        "2024-02-29": "date",
        "2023-02-29": "string",
        "+7": "string",
        "7 ": "string",
    }
    assert (
        evaluate(
            spark, lambda text: narrowest_type(compatible_type_bits(text)), expected
        )
        == expected
    )


def test_ingest_matches_columns_by_name_and_is_idempotent(spark, folder, tmp_path):
    table_path = str(tmp_path / "table")
    quarantine_path = str(tmp_path / "quarantine")
    ingest_csv_folder(spark, folder, table_path, quarantine_path)
    ingested_df = ingest_csv_folder(spark, folder, table_path, quarantine_path)
    rows = ingested_df.select(
        "file_name", "reading_date", "model", "smart_5_raw"
    ).collect()
    assert Counter(map(tuple, rows)) == {
        ("a b+c.csv", date(2024, 1, 1), " A ", 1): 1,
        ("swapped.csv", date(2024, 1, 3), "B,2", 2): 1,
        ("zipped.csv.gz", None, "C", None): 1,
        ("zipped.csv.gz", None, "model", None): 1,
    }
    assert sorted(spark.read.parquet(quarantine_path).collect()) == [
        ("a b+c.csv", "bad_number", "2024-01-02,A,x"),
        ("a b+c.csv", "bad_shape", ""),
    ]


@pytest.mark.parametrize("name", ["_b.csv", "older/.c.csv.gz"])
def test_file_hidden_from_spark_raises_error_with_file_name(spark, folder, name):
    Path(folder, name).write_text("model\nA\n")
    with pytest.raises(ValueError, match=name):
        read_csv_folder(spark, folder)


def test_selects_requested_columns_but_validates_all_columns(spark, folder):
    Path(folder, "late.csv").write_text("model,smart_22_raw\nD,7\nE,n/a\n")
    readings_df = read_csv_folder(spark, folder, ["smart_22_raw"])
    assert [name for name in readings_df.columns if name.startswith("smart")] == [
        "smart_22_raw"
    ]
    actual = dict(readings_df.select("model", "smart_22_raw").collect())
    assert actual == {"D": 7, **dict.fromkeys([" A ", "B,2", "C", "model", "E"])}
    with pytest.raises(
        ValueError, match="no file has the column smart_23_normalized, smart_23_raw"
    ):
        read_csv_folder(spark, folder, [23])


def test_any_header_name_can_be_a_feature(spark, tmp_path, caplog):
    (tmp_path / "in").mkdir()
    lines = [
        "date,serial_number,a.b`,Load,load",
        "2024-01-01,007,1.5,1e999,x",
        "2024-01-02,007,-2,3,4",
    ]
    (tmp_path / "in" / "day.csv").write_text("\n".join([*lines, "broken"]))
    folder, table_path, quarantine_path = (
        str(tmp_path / name) for name in ("in", "table", "quarantine")
    )
    features_df = build_features_with_inferred_schema(
        spark, folder, table_path, quarantine_path, ["a.b`", "Load", "load", "no"]
    )
    assert sorted(row[2:3] + row[5:] for row in features_df.collect()) == [
        (1, 1.5, 0, 0, 0, 0, 0, 0, 0),
        (2, -2, 3, 4, 0, -3.5, 3, 4, 0),
    ]
    assert "no file has the column no" in caplog.text
    expected_types = {
        "serial_number": "string",
        "a.b`": "double",
        "Load": "double",
        "load_": "string",
    }
    assert expected_types.items() < dict(spark.read.parquet(table_path).dtypes).items()
    assert spark.read.parquet(quarantine_path).collect() == [
        ("day.csv", "bad_shape", "broken")
    ]


def test_audit_reports_header_status_and_line_counts_per_file(spark, folder):
    audit_df = audit_files(split_off_headers(read_folder_lines(spark.read, folder)))
    assert sorted(audit_df.collect()) == [
        ("a b+c.csv", "same", 24, 3, 1, 0, 1, 1),
        ("swapped.csv", "reordered", 24, 1, 0, 0, 0, 1),
        ("zipped.csv.gz", "different", 26, 2, 0, 0, 0, 2),
    ]


def test_only_header_is_removed_regardless_of_file_partitioning(
    spark, tmp_path, configure
):
    lines = [f"S{number},{number}" for number in range(5000)]
    (tmp_path / "long.csv").write_text("\n".join(["serial_number,smart_5_raw", *lines]))
    configure("spark.sql.files.maxPartitionBytes", 7000)
    csv = split_off_headers(read_folder_lines(spark.read, str(tmp_path)))
    configure("spark.sql.files.maxPartitionBytes", 11_000)
    assert Counter(row.line_text for row in csv.data.collect()) == Counter(lines)


def test_write_daily_counts_overwrites_with_single_sorted_file(spark, tmp_path):
    counts_df = spark.range(3).selectExpr(
        "DATE'2024-01-03' - int(id) AS as_of",
        "id AS tp",
        "5L AS positives",
        "0L AS fp",
        "9L AS negatives",
    )
    write_daily_counts(counts_df, str(tmp_path))
    write_daily_counts(counts_df.filter("tp != 1"), str(tmp_path))
    (file,) = tmp_path.glob("*.csv")
    assert file.read_text() == "2024-01-01,2,5,0,9\n2024-01-03,0,5,0,9\n"


def test_known_column_is_resolved_without_header_lookup(spark):
    line_df = spark.sql(
        "SELECT array('x', '2024-01-01') AS fields, array(1, -1) AS positions"
    )
    result_df = line_df.select(named_field("date"), named_field("serial_number"))
    assert result_df.collect() == [("2024-01-01", None)]


def test_parsing_lowers_and_restores_codegen_huge_method_limit(
    spark, folder, configure, monkeypatch
):
    conf_key = "spark.sql.codegen.hugeMethodLimit"
    limits = []
    materialize = csv_folder.materialize
    configure(conf_key, 65535)
    monkeypatch.setattr(
        csv_folder,
        "materialize",
        lambda df: limits.append(spark.conf.get(conf_key)) or materialize(df),
    )
    read_csv_folder(spark, folder)
    assert (limits, spark.conf.get(conf_key)) == (["8000"], "65535")

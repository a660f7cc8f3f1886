"""Test the streaming jobs with out-of-order rows and duplicate delivery of every batch."""

from math import sqrt
from pathlib import Path

import pytest
from spindlecast.queries.csv_files import CSV_FOLDER_INGEST_SQL
from spindlecast.sources.tables import read_table
from spindlecast.streaming.drives import DriveOutcomes, TrainingExamples
from tests.fleet import day


@pytest.mark.parametrize("kind", [DriveOutcomes, TrainingExamples])
def test_small_batch_does_not_rewrite_drive_table(spark, readings, tmp_path, kind):
    def get_mtimes() -> dict:
        return {file: file.stat().st_mtime_ns for file in tmp_path.rglob("*.parquet")}

    job = kind(spark, str(tmp_path))
    job.process(job.prepare(readings), 0)
    before = get_mtimes()
    job.process(job.prepare(readings.filter("serial_number = 'huge'")), 1)
    assert before.items() < get_mtimes().items()
    assert (
        spark.read.parquet(*map(str, get_mtimes().keys() - before.keys())).count() == 1
    )

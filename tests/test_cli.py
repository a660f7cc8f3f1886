"""End-to-end tests for the command-line interface."""

import shutil
from pathlib import Path

import pytest

from spindlecast.cli import main
from spindlecast.queries.csv_files import unpack_csv_folder
from tests.brute_force import drive_labels, drive_of
from tests.fleet import reading, write_tables


@pytest.fixture
def run(spark, tmp_path_factory):
    def run_command(*args) -> list:
        output_path = str(tmp_path_factory.mktemp("cli") / "result")
        main([*map(str, args), "--save", output_path])
        return spark.read.parquet(output_path).collect()

    return run_command


@pytest.fixture(scope="module")
def table(fleet) -> Path:
    return Path(fleet.folder) / "drive_readings.parquet"


def test_holdout_runs_on_csv_folder_with_selected_features(run, spark, fleet):
    (summary,) = run(
        "holdout",
        unpack_csv_folder(spark, fleet.folder),
        "--features",
        5,
        "smart_198_raw",
    )
    assert summary.failed_drives + summary.healthy_drives == len(
        drive_labels(fleet.readings)
    )
    assert summary.tp > 0


def test_backtest_csv_matches_returned_daily_counts(run, table, tmp_path):
    daily_counts = run(
        "backtest",
        table,
        tmp_path / "counts",
        "--window-days",
        3,
        "--progress",
        tmp_path / "saved",
    )
    (file,) = tmp_path.glob("counts/*.csv")
    lines = [
        f"{d.as_of},{d.tp},{d.positives},{d.fp},{d.negatives}"
        for d in sorted(daily_counts)
    ]
    assert file.read_text().splitlines() == lines
    assert len(lines) == 13
    with pytest.raises(ValueError, match="another experiment"):
        run("backtest", table, tmp_path / "counts", "--progress", tmp_path / "saved")


def test_holdout_supports_attribute_outside_readings_schema(run, tmp_path):
    # Synthetic drives, each with a unique model, that fail if and only if attribute 22 has dropped.
    lines = [f"2024-01-01,S{n},M{n},{n % 2},{100 - n % 2 * 50},0" for n in range(40)]
    header = "date,serial_number,model,failure,smart_22_normalized,smart_22_raw"
    (tmp_path / "day.csv").write_text("\n".join([header, *lines]))
    (summary,) = run("holdout", tmp_path, "--features", 22, "--group-by", "fleet")
    assert summary.tp == summary.positives > 0 == summary.fp < summary.negatives


@pytest.mark.parametrize(
    ("options", "flagged"),
    [
        ((), 2),
        (("--group-by", "model"), 1),
        (("--cost", 0.01), 3),
        (("--gamma", 1e-6), 3),
    ],
)
def test_group_key_cost_and_gamma_are_passed_to_classifiers(
    run, tmp_path, options, flagged
):
    # An underfit classifier cannot separate these rows and predicts the majority class (failed).
    rows = [reading("A", "Alpha", 0, 1, smart_5_raw=9)] * 2 + [reading("B", "Alpha", 0)]
    rows += [
        reading("B", "Alpha", 1),
        *(reading("C", m, 1, smart_5_raw=9) for m in ("Alpha", "Beta")),
    ]
    table = f"{write_tables(tmp_path, drive_readings=rows)}/drive_readings.parquet"
    assert [
        row.fp for row in run("backtest", table, tmp_path / "counts", *options)
    ] == [flagged]
    forecast = run("forecast", table, tmp_path / "forecasts", *options)
    assert sum(row.prediction for row in forecast) == flagged


def test_trained_classifiers_can_be_monitored(run, table, tmp_path):
    run("train", table, tmp_path / "classifiers")
    drives = run("monitor", table, tmp_path / "classifiers", "--report", "drives")
    assert sum(row.caught_drives for row in drives) > 0


def test_stream_processes_only_new_files(run, fleet, table, tmp_path):
    (tmp_path / "inbox").mkdir()
    for batch_number in (1, 2):
        shutil.copy(table, tmp_path / "inbox" / f"{batch_number}.parquet")
        drives = run("stream", "outcomes", tmp_path / "inbox", tmp_path / "job")
        assert len(drives) == len(set(map(drive_of, fleet.readings)))
        assert sum(row.readings for row in drives) == batch_number * len(fleet.readings)

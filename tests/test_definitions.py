"""Tests that each query with a SQL definition returns exactly the same rows as that SQL."""

import importlib
import pkgutil

import pytest

from spindlecast import queries
from tests.compare import assert_same_rows, run_sql
from tests.fleet import write_tables


def _discover_queries() -> dict:
    queries_by_name = {}
    for module_info in pkgutil.iter_modules(queries.__path__):
        members = vars(
            importlib.import_module(f"{queries.__name__}.{module_info.name}")
        )
        for member_name, sql in members.items():
            if member_name.endswith("_SQL"):
                name = member_name.removesuffix("_SQL").lower()
                queries_by_name[name] = members[name], sql
    return queries_by_name


DEFINED_QUERIES = _discover_queries()


def assert_query_matches_sql(spark, name: str, folder: str) -> int:
    query, sql = DEFINED_QUERIES[name]
    expected = run_sql(sql, folder)
    assert_same_rows(query(spark, folder), expected)
    return len(expected)


@pytest.mark.parametrize("name", DEFINED_QUERIES)
def test_matches_sql_on_edge_case_rows(spark, fleet, name):
    assert assert_query_matches_sql(spark, name, fleet.folder) > 0


@pytest.mark.parametrize(
    "name", [name for name in DEFINED_QUERIES if not name.startswith("stream_")]
)
def test_matches_sql_on_sample_data(spark, sample_folder, name):
    assert_query_matches_sql(spark, name, sample_folder)


@pytest.mark.parametrize(
    "name",
    [
        "reading_deltas",
        "forward_labels",
        "labeled_feature_vectors",
        "trailing_week_examples",
        "stored_classifier_scores",
        "readings_upsert",
        "csv_folder_ingest",
        "attribute_ranking",
        "attribute_drift",
    ],
)
def test_matches_sql_with_heavy_keys_and_broadcast_disabled(
    spark, fleet, crowded, name
):
    assert_query_matches_sql(spark, name, fleet.folder)


@pytest.mark.parametrize(
    "name",
    [
        "day_scoring_examples",
        "detection_rates_by_model",
        "threshold_tradeoff_curve",
        "csv_file_audit",
        "csv_any_column_features",
        "attribute_ranking",
        "delta_refresh",
    ],
)
def test_matches_sql_on_empty_tables(spark, tmp_path, name):
    assert_query_matches_sql(spark, name, write_tables(tmp_path))

"""Test queries against hand-computed results for 13 synthetic readings on window boundaries."""

from datetime import UTC, datetime
from math import sqrt

import pytest

from spindlecast.queries import attributes, audits, feed, monitoring, timeline
from tests.fleet import CATALOG, day, reading, write_tables

# The classifier for drive model Alpha scores 0.55 at this smart_5_raw value and -0.45 at zero.
WORN = 9


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    histories = {
        "edge": [(0, WORN, 0), (1, WORN, 0), (8, 0, 1)],
        "early": [(0, WORN, 0), (8, 0, 1), (9, WORN, 0)],
        "stays": [(0, 0, 0), (7, 0, 0), (7, 0, 0)],
        "leaves": [(0, 0, 0), (6, WORN, 0)],
        None: [(None, None, None)],
    }
    rows = [
        reading(serial, "Alpha", day_offset, failure, smart_5_raw=wear)
        for serial, history in histories.items()
        for day_offset, wear, failure in history
    ]
    corrections = [reading("stays", "Alpha", 8, 1), reading("edge", "Alpha", 8, 0)]
    metadata = {"received_at": datetime(2024, 3, 5, tzinfo=UTC)}
    support = [{"coef": 1.0, "features": [0, WORN, 0, 0, 0, 0]}]
    classifier = {
        "model": "Alpha",
        "gamma": 1.0,
        "intercept": -0.45,
        "support_vectors": support,
    }
    return write_tables(
        tmp_path_factory.mktemp("by_hand"),
        drive_readings=[*rows, reading("edge", "Beta", 1, 2)],
        reading_feed=[
            row | metadata | {"message_id": n} for n, row in enumerate(corrections)
        ],
        drive_models=CATALOG,
        model_classifiers=[classifier],
    )


# Maps (query, filter predicate) to the expected rows in ascending order.
EXPECTED = {
    (timeline.backtest_calendar, "true"): [
        (day(0), 4, 0, 9, False),
        (day(1), 2, 4, 7, True),
        (day(6), 1, 6, 6, True),
        (day(7), 2, 7, 5, True),
        (day(8), 2, 5, 3, True),
        (day(9), 1, 5, 1, True),
    ],
    (timeline.backtest_class_counts, "true"): [
        (day(1), 0, 4, 0, 4, 1, 0),
        (day(6), 0, 4, 0, 5, 0, 1),
        (day(7), 0, 4, 0, 6, 0, 2),
        (day(8), 0, 3, 0, 4, 2, 0),
        (day(9), 2, 2, 2, 3, 0, 1),
    ],
    (timeline.censored_label_audit, "true"): [
        (day(0), 4, 0, 1, 3),
        (day(1), 0, 0, 0, 0),
        (day(6), 1, 1, 0, 0),
        (day(7), 2, 2, 0, 0),
        (day(8), 0, 0, 0, 0),
        (day(9), 1, 1, 0, 0),
    ],
    (feed.label_revisions, "true"): [
        ("edge", "Alpha", day(1), 1, 0),
        ("edge", "Alpha", day(8), 1, 0),
        ("stays", "Alpha", day(7), 0, 1),
    ],
    (monitoring.warning_lead_times, "true"): [
        ("early", "Alpha", day(8), day(0), 8, 1),
        ("edge", "Alpha", day(8), day(0), 8, 2),
    ],
    (monitoring.drive_level_detection, "true"): [("Alpha", 2, 1, 2, 1)],
    (monitoring.detection_rates_by_model, "true"): [
        ("model", "Alpha", 1, 3, 4, 8, pytest.approx(100 / 3), 50),
        ("total", None, 1, 3, 4, 8, pytest.approx(100 / 3), 50),
    ],
    (monitoring.threshold_tradeoff_curve, "step IN (-4, -3, 4, 5)"): [
        (-4, -0.5, 3, 3, 8, 8, 100, 100),
        (-3, -0.375, 1, 3, 4, 8, pytest.approx(100 / 3), 50),
        (4, 0.5, 1, 3, 4, 8, pytest.approx(100 / 3), 50),
        (5, 0.625, 0, 3, 0, 8, 0, 0),
    ],
    (audits.model_failure_rates, "true"): [
        ("Alpha", "Aster", 5, 2, 10, 7300),
        ("Beta", None, 1, 0, 1, 0),
    ],
    (audits.reading_quality_audit, "true"): [
        ("Alpha", 12, 1, 1, 1, 0, 1, 1, 4, 1),
        ("Beta", 1, 0, 0, 0, 1, 0, 0, 0, 1),
    ],
    (audits.attribute_profile, "feature = 'smart_5_raw'"): [
        ("Alpha", 0, "smart_5_raw", 5, 1, 0, 9, pytest.approx(1.8), pytest.approx(3.6)),
        ("Alpha", 1, "smart_5_raw", 6, 0, 0, 9, 6, pytest.approx(sqrt(18))),
    ],
    (attributes.attribute_ranking, "scope = 'model' AND place <= 3"): [
        ("model", "Alpha", "del_smart_12_normalized", 3, 8, 0.5, 3),
        ("model", "Alpha", "del_smart_5_raw", 3, 8, 3 / 24, 1),
        ("model", "Alpha", "smart_5_raw", 3, 8, pytest.approx(10 / 24), 2),
    ],
    (attributes.attribute_drift, f"feature = 'smart_5_raw' AND as_of > '{day(7)}'"): [
        (day(8), "Alpha", "smart_5_raw", 2, 4, 0.5, 0),
        (day(9), "Alpha", "smart_5_raw", 1, 5, pytest.approx(0.8), 0),
    ],
}


@pytest.mark.parametrize(
    ("query", "shown"), EXPECTED, ids=[q.__name__ for q, _ in EXPECTED]
)
def test_query_matches_hand_computed_result(spark, folder, query, shown):
    actual = sorted(map(tuple, query(spark, folder).filter(shown).collect()))
    assert actual == EXPECTED[query, shown]


def test_label_is_past_end_only_when_last_window_day_is_missing(spark, tmp_path):
    folder = write_tables(
        tmp_path, drive_readings=[reading("A", "Alpha", n) for n in (0, 1, 7)]
    )
    audit = sorted(timeline.censored_label_audit(spark, folder).collect())
    assert [(row.past_end, row.confirmed) for row in audit] == [(0, 1), (1, 0), (1, 0)]

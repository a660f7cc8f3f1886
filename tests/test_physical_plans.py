"""Test the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from spindlecast.plans.attributes import _day_and_window_counts
from spindlecast.queries import examples, monitoring, timeline
from spindlecast.sources.tables import read_readings


@pytest.fixture
def plan_of(spark, fleet, capsys, configure):
    configure("spark.sql.maxMetadataStringLength", 1000)

    def explain(query) -> str:
        query(spark, fleet.folder).explain()
        plan = capsys.readouterr().out
        assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
        return plan

    return explain


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


@pytest.mark.parametrize(
    "query",
    [
        examples.labeled_feature_vectors,
        timeline.forward_labels,
        monitoring.stored_classifier_scores,
    ],
)
def test_labelling_and_scoring_do_not_shuffle(plan_of, query):
    assert count_shuffles(plan_of(query)) == 0


@pytest.mark.parametrize(
    "query", [timeline.reading_deltas, examples.healthy_drive_samples]
)
def test_per_drive_queries_use_one_shuffle_and_one_window(plan_of, query):
    plan = plan_of(query)
    assert (count_shuffles(plan), plan.count("Window [")) == (1, 1)
    assert "capacity_bytes" not in plan


def test_latest_records_limit_is_applied_before_shuffle(plan_of):
    assert re.search(
        r"WindowGroupLimit .* 10, Partial", plan_of(examples.failed_drive_last_records)
    )


def test_trailing_windows_are_exploded_after_last_shuffle(plan_of):
    plan = plan_of(timeline.trailing_window_labels)
    assert count_shuffles(plan[: plan.index("Generate explode")]) == 0


def test_trailing_week_examples_shuffle_only_recent_dates_and_inactive_drives(plan_of):
    plan = plan_of(timeline.trailing_week_examples)
    recent_scan, history_scan = re.finditer(
        r"drive_readings.*PushedFilters: \[(.*?)\], ReadSchema", plan
    )
    assert "GreaterThanOrEqual(reading_date,2024-02-24)" in recent_scan[1]
    history_plan = plan[recent_scan.end() : history_scan.start()]
    assert (
        re.search("BroadcastHashJoin .* Inner", history_plan)
        and count_shuffles(history_plan) == 0
    )


def test_drift_counts_are_not_reaggregated_after_explode(plan_of):
    plan = plan_of(
        lambda *args: _day_and_window_counts(read_readings(*args), ["model"], 7)
    )
    after_explode = plan[: plan.index("Generate explode")]
    assert "Aggregate" not in after_explode and count_shuffles(after_explode) == 0

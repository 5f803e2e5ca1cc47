"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from lastleg.registry import get_all_jobs
from tests.support import get_query_plan, get_sample_data_dir, settings

JOBS = get_all_jobs()


@pytest.fixture
def plan_of(spark):
    return lambda name: get_query_plan(
        JOBS[name](spark, get_sample_data_dir("sf0.001"))
    )


def test_partner_report_scans_events_once_without_joins(plan_of):
    plan = plan_of("delivery_statistics")
    assert plan.count("FileScan") == 1
    assert "Join" not in plan and "Expand" not in plan and "requestor_id" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "next_status_duration",
        "assignment_stints",
        "collapse_resent_events",
        "isolate_dropped",
        "partner_work_sessions",
    ],
)
def test_chained_window_functions_share_one_shuffle_and_one_sort(plan_of, name):
    plan = plan_of(name)
    assert (plan.count("Exchange hashpartitioning"), plan.count("Sort [")) == (1, 1)


@pytest.mark.parametrize(
    "name", ["filter_status", "sla_breach_rates", "failed_delivery_returns"]
)
def test_status_filters_are_pushed_down(spark, plan_of, name):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1_000}):
        assert re.search(r"PushedFilters: .*(In|EqualNullSafe)\(status", plan_of(name))


def test_leaderboard_applies_window_group_limit_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of("partner_leaderboard"))


@pytest.mark.parametrize(
    "name",
    [
        "partner_concurrent_load",
        "assignment_backlog",
        "substitute_partners",
        "failure_hotspots",
    ],
)
def test_plan_has_no_cartesian_product_nested_loop_join_or_python_udf(plan_of, name):
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|Python", plan_of(name)
    )

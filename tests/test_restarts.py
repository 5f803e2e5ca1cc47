"""Tests that stateful jobs reach the same final state regardless of how often they restart."""

import pytest
from pyspark.errors import StreamingQueryException

from lastleg.registry import get_all_jobs
from lastleg.sources import tables
from tests.hostile import generate_adversarial_tables
from tests.support import add_file, assert_meets_specification, write_tables

JOBS = get_all_jobs()


class SimulatedJobKill(Exception):
    """Raised to simulate the job being killed."""


def run_with_restarts(job, monkeypatch, excluded_table="no table"):
    """Kill and restart the job after each commit, then return its final result.

    Commits whose path contains `excluded_table` do not trigger a kill.
    """
    original_create_text = tables.create_text

    def commit_and_kill(session, path, text):
        original_create_text(session, path, text)
        if excluded_table not in path:
            raise SimulatedJobKill("stopped on purpose")

    with monkeypatch.context() as patch:
        patch.setattr(tables, "create_text", commit_and_kill)
        for restart_count in range(20):
            try:
                result = job()
            except (SimulatedJobKill, StreamingQueryException) as exc:
                assert "stopped on purpose" in str(exc)
            else:
                assert restart_count > 0
                return result
    pytest.fail("the job makes no progress")


@pytest.mark.parametrize(
    "name, source",
    [
        ("stream_partner_status_counts", "delivery_events"),
        ("stream_requestor_rates", "delivery_events"),
        ("stream_order_tracker", "event_arrivals"),
        ("stream_acceptance_timeouts", "event_arrivals"),
        ("stream_district_load_windows", "event_arrivals"),
        ("stream_dedup_arrivals", "event_arrivals"),
    ],
)
def test_stream_matches_specification_after_each_file_despite_restarts(
    spark, tmp_path, warehouse, monkeypatch, name, source
):
    rows = generate_adversarial_tables(seed=2)[source]
    data_dir = write_tables(tmp_path / "input")

    def run_job():
        return JOBS[name](spark, data_dir, warehouse)

    for file_index in range(3):
        add_file(data_dir, source, rows[file_index::3])
        result_df = (
            run_with_restarts(run_job, monkeypatch) if file_index == 1 else run_job()
        )
        assert_meets_specification(result_df, name, data_dir)

"""Tests for late-arriving events that retract or restate earlier results."""

from datetime import date, datetime

import pytest

from lastleg.registry import get_all_jobs
from lastleg.reports import jobs as reports
from lastleg.sources.batches import BatchChangedError
from lastleg.staging import jobs as staging
from lastleg.streaming import jobs as streaming
from tests.support import (
    add_file,
    arrivals,
    assert_meets_specification,
    make_event,
    to_sorted_rows,
    write_tables,
)

DECEMBER = datetime(2023, 12, 31, 23, 50)


def collect_monthly_orders(report_df):
    return to_sorted_rows(
        report_df.select("requestor_id", "month_of_order", "total_orders_placed")
    )


def test_batches_move_delete_reject_and_reinstate_requestor_rows(spark, tmp_path):
    long_pin = "01234567890"
    staged_events = [
        make_event("Accepted", requestor_id="moved"),
        make_event("Accepted", requestor_id="spoiled"),
        make_event("Accepted", requestor_id="mended", pin_code=long_pin),
    ]
    arrival_rows = arrivals(
        [make_event("PendingAssignment", requestor_id="moved", event_time=DECEMBER)],
        [make_event("PickedUp", requestor_id="spoiled", pin_code=long_pin)] * 2
        + [make_event("PickedUp", requestor_id="mended")] * 2,
    )
    data_dir = write_tables(
        tmp_path, delivery_events=staged_events, event_arrivals=arrival_rows
    )
    report_df = reports.requestor_statistics_incremental(spark, data_dir)
    assert collect_monthly_orders(report_df) == [("mended", 1, 1), ("moved", 12, 1)]
    changes_df = reports.requestor_restatements(spark, data_dir)
    changed_months_df = changes_df.select("change_type", "month_of_order")
    assert to_sorted_rows(changed_months_df) == [("deleted", 1), ("inserted", 12)]


def test_batches_are_not_double_counted_after_backfill(spark, tmp_path, warehouse):
    data_dir = write_tables(
        tmp_path / "input",
        delivery_events=[make_event("PendingAssignment")],
        event_arrivals=arrivals([make_event("Accepted", 5)]),
    )
    reports.delivery_statistics_month_backfill(
        spark, data_dir, warehouse, date(2024, 1, 1)
    )
    report_df = reports.delivery_statistics_incremental(spark, data_dir, warehouse)
    assert_meets_specification(report_df, "delivery_statistics_incremental", data_dir)


def test_streamed_pending_event_retracts_previously_counted_month(
    spark, tmp_path, warehouse
):
    data_dir = write_tables(
        tmp_path / "input", delivery_events=[make_event("Accepted")]
    )
    before_df = streaming.stream_requestor_rates(spark, data_dir, warehouse)
    add_file(
        data_dir,
        "delivery_events",
        [make_event("PendingAssignment", event_time=DECEMBER)],
    )
    after_df = streaming.stream_requestor_rates(spark, data_dir, warehouse)
    assert collect_monthly_orders(before_df) == [("M1", 1, 1)]
    assert collect_monthly_orders(after_df) == [("M1", 12, 1)]


def test_only_acceptance_between_offer_and_deadline_retracts_alert(
    spark, tmp_path, warehouse
):
    accept_times = {
        "at once": 7,
        "at the deadline": 17,
        "too early": 6.999,
        "too late": 17.001,
    }
    offers = [
        make_event("PendingAssignment", 7, order_id=order) for order in accept_times
    ]
    data_dir = write_tables(tmp_path / "input", event_arrivals=arrivals(offers))
    assert streaming.stream_acceptance_timeouts(spark, data_dir, warehouse).count() == 4
    late_events = [
        make_event("Accepted", minutes, order_id=order)
        for order, minutes in accept_times.items()
    ]
    add_file(data_dir, "event_arrivals", arrivals(late_events))
    alerts_df = streaming.stream_acceptance_timeouts(spark, data_dir, warehouse)
    assert to_sorted_rows(alerts_df.select("order_id")) == [
        ("too early",),
        ("too late",),
    ]


def setup_late_arrivals(run_job, tmp_path, late_batch):
    """Run the job on batch 2 only, then append a late row to that batch or an earlier one."""
    data_dir = write_tables(
        tmp_path / "input", event_arrivals=arrivals([], [make_event("Accepted")])
    )
    run_job(data_dir)
    add_file(
        data_dir,
        "event_arrivals",
        [(9, late_batch, DECEMBER, *make_event("Delivered"))],
    )
    return data_dir


@pytest.mark.parametrize("late_batch", [1, 2])
def test_merge_includes_late_rows_in_processed_batch(
    spark, tmp_path, warehouse, late_batch
):
    def run_job(data_dir):
        return staging.staging_merge_arrivals(spark, data_dir, warehouse)

    merged_df = run_job(setup_late_arrivals(run_job, tmp_path, late_batch)).select(
        "status", "batch_no"
    )
    assert to_sorted_rows(merged_df) == [("Accepted", 2), ("Delivered", late_batch)]


@pytest.mark.parametrize(
    "name, late_batch",
    [
        ("order_milestones_upsert", 2),
        ("delivery_statistics_incremental", 1),
        ("requestor_statistics_incremental", 2),
    ],
)
def test_late_rows_in_aggregated_batch_raise_error(
    spark, tmp_path, warehouse, name, late_batch
):
    def run_job(data_dir):
        return get_all_jobs()[name](spark, data_dir, warehouse)

    data_dir = setup_late_arrivals(run_job, tmp_path, late_batch)
    with pytest.raises(BatchChangedError, match=rf"\[{late_batch}\]"):
        run_job(data_dir)


def test_new_event_restores_entire_archived_order_to_staging(
    spark, tmp_path, warehouse
):
    old_events = [
        make_event("Accepted", order_id=order, event_time=DECEMBER)
        for order in ("O1", "O2")
    ]
    data_dir = write_tables(tmp_path / "input", delivery_events=old_events)
    staging.staging_archive_old_orders(spark, data_dir, warehouse)
    add_file(
        data_dir, "event_arrivals", arrivals([make_event("Delivered"), old_events[1]])
    )
    staging.staging_merge_arrivals(spark, data_dir, warehouse)
    store_counts_df = staging.staging_archive_old_orders(spark, data_dir, warehouse)
    assert to_sorted_rows(
        store_counts_df.selectExpr("store_name", "month(month_start)", "event_count")
    ) == [
        ("archive", 12, 1),
        ("staging", 1, 1),
        ("staging", 12, 1),
    ]

"""Tests for event log and report audits, using small logs with hand-computed expected results."""

from decimal import Decimal

from tests.support import (
    DAY,
    JANUARY,
    NOON,
    assert_same_rows,
    at,
    make_event,
    make_delivered_order,
)


def test_profile_counts_code_points_and_breaks_ties_by_smallest_value(run):
    partners = ["", "B", "B", " a", " a", "🛵🛵🛵", None]
    events = [
        make_event("Accepted", partner_id=partner, pin_code=None)
        for partner in partners
    ]
    assert_same_rows(
        run("staging_quality_profile", events).where(
            "column_name IN ('partner_id', 'pin_code')"
        ),
        [
            (JANUARY, "partner_id", 7, 1, 1, 2, 4, 3, " a", 2),
            (JANUARY, "pin_code", 7, 7, 0, 0, 0, None, None, 0),
        ],
    )


def test_deduplicates_resent_events_with_gaps_of_exactly_one_minute(run):
    events = [make_event("Accepted", minutes) for minutes in (0, 1, 2, 3.001)]
    events += [make_event("Accepted", order_id=None)] * 2
    deduplicated_df = run("collapse_resent_events", events)
    assert_same_rows(
        deduplicated_df.select("order_id", "event_time", "last_sent_at", "copies"),
        [
            ("O1", NOON, at(2), 3),
            ("O1", at(3.001), at(3.001), 1),
            *[(None, NOON, NOON, 1)] * 2,
        ],
    )


def test_lateness_thresholds_are_exclusive(run):
    events = [
        make_event("Accepted", -delay)
        for delay in (-0.001, 1, 1.001, 60, DAY, 10 * DAY)
    ]
    events += [make_event("Accepted", event_time=None)]
    arrival_rows = [(i, 1, NOON, *event) for i, event in enumerate(events)]
    assert_same_rows(
        run("arrival_lateness", event_arrivals=arrival_rows),
        [(NOON.date(), 7, 1, 1, 4, 2, 1, 1, 864_000)],
    )


def test_key_is_reported_once_per_violated_rule(run):
    events = [make_event("PendingAssignment", pin_code="é" * 10, partner_id="")]
    events += [make_event("Accepted", pin_code="x" * 11, partner_id=None)] * 2
    events += [
        make_event("Delivered", event_time=None),
        make_event("Delivered", requestor_id=None),
    ]
    assert_same_rows(
        run("report_key_violations", events),
        [
            ("delivery_statistics", "x" * 11, None, None, 1, 2024, "long_pin", 2),
            ("delivery_statistics", "x" * 11, None, None, 1, 2024, "null_partner", 2),
            ("delivery_statistics", "010001", "C1", None, None, None, "null_month", 1),
            ("requestor_statistics", None, None, None, 1, 2024, "null_requestor", 1),
        ],
    )


def test_every_staged_event_is_rejected_unknown_or_reported(run):
    events = [
        *make_delivered_order("O1", 10),
        make_event("Lost"),
        make_event("Lost", pin_code=None),
    ]
    events += [make_event("Delivered", event_time=None)]
    assert_same_rows(
        run("report_reconciliation", events),
        [(JANUARY, 4, 1, 1, 2, 1, 2), (None, 1, 1, 0, 0, 1, 0)],
    )


def test_subtotals_count_distinct_orders_and_weight_averages_by_event_count(run):
    events = [
        *make_delivered_order("O1", 10),
        make_event("Delivered", 11),
        *make_delivered_order("O2", 21),
    ]
    columns = [
        "level_name",
        "partner_id",
        "total_orders",
        "total_delivered",
        "time_to_deliver",
    ]
    assert_same_rows(
        run("delivery_statistics_subtotals", events).select(*columns),
        [
            ("partner", "", 2, 0, Decimal("15.50")),
            ("partner", "C1", 2, 3, Decimal("13.67")),
            ("pin", None, 2, 3, Decimal("14.40")),
            ("all", None, 2, 3, Decimal("14.40")),
        ],
    )

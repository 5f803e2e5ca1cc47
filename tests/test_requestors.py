"""Tests for the requestor and demand jobs, using small event logs with hand-computed results."""

from datetime import date
from decimal import Decimal

from tests.support import DAY, FEBRUARY, JANUARY, assert_same_rows, at, make_event

MARCH, APRIL, MAY = (date(2024, month, 1) for month in (3, 4, 5))


def placed(column, values_and_days):
    """Build a PendingAssignment event for a new order per (column value, day offset) pair."""
    return [
        make_event(
            "PendingAssignment", days * DAY, order_id=str(order), **{column: value}
        )
        for order, (value, days) in enumerate(values_and_days)
    ]


def test_monthly_trend_fills_gaps_through_latest_month_of_any_non_null_requestor(run):
    events = placed(
        "requestor_id", [("A", 0), ("A", 0), ("A", 60), ("B", 120), (None, 180)]
    )
    assert_same_rows(
        run("requestor_monthly_trend", events),
        [
            ("A", JANUARY, 2, None, None, 0),
            ("A", FEBRUARY, 0, -2, 2.0, 1),
            ("A", MARCH, 1, 1, 1.0, 0),
            ("A", APRIL, 0, -1, 1.0, 1),
            ("A", MAY, 0, 0, 1 / 3, 2),
            ("B", MAY, 1, None, None, 0),
        ],
    )


def test_cohort_retention_includes_requestors_returning_after_inactive_month(run):
    events = placed(
        "requestor_id", [("A", 0), ("B", 0), ("C", 0), ("A", 60), ("B", 60), ("D", 60)]
    )
    assert_same_rows(
        run("requestor_cohort_retention", events),
        [
            (JANUARY, 0, 3, 3, Decimal("100.00")),
            (JANUARY, 2, 2, 3, Decimal("66.67")),
            (MARCH, 0, 1, 1, Decimal("100.00")),
        ],
    )


def test_pickup_wait_ends_at_first_pickup_by_same_partner_at_or_after_arrival(run):
    events = [make_event("ArrivedatPickup", m) for m in (0, 3)]
    events += [make_event("PickedUp", m) for m in (-1, 5.9, 8)]
    events += [
        make_event(s, order_id="O2")
        for s in ("ArrivedatPickup", "DelayedatPickup", "PickedUp")
    ]
    events += [
        make_event("ArrivedatPickup", order_id="O3"),
        make_event("DelayedatPickup", order_id="O4"),
    ]
    events += [make_event("PickedUp", 9, order_id="O3", partner_id="C2")]
    assert_same_rows(
        run("requestor_pickup_waits", events), [("M1", JANUARY, 3, 2, 1, 2.5, 5)]
    )


def test_affinity_lift_is_normalized_by_overall_partner_share(run):
    events = [
        make_event(
            "Delivered", order_id=str(order), requestor_id=requestor, partner_id=partner
        )
        for requestor, partners in {"M1": "DDCBA", "M2": "AAA"}.items()
        for order, partner in enumerate(partners)
    ]
    assert_same_rows(
        run("requestor_partner_affinity", events * 2),
        [
            ("M1", 1, "D", 2, 0.4, 1.6),
            ("M1", 2, "A", 1, 0.2, 0.4),
            ("M1", 3, "B", 1, 0.2, 1.6),
            ("M2", 1, "A", 3, 1.0, 2.0),
        ],
    )


def test_core_pins_stop_at_exactly_80_percent_cumulative_share(run):
    events = placed("pin_code", [(pin, 0) for pin in ("9", "9", "9", "2", "1", None)])
    assert_same_rows(
        run("requestor_core_pins", events),
        [("M1", "9", 1, 3, 0.6), ("M1", "1", 2, 1, 0.8)],
    )


def test_cancellation_stage_is_last_known_status_strictly_before_cancellation(run):
    histories = {
        "O1": [("Accepted", 0), ("PendingAssignment", 0), ("Lost", 2), ("PickedUp", 4)],
        "O2": [],
        "O3": [("Lost", 1), ("Cancelled", 9)],
    }
    events = [
        make_event(s, m, order_id=o)
        for o in histories
        for s, m in [*histories[o], ("Cancelled", 4)]
    ]
    assert_same_rows(
        run("cancellation_stages", events),
        [
            ("M1", "Accepted", 1, Decimal("33.33"), 4.0),
            ("M1", "NoEarlierEvent", 2, Decimal("66.67"), 1.5),
        ],
    )


def test_failure_hotspot_requires_two_standard_deviations_and_five_orders(run):
    counts_by_pin = {"at the limit": (16, 12), "too few": (4, 4), "sound": (12, 0)}
    events = [
        make_event(
            "DeliveryFailed" if n < failure_count else "Delivered",
            order_id=str(n),
            pin_code=pin,
        )
        for pin, (order_count, failure_count) in counts_by_pin.items()
        for n in range(order_count)
    ]
    assert_same_rows(
        run("failure_hotspots", events),
        [("M1", "at the limit", 16, 12, Decimal("75.00"), 2.0)],
    )


def test_demand_density_includes_area_of_pins_without_orders(run):
    events = placed("pin_code", [("010001", 0), ("010002", 0), ("unlisted", 0)])
    events += [make_event("Accepted", pin_code="011001", requestor_id=None)]
    assert_same_rows(
        run("regional_demand_rollup", events),
        [
            ("pin", "North", "Ashgrove", "010001", JANUARY, 1, 1, 1 / 4.5),
            ("pin", "North", "Ashgrove", "010002", JANUARY, 1, 1, None),
            ("pin", "North", "Birchfield", "011001", JANUARY, 1, 0, None),
            ("district", "North", "Ashgrove", None, JANUARY, 2, 1, 2 / 4.5),
            ("district", "North", "Birchfield", None, JANUARY, 1, 0, None),
            ("region", "North", None, None, JANUARY, 3, 1, 3 / 4.5),
            ("all", None, None, None, JANUARY, 3, 1, 3 / 19.5),
        ],
    )


def test_hour_of_week_rolls_over_from_sunday_to_monday_at_midnight(run):
    midnight = 4.5 * DAY
    events = [make_event("PendingAssignment", midnight, order_id="monday")]
    for order, wait_minutes in (("slow", 2.5), ("early clock", -1.5)):
        events += [make_event("PendingAssignment", midnight - 1, order_id=order)]
        events += [make_event("Accepted", midnight - 1 + wait_minutes, order_id=order)]
    assert_same_rows(
        run("demand_by_hour_of_week", events),
        [("010001", 7, 23, 2, 2 / 3, 0.5), ("010001", 1, 0, 1, 1 / 3, None)],
    )


def test_partner_expires_from_rolling_windows_on_days_8_and_29(run):
    partner_days = [("A", 0), ("", 3), ("B", 6), ("B", 7), ("B", 27), ("B", 28)]
    expected_counts = {
        0: (1, 1, 1),
        6: (1, 2, 2),
        7: (1, 1, 2),
        27: (1, 1, 2),
        28: (1, 1, 1),
    }
    assert_same_rows(
        run("rolling_active_partners", placed("partner_id", partner_days)),
        [
            ("Ashgrove", at(day * DAY).date(), *counts)
            for day, counts in expected_counts.items()
        ],
    )

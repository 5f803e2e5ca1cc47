"""Tests for the lifecycle jobs using small event logs with hand-computed expected results."""

from datetime import datetime

from tests.support import (
    DAY,
    JANUARY,
    NOON,
    assert_same_rows,
    at,
    make_event,
    make_delivered_order,
)


def make_order_histories(**histories):
    """Build events from lists of (status, minutes) pairs keyed by order ID."""
    return [
        make_event(status, minutes, order_id=order)
        for order in histories
        for status, minutes in histories[order]
    ]


def test_transition_is_counted_in_its_start_month(run):
    steps = [("Accepted", 0), ("PendingAssignment", 0), (None, 1), ("Accepted", 2.9)]
    assert_same_rows(
        run(
            "status_transition_matrix",
            make_order_histories(O1=[*steps, ("Delivered", 30 * DAY)]),
        ),
        [
            (JANUARY, "PendingAssignment", "Accepted", 1, 1.0, 0.0, True),
            (JANUARY, "Accepted", "Accepted", 1, 0.5, 2.0, False),
            (JANUARY, "Accepted", "Delivered", 1, 0.5, 30 * DAY - 3.0, False),
        ],
    )


def test_variant_collapses_repeats_separated_by_unknown_status(run):
    events = make_order_histories(
        O1=[("Accepted", 0), ("PendingAssignment", 0), ("Lost", 1), ("Accepted", 2)],
        O2=[("PendingAssignment", 0), ("Accepted", 5)],
        O3=[("Accepted", 0), ("Dropped", 1), ("Accepted", 2)],
        O4=[("Lost", 0)],
    )
    assert_same_rows(
        run("lifecycle_variants", events),
        [
            ("PendingAssignment>Accepted", 2, 2 / 3, 3.5),
            ("Accepted>Dropped>Accepted", 1, 1 / 3, 2.0),
        ],
    )


def test_conflicts_ignore_nulls_and_ties_but_flag_subsecond_negative_span(run):
    events = make_delivered_order("sound", 0) + [
        make_event("Delivered", order_id="sound", partner_id="", pin_code=None)
    ]
    events += make_order_histories(O1=[("PendingAssignment", 0), ("Accepted", -0.01)])
    undated_fields = {"order_id": "O2", "event_time": None}
    events += [
        make_event("Delivered", **undated_fields),
        make_event("Cancelled", requestor_id="M2", **undated_fields),
    ]
    events += [make_event("Delivered", partner_id="c1", pin_code="", **undated_fields)]
    conflict_types = (
        "many_requestors",
        "many_pins",
        "many_deliverers",
        "delivered_and_cancelled",
    )
    assert_same_rows(
        run("order_conflicts", events),
        [
            ("O1", "negative_span", 2, at(-0.01), NOON),
            *(("O2", conflict, 3, None, None) for conflict in conflict_types),
        ],
    )


def test_event_exactly_at_as_of_time_neither_opens_nor_closes_order(run):
    as_of = datetime(2024, 6, 1)
    before = datetime(2024, 5, 31, 23, 58, 30)
    events = [
        make_event("Accepted", event_time=before),
        make_event("Delivered", event_time=as_of),
    ]
    events += [make_event("Abandoned", event_time=before, partner_id=None)]
    events += [make_event("Accepted", order_id="O2", event_time=as_of)]
    events += make_order_histories(O3=[("Returned", 0), ("Accepted", 1)])
    assert_same_rows(
        run("open_orders_as_of", events), [("O1", "Abandoned", None, before, before, 1)]
    )


def test_partner_dropping_same_order_twice_is_counted_once(run):
    events = make_delivered_order("O1", 30) + [
        make_event("Dropped", partner_id=p) for p in ("A", "A", "B", "", None)
    ]
    events += [
        make_event("Cancelled", 40),
        *make_delivered_order("O2", 10),
        make_event("Accepted", order_id="O3"),
    ]
    assert_same_rows(
        run("reassignment_cost", events),
        [(JANUARY, 2, 1, 1, 1, 30.0), (JANUARY, 0, 2, 1, 0, 10.0)],
    )


def test_failure_resolves_at_or_after_failure_time_and_ties_prefer_delivered(run):
    events = make_order_histories(
        O1=[
            ("DeliveryFailed", 0),
            ("DeliveryFailed", 3),
            ("Returned", 7),
            ("Delivered", 7),
        ],
        O2=[("Delivered", -1), ("DeliveryFailed", 0)],
        O3=[("DeliveryFailed", 0), ("Returned", 0), ("Delivered", 1)],
    )
    assert_same_rows(
        run(
            "failed_delivery_returns",
            [*events, make_event("DeliveryFailed", partner_id="A")],
        ),
        [
            ("O1", "M1", "A", NOON, 2, "Delivered", at(7), 7),
            ("O2", "M1", "C1", NOON, 1, "Unresolved", None, None),
            ("O3", "M1", "C1", NOON, 1, "Returned", NOON, 0),
        ],
    )


def test_percentiles_are_not_interpolated(run):
    orders = [
        make_delivered_order(str(minutes), minutes, pin_code=None)
        for minutes in range(-1, 9)
    ]
    assert_same_rows(
        run("span_percentiles", sum(orders, [])),
        [(None, JANUARY, "deliver", 10, 3, 7, 8)],
    )


def test_outlier_must_exceed_iqr_fence_in_pin_with_at_least_twenty_orders(run):
    durations = {"a": [10] * 5 + [12] * 13 + [18, 19], "b": [10] * 18 + [500]}
    orders = [
        make_delivered_order(f"{pin}{i}", minutes, pin_code=pin)
        for pin in durations
        for i, minutes in enumerate(durations[pin])
    ]
    assert_same_rows(
        run("slow_delivery_outliers", sum(orders, [])), [("a19", "a", 19, 10, 12)]
    )

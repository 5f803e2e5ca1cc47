"""Tests for the partner jobs using small event logs with hand-computed expected results."""

from decimal import Decimal

from tests.support import (
    DAY,
    JANUARY,
    assert_same_rows,
    make_event,
    make_delivered_order,
)


def test_scorecard_counts_order_once_per_outcome(run):
    events = [
        make_event("Dropped"),
        make_event("Delivered", 1),
        make_event("Delivered", 2),
    ]
    events += [make_event("DeliveryFailed", 21 * DAY, order_id="O2", pin_code=None)]
    events += [
        make_event("Delivered", order_id="O3", pin_code="9"),
        make_event("Dropped", order_id=None),
    ]
    assert_same_rows(
        run("partner_scorecard", events),
        [("C1", JANUARY, 2, 2, 3, 2, 1, 1, Decimal("66.67"), Decimal("33.33"))],
    )


def test_leaderboard_breaks_ties_by_order_count_then_partner_id(run):
    durations = {
        "A": [10] * 3,
        "B": [10] * 4,
        "C": [5, 10, 15],
        "slower": [11] * 3,
        "too few": [1, 1],
    }
    orders = [
        make_delivered_order(f"{partner}{i}", minutes, partner_id=partner)
        for partner in durations
        for i, minutes in enumerate(durations[partner])
    ]
    assert_same_rows(
        run("partner_leaderboard", sum(orders, [])),
        [
            ("010001", JANUARY, 1, "B", 4, 10.0),
            ("010001", JANUARY, 2, "A", 3, 10.0),
            ("010001", JANUARY, 3, "C", 3, 10.0),
        ],
    )


def test_sla_is_breached_only_when_at_least_one_minute_late(run):
    events = (
        make_delivered_order("just in time", 20.9)
        + make_delivered_order("late", 21)
        + make_delivered_order("far", 50, pin_code="010002")
    )
    events += make_delivered_order("no promise", 500, pin_code="011001")
    assert_same_rows(
        run("sla_breach_rates", events), [("C1", JANUARY, 3, 2, Decimal("66.67"), 6)]
    )


def test_substitutes_require_min_jaccard_similarity_and_requestor_count(run):
    requestors_by_partner = {
        "A": range(6),
        "B": range(2, 8),
        "C": range(3, 9),
        "too few": range(4),
    }
    events = [
        make_event("Delivered", partner_id=partner, requestor_id=str(requestor))
        for partner in requestors_by_partner
        for requestor in requestors_by_partner[partner]
    ]
    assert_same_rows(
        run("substitute_partners", events), [("A", "B", 4, 0.5), ("B", "C", 5, 5 / 7)]
    )


def test_adjusted_speed_controls_for_pin_difficulty(run):
    rides = [("A", "near", 10), ("B", "near", 40), ("A", "far", 20), ("B", "far", 80)]
    rides += [("C", "remote", 300), ("A", "near", 0.9)]
    events = [
        make_event(
            status, minutes, order_id=str(order), partner_id=partner, pin_code=pin
        )
        for order, (partner, pin, duration) in enumerate(rides)
        for status, minutes in (
            ("PickedUp", 0),
            ("ArrivedatDoorStep", duration),
            ("Delivered", duration),
        )
    ]
    assert_same_rows(
        run("partner_adjusted_speed", events),
        [("A", 2, 15.0, 0.5), ("B", 2, 60.0, 2.0), ("C", 1, 300.0, 1.0)],
    )

"""Tests on small event logs with hand-computed results, focusing on ties and boundary conditions."""

from datetime import date, datetime
from decimal import Decimal

from tests.support import DAY, FEBRUARY, JANUARY, NOON, assert_same_rows, at, make_event


def test_state_validation_checks_each_event_against_last_valid_state(run):
    statuses = [
        "Accepted",
        "PendingAssignment",
        "Accepted",
        "Delivered",
        None,
        "HeadingforPickup",
    ]
    events = [
        make_event(status, max(minutes - 1, 0))
        for minutes, status in enumerate(statuses)
    ]
    events += [
        make_event("Dropped", event_time=None),
        make_event("Accepted", order_id="O2"),
    ]
    assert_same_rows(
        run("lifecycle_state_validation", events),
        [
            ("O1", "HeadingforPickup", 3, 1, 2, "Delivered", at(2)),
            ("O2", None, 0, 0, 1, "Accepted", NOON),
        ],
    )


def test_funnel_allows_equal_timestamps_but_not_out_of_order_stages(run):
    stages = [
        "PendingAssignment",
        "Accepted",
        "PickedUp",
        "ArrivedatDoorStep",
        "Delivered",
    ]
    events = [make_event(status, order_id="at once") for status in stages]
    events += [
        make_event(s, m, order_id="early pickup")
        for s, m in zip(stages, [0, 5, 4, 6, 7])
    ]
    events += [
        make_event("Accepted", -1, order_id="early pickup"),
        make_event("Delivered", order_id="late"),
    ]
    assert_same_rows(
        run("lifecycle_funnel", events), [("010001", JANUARY, 3, 2, 2, 1, 1, 1)]
    )


def test_reassignment_to_previous_partner_starts_new_stint(run):
    steps = [
        ("A", "Accepted", 0),
        ("", "PendingAssignment", 1),
        ("A", "HeadingforPickup", 2),
    ]
    steps += [("A", "Dropped", 5), ("B", "Accepted", 5)]
    assert_same_rows(
        run(
            "assignment_stints",
            [make_event(s, minutes, partner_id=p) for p, s, minutes in steps],
        ),
        [
            ("O1", 1, "A", NOON, at(2), "HeadingforPickup", 2, "B"),
            ("O1", 2, "B", at(5), at(5), "Accepted", 1, "A"),
            ("O1", 3, "A", at(5), at(5), "Dropped", 1, None),
        ],
    )


def test_outcome_probabilities_follow_cycles_for_twenty_transitions(run):
    paths = {
        "O1": ["Accepted", "Accepted", "Accepted", "Delivered", "Cancelled"],
        "O2": ["Accepted"],
    }
    paths |= {"O3": ["PendingAssignment", "Cancelled"]}
    events = [
        make_event(s, m, order_id=order)
        for order in paths
        for m, s in enumerate(paths[order])
    ]
    assert_same_rows(
        run("status_outcome_odds", events),
        [
            ("010001", "Accepted", 4, (1 - 0.5**20) / 2, 0.0, 0.0),
            ("010001", "PendingAssignment", 1, 0.0, 0.0, 1.0),
        ],
    )


def test_backlog_wait_interval_includes_start_and_excludes_end(run):
    wait_intervals = {
        "a": (0, 10),
        "b": (10, 20),
        "overnight": (15, 2 * DAY),
        "c": (DAY, DAY + 1),
    }
    wait_intervals |= {"d": (DAY, DAY + 5), "no wait": (3, 3)}
    events = [
        make_event(status, minutes, order_id=order)
        for order, interval in wait_intervals.items()
        for status, minutes in zip(("PendingAssignment", "Accepted"), interval)
    ]
    assert_same_rows(
        run("assignment_backlog", events),
        [("Ashgrove", date(2024, 1, 10), 3, 2), ("Ashgrove", date(2024, 1, 11), 2, 3)],
    )


def test_session_continues_across_gap_of_exactly_one_hour(run):
    events = [
        make_event("Accepted"),
        make_event("Delivered", 60),
        make_event("Delivered", 60),
    ]
    events += [
        make_event("Delivered", 120.001, order_id=None),
        make_event("Dropped", 90, partner_id=""),
    ]
    assert_same_rows(
        run("partner_work_sessions", events),
        [("C1", NOON, at(60), 3, 1, 1), ("C1", at(120.001), at(120.001), 1, 0, 0)],
    )


def test_concurrent_load_counts_intervals_sharing_an_endpoint_as_overlapping(run):
    intervals = {"a": (0, 10), "b": (10, 20), "instant": (10, 10), "apart": (21, 30)}
    events = [
        make_event("Accepted", minutes, order_id=order)
        for order in intervals
        for minutes in intervals[order]
    ]
    load_df = run("partner_concurrent_load", events)
    assert_same_rows(
        load_df.select("order_id", "overlapping_orders", "held_at_start"),
        [("a", 2, 0), ("b", 2, 2), ("instant", 2, 2), ("apart", 0, 0)],
    )


def test_handoff_rank_redistributes_dangling_node_score_to_all_partners(run):
    events = [make_event("Dropped", partner_id="A")] * 2 + [
        make_event("Delivered", partner_id="B")
    ]
    events += [
        make_event(status, order_id="own") for status in ("Dropped", "Delivered")
    ]
    # Each PageRank iteration updates A's score from x to 0.5 - 0.425 * x.
    fixed_point = 0.5 / 1.425
    expected_score = fixed_point + (0.5 - fixed_point) * 0.425**20
    assert_same_rows(
        run("partner_handoff_rank", events),
        [("A", 1, 0, expected_score), ("B", 0, 1, 1 - expected_score)],
    )


def test_key_repair_uses_nearest_valid_id_breaking_ties_by_earliest_then_smallest(run):
    pins = [(0, "2"), (0, "1"), (10, "0"), (5, None), (6, "x" * 11), (6, "")]
    events = [make_event("Accepted", minutes, pin_code=pin) for minutes, pin in pins]
    events += [make_event("PendingAssignment", event_time=None, partner_id=None)]
    events += [
        make_event("Accepted", 9, order_id="", pin_code=pin) for pin in ("7", None)
    ]
    assert_same_rows(
        run("staging_repair_keys", events).select(
            "event_time", "pin_code", "partner_id", "repair_state"
        ),
        [
            *((at(m), pin, "C1", "sound") for m, pin in [*pins[:3], (6, ""), (9, "7")]),
            (at(5), "1", "C1", "repaired"),
            (at(6), "0", "C1", "repaired"),
            (None, "010001", "", "unusable"),
            (at(9), None, "C1", "unusable"),
        ],
    )


def test_clock_offset_is_lower_median_over_first_receipts(run):
    resent_event = make_event("Accepted", -58)
    receipts = [
        (0, make_event("PendingAssignment", partner_id="")),
        (2.001, resent_event),
        (900, resent_event),
    ]
    receipts += [
        (30, make_event("Delivered", -30)),
        (31, make_event("Delivered", event_time=None)),
    ]
    messages = [
        (message_id, at(minutes), *event)
        for message_id, (minutes, event) in enumerate(receipts)
    ]
    assert_same_rows(
        run("partner_clock_offsets", device_events=messages),
        [("C1", 2, -3601, 1, 1, 0)],
    )


def test_speed_and_mix_effects_sum_to_change_in_mean_delivery_time(run):
    trips = [(0, "fast", 10), (0, None, 30), (30, "fast", 20), (120, "fast", 5)]
    events = [
        make_event(status, days * DAY + minutes, order_id=str(order), pin_code=pin)
        for order, (days, pin, duration) in enumerate(trips)
        for status, minutes in (("PendingAssignment", 0), ("Delivered", duration))
    ]
    assert_same_rows(
        run("delivery_time_change_drivers", events),
        [
            (FEBRUARY, "fast", 1, 1, 20.0, 10.0, 7.5, 7.5),
            (FEBRUARY, None, 0, 1, 30.0, 30.0, 0.0, -15.0),
        ],
    )


def test_order_is_attributed_once_to_its_initial_requestor(run):
    events = [
        make_event("PendingAssignment", partner_id=""),
        make_event("Delivered", 30, pin_code="9"),
    ]
    events += [make_event("Dropped", 5, partner_id="A", pin_code="9")] * 3
    events += [make_event("Cancelled", requestor_id="other", event_time=None)]
    events += [make_event("PendingAssignment", order_id="O2", partner_id="")]
    outlier_keys = {"order_id": "O3", "requestor_id": "broken clock"}
    events += [
        make_event("PendingAssignment", event_time=datetime(1753, 1, 1), **outlier_keys)
    ]
    events += [make_event("Delivered", **outlier_keys)]
    assert_same_rows(
        run("attributed_reports_refresh", events),
        [
            (
                "M1",
                1,
                2024,
                2,
                1,
                0,
                Decimal(50),
                Decimal(0),
                Decimal(30),
                "010001",
                "C1",
            )
        ],
    )


def test_case_insensitive_report_uses_smallest_spelling_within_each_group(run):
    events = [
        make_event("pendingassignment", order_id="o1", partner_id="é"),
        make_event("Delivered", 8, partner_id="e"),
    ]
    events += [
        make_event("Delivered", 40 * DAY, partner_id="E"),
        make_event("Delivered", 8, partner_id="e "),
    ]
    report_df = run("delivery_statistics_case_blind", events)
    assert_same_rows(
        report_df.select(
            "partner_id", "total_orders", "total_pending_assignment", "time_to_deliver"
        ),
        [
            ("e", 1, 1, Decimal("8.00")),
            ("E", 1, 0, Decimal("8.00")),
            ("e ", 1, 0, Decimal("8.00")),
        ],
    )

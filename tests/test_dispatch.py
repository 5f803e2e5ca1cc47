"""Tests for dispatch assignments, using brute-force references and small scenarios."""

import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import permutations

import pytest

from lastleg.dispatch import jobs
from lastleg.dispatch.assignment import assign_waiting_orders
from lastleg.dispatch.situation import DispatchPolicy
from lastleg.sources.inputs import SCHEMAS, read_table
from lastleg.specs import load_specification
from tests.support import (
    LOOKUP_TABLES,
    NOON,
    assert_same_rows,
    connect_duckdb,
    make_event,
    make_df,
    reference_greedy_matching,
    get_sample_data_dir,
)

# Disable priors so that each partner's metrics come entirely from their single trip.
POLICY = DispatchPolicy(capacity=2, prior_orders=0)
NOW = NOON + timedelta(hours=5)


def make_picked_up_order(
    partner, pickup_minutes, ending="Delivered", start=0, **overrides
):
    """Create accepted, picked-up and final events. The order stays open if `ending` is None."""
    steps = [("Accepted", 0), ("PickedUp", pickup_minutes), (ending, 100)]
    overrides = {
        "order_id": f"{partner} {ending} {start}",
        "partner_id": partner,
        **overrides,
    }
    return [
        make_event(status, start + minutes, **overrides) for status, minutes in steps
    ]


def make_pending_order(order_id, minutes=200, **overrides):
    return [
        make_event(
            "PendingAssignment", minutes, order_id=order_id, partner_id="", **overrides
        )
    ]


def assign(spark, *histories, policy=POLICY):
    areas_df = make_df(spark, LOOKUP_TABLES["pin_areas"], SCHEMAS["pin_areas"])
    events_df = make_df(spark, [row for history in histories for row in history])
    plan_df = assign_waiting_orders(events_df, areas_df, NOW, policy)
    return {row.order_id: row for row in plan_df.collect()}


def test_preferred_partner_matching_equals_greedy_reference(spark, any_data):
    edges = connect_duckdb(any_data).sql(load_specification("working_ties")).fetchall()
    assert_same_rows(
        jobs.preferred_partner_matching(spark, any_data),
        reference_greedy_matching(edges),
    )


def test_assignment_minimizes_cost_within_district(spark):
    plan = assign(
        spark,
        make_picked_up_order("quick", 4),
        make_picked_up_order("slow", 30),
        make_picked_up_order("busy", 2, ending=None),
        make_picked_up_order("flaky", 5, ending="Dropped", order_id="dropped"),
        make_picked_up_order("gone", 1, start=-30 * 24 * 60),
        *(make_pending_order(f"O{i}") for i in range(3)),
    )
    slot_costs = [4, 4 + 20, 30, 30 + 20, 2 + 20, 5 + 30, 5 + 30 + 20]
    min_cost = min(sum(choice) for choice in permutations(slot_costs, 4))
    assert sum(row.expected_minutes for row in plan.values()) == pytest.approx(min_cost)
    assert sorted(row.partner_id for row in plan.values()) == [
        "busy",
        "quick",
        "quick",
        "slow",
    ]


def test_assigns_partners_by_requestor_affinity(spark):
    plan = assign(
        spark,
        make_picked_up_order("A", 5, requestor_id="bakery"),
        make_picked_up_order("B", 6, requestor_id="florist"),
        make_pending_order("flowers", 150, requestor_id="florist"),
        make_pending_order("bread", 200, requestor_id="bakery"),
    )
    assignments = {
        order_id: (row.partner_id, row.basis) for order_id, row in plan.items()
    }
    assert assignments == {"bread": ("A", "affinity"), "flowers": ("B", "affinity")}


def test_assigns_longest_waiting_orders_first_and_falls_back_to_region(spark):
    plan = assign(
        spark,
        make_picked_up_order("local", 5),
        make_picked_up_order("neighbour", 5, pin_code="011001"),
        make_picked_up_order("far away", 5, pin_code="520001"),
        *(make_pending_order(f"O{i}", 100 + i, requestor_id=None) for i in range(5)),
        make_pending_order("unserved", pin_code=None),
    )
    partners = [plan[order_id].partner_id for order_id in sorted(plan)]
    assert partners == ["local", "local", "neighbour", "neighbour", None, None]


def test_live_order_has_slot_priority_over_stale_order(spark):
    plan = assign(
        spark,
        make_picked_up_order("A", 5, requestor_id="bakery"),
        make_pending_order("forgotten", -7 * 24 * 60, requestor_id="bakery"),
        make_pending_order("live", requestor_id="florist"),
    )
    assert (plan["live"].slot_no, plan["forgotten"].slot_no) == (1, 2)


def test_reassigns_order_to_slow_partner_over_partners_who_dropped_it(spark):
    drop_histories = [
        make_picked_up_order(p, 3, "Dropped", start, order_id="dropped")
        for p, start in (("A", 0), ("B", 110))
    ]
    assert (
        assign(
            spark,
            *drop_histories,
            make_picked_up_order("C", 450),
            policy=DispatchPolicy(),
        )["dropped"].partner_id
        == "C"
    )


def test_includes_all_pickups_and_new_partners_but_excludes_blank_ids(spark):
    one_year_ago = -365 * 24 * 60
    histories = [
        make_picked_up_order("slow", 180, start=one_year_ago + n) for n in range(100)
    ]
    histories += [make_picked_up_order("quick", 20, start=n) for n in range(10)]
    histories += [
        [make_event("Delivered", partner_id="slow")],
        make_picked_up_order(" ", 1),
        make_picked_up_order("new", 9, pin_code="520001"),
    ]
    orders = [
        make_pending_order("north"),
        make_pending_order("south", pin_code="520001"),
    ]
    plan = assign(spark, *histories, *orders, policy=DispatchPolicy())
    assert (plan["north"].partner_id, plan["south"].partner_id) == ("quick", "new")


def test_live_orders_are_assigned_whenever_region_has_eligible_slot(spark):
    rng = random.Random(1)
    areas = []
    events = []
    order_eligibility = []
    for region in map(str, range(60)):
        pins = [f"{region}/{district}" for district in "ab"]
        areas += [(pin, pin, region, None, None) for pin in pins]
        partners = [f"{region} partner {n}" for n in range(rng.randint(1, 4))]
        for partner in partners:
            events += make_picked_up_order(
                partner, rng.choice([3, 3, 45]), pin_code=rng.choice(pins)
            )
        for order_id in (f"{region} order {n}" for n in range(rng.randint(1, 12))):
            order_fields = {"order_id": order_id, "pin_code": rng.choice(pins)}
            start, dropped_by = rng.choice([0, 9, -10_000]), [
                p for p in partners if rng.random() < 0.4
            ]
            events += [
                make_event("PendingAssignment", start, partner_id="", **order_fields)
            ]
            events += [
                make_event("Dropped", start + 1, partner_id=partner, **order_fields)
                for partner in dropped_by
            ]
            order_eligibility.append((order_id, set(partners) - set(dropped_by)))
    areas = make_df(spark, areas, SCHEMAS["pin_areas"])
    rows = assign_waiting_orders(
        make_df(spark, events), areas, NOW, DispatchPolicy()
    ).collect()
    plan = {row.order_id: row for row in rows}
    total_load, live_load = (
        Counter(r.partner_id for r in rows if r.is_stale <= include_stale)
        for include_stale in (1, 0)
    )
    assert (
        len(rows) == len(order_eligibility)
        and max(n for partner, n in total_load.items() if partner) == 3
    )
    for order_id, eligible_partners in order_eligibility:
        if plan[order_id].partner_id is None:
            assert all(
                (total_load if plan[order_id].is_stale else live_load)[partner] == 3
                for partner in eligible_partners
            )
        else:
            assert plan[order_id].partner_id in eligible_partners


def test_dispatch_rounds_fill_eligible_capacity_and_prefer_nearby_partners(spark):
    data_dir = get_sample_data_dir("sf0.01")
    open_shifts = defaultdict(list)
    plan = {
        row.request_id: row for row in jobs.dispatch_rounds(spark, data_dir).collect()
    }
    assigned_counts = Counter(row.shift_id for row in plan.values())
    for shift in read_table(spark, data_dir, "partner_shifts").collect():
        capacity = (
            max(shift.max_orders - shift.held_orders, 0)
            if (shift.partner_id or "").strip()
            else 0
        )
        assert assigned_counts[shift.shift_id] <= capacity
        open_shifts[shift.round_id] += [
            (shift, capacity > assigned_counts[shift.shift_id])
        ] * bool(capacity)
    total_distance, random_baseline = 0, 0
    for request in read_table(spark, data_dir, "dispatch_queue").collect():
        row, shifts = plan.pop(request.request_id), open_shifts[request.round_id]
        eligible_shifts = [
            pair
            for pair in shifts
            if pair[0].partner_id not in (request.dropped_by or [])
        ]
        if row.shift_id is None:
            assert not any(has_capacity for _, has_capacity in eligible_shifts)
            continue
        distances_m = {
            s.shift_id: math.hypot(s.x_m - request.x_m, s.y_m - request.y_m)
            for s, _ in eligible_shifts
        }
        assert row.distance_m == pytest.approx(distances_m[row.shift_id])
        total_distance = total_distance + row.distance_m
        random_baseline = random_baseline + sum(distances_m.values()) / len(distances_m)
    assert not plan and total_distance < 0.7 * random_baseline


def test_adversarial_event_log_produces_feasible_plan(spark, hostile_data, split_early):
    plan = jobs.dispatch_optimization(
        spark, hostile_data, datetime(2024, 6, 1)
    ).collect()
    slots = [(row.partner_id, row.slot_no) for row in plan if row.basis != "unassigned"]
    assert slots and len(set(slots)) == len(slots)
    assert all(
        partner and slot_no <= DispatchPolicy().capacity for partner, slot_no in slots
    )
    assert len({row.order_id for row in plan}) == len(plan)

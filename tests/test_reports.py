"""Tests for the partner and requestor reports and attribution rules, using hand-computed values."""

from datetime import datetime
from decimal import Decimal

import pytest

from lastleg.lifecycle.sequences import number_steps
from lastleg.plans.orders import assign_order_months
from lastleg.reports import attribution, case_blind, partner, requestor
from lastleg.reports.layout import PARTNER_REPORT, REQUESTOR_REPORT
from lastleg.schema import STATUS_TOTALS
from lastleg.sources.inputs import SCHEMAS, read_events
from tests.support import (
    LOOKUP_TABLES,
    assert_same_rows,
    make_event,
    make_df,
    to_sorted_rows,
)

# O1 is delivered normally, O2 is dropped and reassigned, O3 crosses a month boundary, O4 is
# cancelled twice, O5 has no pending event and crosses a year boundary, O6 and O7 are never
# assigned, and O8 is accepted before its pending event.
EVENT_LOG_CSV = """
O1,M1,500001,,PendingAssignment,2024-01-10 10:00:50
O1,M1,500001,C1,Accepted,2024-01-10 10:03:10
O1,M1,500001,C1,HeadingforPickup,2024-01-10 10:04:00
O1,M1,500001,C1,ArrivedatPickup,2024-01-10 10:10:00
O1,M1,500001,C1,PickedUp,2024-01-10 10:13:10
O1,M1,500001,C1,OutforDelivery,2024-01-10 10:14:00
O1,M1,500001,C1,ArrivedatDoorStep,2024-01-10 10:33:10
O1,M1,500001,C1,Delivered,2024-01-10 10:35:50
O2,M1,500001,,PendingAssignment,2024-01-11 09:00:00
O2,M1,500001,C1,Accepted,2024-01-11 09:05:00
O2,M1,500001,C1,Dropped,2024-01-11 09:10:00
O2,M1,500001,,PendingAssignment,2024-01-11 09:11:00
O2,M1,500001,C2,Accepted,2024-01-11 09:20:00
O2,M1,500001,C2,PickedUp,2024-01-11 09:30:00
O2,M1,500001,C2,ArrivedatDoorStep,2024-01-11 09:45:00
O2,M1,500001,C2,Delivered,2024-01-11 09:50:00
O3,M1,500002,,PendingAssignment,2024-01-31 23:50:00
O3,M1,500002,C2,Accepted,2024-01-31 23:54:00
O3,M1,500002,C2,PickedUp,2024-02-01 00:06:00
O3,M1,500002,C2,Delivered,2024-02-01 00:30:00
O4,M1,500002,,PendingAssignment,2024-01-15 12:00:00
O4,M1,500002,,Cancelled,2024-01-15 12:02:00
O4,M1,500002,,Cancelled,2024-01-15 12:02:00
O5,M2,500003,C3,Accepted,2023-12-31 23:40:00
O5,M2,500003,C3,DelayedatPickup,2023-12-31 23:50:00
O5,M2,500003,C3,PickedUp,2024-01-01 00:10:00
O5,M2,500003,C3,DeliveryFailed,2024-01-01 00:40:00
O5,M2,500003,C3,ReturningtoStore,2024-01-01 00:45:00
O5,M2,500003,C3,Returned,2024-01-01 01:10:00
O6,M3,500005,,PendingAssignment,2024-03-05 08:00:00
O7,M3,500004,,PendingAssignment,2024-03-06 08:00:00
O8,M4,500006,C4,Accepted,2024-03-07 10:00:00
O8,M4,500006,,PendingAssignment,2024-03-07 10:01:30
"""


@pytest.fixture
def log(spark):
    rows = [line.split(",") for line in EVENT_LOG_CSV.strip().splitlines()]
    return make_df(
        spark, [(*row[:-1], datetime.fromisoformat(row[-1])) for row in rows]
    )


def parse_decimals(text):
    return [None if value == "-" else Decimal(value) for value in text.split()]


def test_partner_report_order_counts_and_mean_durations(log):
    assert_same_rows(
        partner.partner_report(log).drop(*STATUS_TOTALS),
        [
            ("500001", "", 1, 2024, 2, *parse_decimals("4.00 20.00 16.67 45.00")),
            ("500001", "C1", 1, 2024, 2, *parse_decimals("2.67 13.33 18.89 38.33")),
            ("500001", "C2", 1, 2024, 1, *parse_decimals("5.00 25.00 15.00 50.00")),
            ("500002", "", 1, 2024, 2, *parse_decimals("4.00 12.00 - 40.00")),
            ("500002", "C2", 1, 2024, 1, *parse_decimals("4.00 12.00 - 40.00")),
            ("500002", "C2", 2, 2024, 1, *parse_decimals("4.00 12.00 - 40.00")),
            ("500003", "C3", 12, 2023, 1, *parse_decimals("- 30.00 - -")),
            ("500003", "C3", 1, 2024, 1, *parse_decimals("- 30.00 - -")),
            ("500004", "", 3, 2024, 1, *parse_decimals("- - - -")),
            ("500005", "", 3, 2024, 1, *parse_decimals("- - - -")),
            ("500006", "", 3, 2024, 1, *parse_decimals("-1.00 - - -")),
            ("500006", "C4", 3, 2024, 1, *parse_decimals("-1.00 - - -")),
        ],
    )


def test_partner_report_counts_events_not_orders(log):
    counts = {row[:3]: row[5:19] for row in partner.partner_report(log).collect()}
    assert counts["500001", "C1", 1] == (0, 2, 1, 1, 1, 1, 1, 1, 1, 0, 0, 0, 0, 0)
    assert counts["500002", "", 1] == (2, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 2)
    assert counts["500003", "C3", 1] == (0, 0, 0, 0, 1, 0, 0, 0, 0, 0, 1, 1, 1, 0)
    assert counts["500003", "C3", 12] == (0, 1, 0, 0, 0, 0, 0, 0, 0, 1, 0, 0, 0, 0)


def test_requestor_report(log):
    assert_same_rows(
        requestor.requestor_report(log),
        [
            (
                "M1",
                1,
                2024,
                4,
                1,
                0,
                *parse_decimals("25.00 0.00 0.00"),
                "500001",
                "C1",
            ),
            (
                "M2",
                12,
                2023,
                1,
                0,
                0,
                *parse_decimals("0.00 0.00 0.00"),
                "500003",
                "C3",
            ),
            (
                "M2",
                1,
                2024,
                1,
                0,
                1,
                *parse_decimals("0.00 100.00 0.00"),
                "500003",
                "C3",
            ),
            ("M3", 3, 2024, 2, 0, 0, *parse_decimals("0.00 0.00 0.00"), "500004", None),
            ("M4", 3, 2024, 1, 0, 0, *parse_decimals("0.00 0.00 0.00"), "500006", "C4"),
        ],
    )


def test_final_partners_and_isolated_events(log):
    partner_ids = [
        partner_id
        for _, partner_id in to_sorted_rows(attribution.resolve_final_partners(log))
    ]
    assert partner_ids == ["C1", "C2", "C2", "", "C3", "", "", "C4"]
    isolated_df = attribution.flag_isolated(log).where("isolated")
    assert_same_rows(
        isolated_df.select("order_id", "partner_id", "status"),
        [("O2", "C1", "Accepted"), ("O2", "C1", "Dropped")],
    )


def test_final_partner_report(log):
    assert_same_rows(
        attribution.build_final_partner_report(log).drop(*STATUS_TOTALS),
        [
            ("500001", "C1", 1, 2024, 1, *parse_decimals("2.00 10.00 20.00 35.00")),
            ("500001", "C2", 1, 2024, 1, *parse_decimals("20.00 10.00 15.00 50.00")),
            ("500002", "", 1, 2024, 1, *parse_decimals("- - - -")),
            ("500002", "C2", 1, 2024, 1, *parse_decimals("4.00 12.00 - 40.00")),
            ("500003", "C3", 12, 2023, 1, *parse_decimals("- 30.00 - -")),
            ("500004", "", 3, 2024, 1, *parse_decimals("- - - -")),
            ("500005", "", 3, 2024, 1, *parse_decimals("- - - -")),
            ("500006", "C4", 3, 2024, 1, *parse_decimals("-1.00 - - -")),
        ],
    )


def test_order_without_pending_event_falls_back_to_first_event_month(log):
    fallback_df = assign_order_months(log).where("used_fallback").drop("placed_at")
    assert_same_rows(fallback_df, [("O5", 12, 2023, True)])


def test_mean_delivery_time_weights_orders_equally(log):
    means_df = requestor.compute_mean_delivery_times(log).where(
        "avg_time_to_deliver IS NOT NULL"
    )
    assert_same_rows(means_df, [("M1", 1, 2024, 4, 3, Decimal("41.67"))])


def test_minutes_to_next_status(spark, log):
    status_codes_df = make_df(
        spark, LOOKUP_TABLES["status_codes"], SCHEMAS["status_codes"]
    )
    steps = (
        number_steps(log, status_codes_df)
        .where("order_id = 'O2'")
        .orderBy("step_no")
        .collect()
    )
    assert [step.minutes_to_next for step in steps] == [5, 5, 1, 9, 10, 15, 5, None]


def test_events_with_null_order_id_count_only_toward_status_totals(spark):
    events = [
        make_event("PendingAssignment", order_id=None),
        make_event("Accepted", 5, order_id=None),
    ]
    (row,) = partner.partner_report(make_df(spark, events)).collect()
    assert (row.total_orders, row.total_accepted, row.time_to_accept) == (0, 1, None)


def test_unknown_status_counts_only_toward_total_orders(spark):
    (row,) = partner.partner_report(make_df(spark, [make_event("delivered")])).collect()
    assert (row.total_orders, sum(row[name] for name in STATUS_TOTALS)) == (1, 0)


def test_most_used_pin_can_be_null(spark):
    events = [make_event("Accepted", pin_code=pin) for pin in (None, None, "010001")]
    assert (
        requestor.requestor_report(make_df(spark, events)).first().most_used_pin is None
    )


def test_case_and_accents_are_ignored_but_spaces_are_not(spark):
    events = [
        make_event("pendingassignment", requestor_id="Straße", order_id="é1"),
        make_event("CANCÉLLED", 60 * 24 * 40, requestor_id="STRASSE", order_id="E1"),
        make_event("Cancelled ", requestor_id="strasse ", order_id="e1"),
    ]
    assert_same_rows(
        case_blind.compute_requestor_volumes(make_df(spark, events)).drop(
            *requestor.RATES
        ),
        [("STRASSE", 1, 2024, 1, 1, 0), ("strasse ", 1, 2024, 1, 0, 0)],
    )


def test_duplicating_all_events_changes_only_status_counts(spark, hostile_data):
    events_df = read_events(spark, hostile_data)
    report_df = partner.partner_report(events_df)
    duplicated_df = events_df.union(events_df)
    expected_df = report_df.withColumns(
        {name: report_df[name] * 2 for name in STATUS_TOTALS}
    )
    assert_same_rows(partner.partner_report(duplicated_df), expected_df)
    assert_same_rows(
        requestor.requestor_report(duplicated_df), requestor.requestor_report(events_df)
    )


@pytest.mark.parametrize(
    "build, layout",
    [
        (partner.partner_report, PARTNER_REPORT),
        (requestor.requestor_report, REQUESTOR_REPORT),
    ],
)
def test_report_matches_declared_schema(log, build, layout):
    assert build(log).dtypes == [(field.name, field.type) for field in layout.fields]

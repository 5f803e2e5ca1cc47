"""Tests that subtotals count each order once per level and keep task size bounded as input grows."""

import re

import pytest

from lastleg.operators.groups import HEAVY_ROWS_SETTING
from lastleg.reports import partner
from lastleg.reports.jobs import delivery_statistics_subtotals
from tests.support import (
    DAY,
    assert_meets_specification,
    make_event,
    make_df,
    get_query_plan,
    rows_shuffled,
    settings,
    write_tables,
)

JOB_NAME = "delivery_statistics_subtotals"
EVENTS = [
    make_event("Delivered", order_id=f"O{n}", partner_id=f"C{n % 3}")
    for n in range(2000)
]


def test_orders_are_shuffled_once_across_all_levels(spark, tmp_path):
    data_dir = write_tables(tmp_path, delivery_events=EVENTS)
    with rows_shuffled(spark) as shuffle_counts:
        assert_meets_specification(
            delivery_statistics_subtotals(spark, data_dir), JOB_NAME, data_dir
        )
    assert len(EVENTS) <= sum(shuffle_counts) < 1.5 * len(EVENTS)


def test_shuffle_partitions_scale_with_event_count(spark, split_early, monkeypatch):
    monkeypatch.setattr(partner, "EVENTS_PER_TASK", 4)
    plans = [
        get_query_plan(partner.compute_partner_subtotals(make_df(spark, events)))
        for events in (EVENTS[:1000], EVENTS)
    ]
    exchange_pattern = r"Exchange hashpartitioning\(order_id#\d+, alone#\d+, (\d+)\)"
    assert [re.findall(exchange_pattern, plan) for plan in plans] == [["250"], ["500"]]


@pytest.mark.parametrize("heavy_rows", [4, 50_000])
def test_orders_spanning_pins_partners_and_months_are_counted_once(
    spark, tmp_path, heavy_rows
):
    events = [
        make_event(
            status,
            days * DAY + minutes,
            order_id=order,
            pin_code=pin,
            partner_id=partner_id,
        )
        for order, repeats in [("O1", 1), ("", 1), ("placeholder", 40), (None, 40)]
        for status, minutes in [("PendingAssignment", 0), ("Delivered", 7 * repeats)]
        * repeats
        for days in (0, 31)
        for pin in ("010001", "", None)
        for partner_id in ("C1", "", None)
    ]
    data_dir = write_tables(tmp_path, delivery_events=events)
    with settings(spark, {HEAVY_ROWS_SETTING: heavy_rows}):
        assert_meets_specification(
            delivery_statistics_subtotals(spark, data_dir), JOB_NAME, data_dir
        )

"""Tests that sketch estimates stay within their documented error bounds of the exact results."""

import math
import random
from collections import Counter

import pytest

from lastleg.schema import SPANS
from lastleg.sketches import jobs
from lastleg.sketches.estimates import estimate_frequent_pairs
from lastleg.specs import load_specification
from tests.support import connect_duckdb, make_df


def test_approx_distinct_counts_are_within_error_bounds(spark, any_data):
    exact_query = connect_duckdb(any_data).sql("""
        SELECT ['pin_month', 'pin', 'month', 'all'][grouping(pin_code, month) + 1], pin_code, month,
            count(*), count(DISTINCT order_id), count(DISTINCT nullif(partner_id, ''))
        FROM (SELECT *, date_trunc('month', event_time)::DATE AS month FROM delivery_events)
        WHERE order_id IS NOT NULL AND pin_code IS NOT NULL AND month IS NOT NULL
        GROUP BY CUBE (pin_code, month)
    """)
    exact_counts = {row[:3]: row[3:] for row in exact_query.fetchall()}
    rows = jobs.approx_distinct_orders(spark, any_data).collect()
    assert len(rows) == len(exact_counts)
    for row in rows:
        event_count, order_count, partner_count = exact_counts[row[:3]]
        assert row.event_count == event_count
        assert row.approx_orders == pytest.approx(order_count, rel=0.05, abs=2)
        assert row.approx_partners == pytest.approx(partner_count, rel=0.05, abs=2)


def test_approx_percentiles_are_within_rank_error_bounds(spark, any_data):
    connection = connect_duckdb(any_data)
    exact_durations = {}
    for span in SPANS:
        exact_query = connection.sql(f"""
            SELECT month_start, list_sort(list(date_sub('microsecond', {span.start}, {span.end})))
            FROM ({load_specification("opened_orders")})
            WHERE {span.start} IS NOT NULL AND {span.end} IS NOT NULL
            GROUP BY 1
        """)
        exact_durations |= {
            (month, span.name): durations for month, durations in exact_query.fetchall()
        }
    rows = jobs.approx_span_percentiles(spark, any_data).collect()
    assert len(rows) == len(exact_durations)
    for month, span_name, count, *estimates in rows:
        durations = exact_durations[month, span_name]
        assert count == len(durations) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = max(1, math.floor((quantile - 0.005) * count))
            max_rank = min(count, math.ceil((quantile + 0.005) * count))
            assert (
                durations[min_rank - 1]
                <= round(estimate * 1e6)
                <= durations[max_rank - 1]
            )


def assert_frequent_pairs(result_df, exact_counts: Counter):
    total = exact_counts.total()
    rows = result_df.collect()
    estimates = {row[:2]: row.approx_events for row in rows}
    assert len(estimates) == len(rows) and {row.total_events for row in rows} == {total}
    assert {
        pair for pair, count in exact_counts.items() if count * 2_000 >= total
    } <= estimates.keys()
    for pair, estimate in estimates.items():
        assert (
            total * 0.0004
            <= exact_counts[pair]
            <= estimate
            <= exact_counts[pair] + total * 0.0001
        )


def test_frequent_pairs_are_within_error_bounds(spark, any_data):
    exact_query = connect_duckdb(any_data).sql("""
        SELECT requestor_id, pin_code, count(*) FROM delivery_events
        WHERE requestor_id IS NOT NULL AND pin_code IS NOT NULL GROUP BY ALL
    """)
    exact_counts = Counter({row[:2]: row[2] for row in exact_query.fetchall()})
    assert_frequent_pairs(jobs.approx_frequent_pairs(spark, any_data), exact_counts)


def test_frequent_pairs_are_found_when_cardinality_far_exceeds_sketch_capacity(spark):
    injected_counts = {
        ("1:2", "3"): 200,
        ("1", ":23"): 5_000,
        ("", ""): 201,
        ("🛵", "é"): 159,
    }
    exact_counts = Counter(injected_counts)
    exact_counts.update(
        (f"shop-{i}", "1") for i in range(400_000 - exact_counts.total())
    )
    pairs = random.Random(0).sample(list(exact_counts.elements()), exact_counts.total())
    events_df = make_df(
        spark, pairs, "requestor_id string, pin_code string"
    ).repartition(3)
    assert_frequent_pairs(estimate_frequent_pairs(events_df), exact_counts)

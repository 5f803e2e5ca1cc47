"""Operational views of the live feed."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastleg.functions.events import (
    event_count,
    first_time,
    has_status,
    lifecycle_sort_keys,
)
from lastleg.functions.times import minutes_between
from lastleg.plans.events import (
    filter_not_null,
    filter_timeline_events,
    with_status_numbers,
)
from lastleg.schema import (
    ACCEPTED,
    DELIVERED,
    DROPPED,
    EVENT_COLUMNS,
    EVENT_SCHEMA,
    PENDING,
)
from lastleg.sources.tables import Table, unchanged
from lastleg.sources.warehouse import Warehouse
from lastleg.streaming.novelty import count_occurrences
from lastleg.streaming.runner import run_stream, upsert_stream, skip_committed_batches

LOAD_COUNTS = {
    "pending_events": PENDING,
    "accepted_events": ACCEPTED,
    "dropped_events": DROPPED,
    "delivered_events": DELIVERED,
}


def store_distinct_events(feed: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Append the first occurrence of each event to a persisted table and return its contents."""
    name = "distinct_events"
    table = Table(warehouse.spark, warehouse.path(name), EVENT_SCHEMA)
    new_events = count_occurrences(feed.select(*EVENT_COLUMNS)).where("is_new")
    run_stream(
        new_events,
        warehouse,
        name,
        skip_committed_batches(table, partial(table.append, merge=unchanged)),
    )
    return table.read()


def track_orders(
    feed: DataFrame, status_codes: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Track each order's latest status and partner by event time, regardless of arrival order."""
    latest = F.max(F.struct(*lifecycle_sort_keys()))
    orders = with_status_numbers(filter_timeline_events(feed), status_codes).groupBy(
        "order_id"
    )
    order_states = orders.agg(
        latest["status"].alias("current_status"),
        latest["partner_id"].alias("current_partner_id"),
        latest["event_time"].alias("updated_at"),
        event_count(),
        minutes_between(first_time(PENDING), first_time(DELIVERED)).alias(
            "deliver_minutes"
        ),
    )
    return upsert_stream(order_states, warehouse, "tracked_orders", ["order_id"])


def track_district_load(
    feed: DataFrame, pin_areas: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Track event counts per district in 60-minute windows that slide every 15 minutes."""
    load_events = filter_not_null(feed, "event_time").where(
        has_status(*LOAD_COUNTS.values())
    )
    window_counts = (
        load_events.join(pin_areas, "pin_code", "left")
        .groupBy("district", F.window("event_time", "60 minutes", "15 minutes"))
        .agg(
            *(
                F.count_if(has_status(status)).alias(name)
                for name, status in LOAD_COUNTS.items()
            )
        )
        .select("district", F.col("window.start").alias("window_start"), *LOAD_COUNTS)
    )
    return upsert_stream(
        window_counts, warehouse, "district_load", ["district", "window_start"]
    )

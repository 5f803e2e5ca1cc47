"""Event-level filters and enrichments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastleg.functions.events import first_time
from lastleg.operators.groups import SkewAwareGroups
from lastleg.schema import EVENT_COLUMNS, MILESTONES, PENDING


def filter_not_null(events: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of `columns`. Unlike `dropna`, this allows predicate pushdown."""
    for column in columns:
        events = events.where(F.col(column).isNotNull())
    return events


def filter_timeline_events(events: DataFrame) -> DataFrame:
    """Return events with a non-null `order_id` and `event_time`."""
    return filter_not_null(events, "order_id", "event_time")


def append_arrivals(events: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Union the event log with all arrivals, without deduplicating replayed events."""
    return events.select(*EVENT_COLUMNS).unionByName(arrivals.select(*EVENT_COLUMNS))


def with_status_numbers(events: DataFrame, status_codes: DataFrame) -> DataFrame:
    """Add `status_no`, which is null for statuses missing from the lookup table."""
    return events.join(status_codes, "status", "left")


def with_milestones(events: DataFrame) -> DataFrame:
    """Add the order's five milestone timestamps to each event, or nulls if `order_id` is null."""
    milestone_aggs = {name: first_time(status) for name, status in MILESTONES.items()}
    enriched = (
        SkewAwareGroups.of(filter_not_null(events, "order_id"), "order_id")
        .with_aggregates(**milestone_aggs)
        .rows()
    )
    return enriched.unionByName(
        events.where("order_id IS NULL"), allowMissingColumns=True
    )


def with_first_pending(events: DataFrame) -> DataFrame:
    """Add `first_pending_at` per requestor and order, using null-safe key matching."""
    orders = SkewAwareGroups.of(events, "requestor_id", "order_id")
    return orders.with_aggregates(first_pending_at=first_time(PENDING)).rows()

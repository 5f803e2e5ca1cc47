"""Aggregations of the event log to one row per order.

Only plain aggregations are used, so even skewed orders are partially aggregated before the shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastleg.functions.columns import min_columns, nulls_last, sum_columns
from lastleg.functions.events import (
    any_status,
    event_count,
    has_status,
    is_assigned,
    last_time,
    milestone_times,
    span_minutes,
)
from lastleg.functions.times import minutes_between, month_and_year, month_start
from lastleg.plans.events import filter_not_null, filter_timeline_events
from lastleg.schema import (
    CANCELLED,
    DELIVERED,
    TERMINAL_STATUSES,
    FAILED,
    MILESTONES,
    Span,
)


def order_milestones(events: DataFrame) -> DataFrame:
    """Return the five milestone timestamps and the event count for each order."""
    return (
        filter_not_null(events, "order_id")
        .groupBy("order_id")
        .agg(*milestone_times(), event_count())
    )


def get_placed_orders(events: DataFrame) -> DataFrame:
    """Return each order's milestones and `placed_at` (first pending time, else first event time)."""
    orders = filter_not_null(events, "order_id").groupBy("order_id")
    milestones = orders.agg(*milestone_times(), F.min("event_time").alias("first_at"))
    return milestones.withColumn(
        "placed_at", F.coalesce("pending_at", "first_at")
    ).drop("first_at")


def assign_order_months(events: DataFrame) -> DataFrame:
    """Assign each order one reporting month, setting `used_fallback` if it has no pending time."""
    return get_placed_orders(events).select(
        "order_id",
        "placed_at",
        *month_and_year("placed_at"),
        F.col("pending_at").isNull().alias("used_fallback"),
    )


def order_facts(events: DataFrame) -> DataFrame:
    """Derive each order's initial event, milestones, durations and outcome from timestamped events.

    The initial event is the earliest pending event, falling back to the earliest event, with ties
    broken by lowest requestor, then PIN. It determines `requestor_id`, `pin_code`, `placed_at` and
    `month_start`. `outcome` is the latest terminal status, or Open if there is none.
    """
    # Min/max over strings forces a sort-based aggregate. Hash-aggregate first to one row per
    # order, requestor and PIN (usually one per order), so only those rows need sorting.
    terminal_columns = {
        status: f"last_{status.lower()}_at" for status in TERMINAL_STATUSES
    }
    partials = (
        filter_timeline_events(events)
        .groupBy("order_id", "requestor_id", "pin_code")
        .agg(
            F.min("event_time").alias("first_at"),
            *milestone_times(),
            *(
                last_time(status).alias(name)
                for status, name in terminal_columns.items()
            ),
            any_status(FAILED).alias("has_failed"),
            event_count(),
        )
    )
    initial_event_key = F.struct(
        F.col("pending_at").isNull(),
        F.coalesce("pending_at", "first_at").alias("placed_at"),
        *nulls_last("requestor_id", "pin_code"),
    )
    ended_at = F.greatest(*(F.max(name) for name in terminal_columns.values()))
    outcomes = [
        F.when(F.max(name) == ended_at, status)
        for status, name in terminal_columns.items()
    ]
    orders = partials.groupBy("order_id").agg(
        *(
            F.min(initial_event_key)[name].alias(name)
            for name in ("requestor_id", "pin_code", "placed_at")
        ),
        *min_columns(*MILESTONES),
        F.coalesce(*outcomes, F.lit("Open")).alias("outcome"),
        F.max(terminal_columns[CANCELLED]).isNotNull().alias("was_cancelled"),
        F.bool_or("has_failed").alias("has_failed"),
        *sum_columns("event_count"),
    )
    return orders.withColumns(
        {**span_minutes(), "month_start": month_start("placed_at")}
    )


def get_delivered_orders(events: DataFrame, span: Span) -> DataFrame:
    """Return orders delivered by an assigned partner that have a non-null duration for `span`.

    `partner_id` and `pin_code` come from the latest such Delivered event; ties take the maximum.
    """
    is_relevant = has_status(DELIVERED, MILESTONES[span.start], MILESTONES[span.end])
    is_assigned_delivery = has_status(DELIVERED) & is_assigned()
    latest_delivery = F.max(
        F.when(is_assigned_delivery, F.struct("event_time", "partner_id", "pin_code"))
    )
    orders = (
        filter_timeline_events(events)
        .where(is_relevant)
        .groupBy("order_id")
        .agg(latest_delivery.alias("closing"), *milestone_times())
        .select(
            "order_id",
            "closing.partner_id",
            "closing.pin_code",
            span.start,
            minutes_between(span.start, span.end).alias(span.minutes),
        )
    )
    return filter_not_null(orders, "partner_id", span.minutes)

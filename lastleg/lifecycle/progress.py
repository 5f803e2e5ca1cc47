"""Order progress: milestone funnels, open orders, reassignment impact and failure resolution."""

from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastleg.functions.columns import min_columns, nulls_last
from lastleg.functions.events import (
    any_status,
    first_time,
    has_status,
    is_assigned,
    lifecycle_sort_keys,
)
from lastleg.functions.times import minutes_between, timestamp_literal, month_start
from lastleg.operators.groups import SkewAwareGroups
from lastleg.plans.events import (
    filter_not_null,
    filter_timeline_events,
    with_status_numbers,
)
from lastleg.schema import (
    CANCELLED,
    DELIVERED,
    DROPPED,
    TERMINAL_STATUSES,
    FAILED,
    MILESTONES,
    PENDING,
    RETURNED,
)


def build_milestone_funnel(events: DataFrame) -> DataFrame:
    """Count the orders that reach each milestone after all preceding ones, per PIN and month.

    A stage is reached at the first event of its status that isn't earlier than the previous stage.
    """
    stages = list(MILESTONES)
    orders = SkewAwareGroups.of(
        filter_timeline_events(events), "order_id"
    ).with_aggregates(pending_at=first_time(PENDING), first_at=F.min("event_time"))
    is_opening_candidate = F.col("event_time") == F.coalesce("pending_at", "first_at")
    for stage_index, (previous, stage) in enumerate(pairwise(stages), start=1):
        # Keep only candidate opening events and events for the remaining stages.
        is_needed = is_opening_candidate | has_status(
            *(MILESTONES[name] for name in stages[stage_index:])
        )
        orders = orders.where(is_needed).with_aggregates(
            **{stage: first_time(MILESTONES[stage], not_before=previous)}
        )
    opening_key = F.struct(
        ~has_status(PENDING), "event_time", *nulls_last("requestor_id", "pin_code")
    )
    order_aggs = [F.min(opening_key).alias("opening"), *min_columns(*stages)]
    orders = orders.where(is_opening_candidate).transform(
        lambda df: df.groupBy("order_id").agg(*order_aggs)
    )
    stage_counts = [
        F.count(name).alias(f"reached_{name.removesuffix('_at')}")
        for name in MILESTONES
    ]
    by_pin_month = orders.rows().groupBy(
        "opening.pin_code", month_start("opening.event_time")
    )
    return by_pin_month.agg(F.count("*").alias("order_count"), *stage_counts)


def get_open_orders(
    events: DataFrame, status_codes: DataFrame, as_of: datetime
) -> DataFrame:
    """Return orders with no terminal status before `as_of`, with their last event and idle time."""
    prior_events = filter_not_null(events, "order_id").where(
        F.col("event_time") < timestamp_literal(as_of)
    )
    orders = (
        with_status_numbers(prior_events, status_codes)
        .groupBy("order_id")
        .agg(
            F.max(F.struct(*lifecycle_sort_keys())).alias("last"),
            F.min("event_time").alias("first_event_at"),
            any_status(*TERMINAL_STATUSES).alias("ended"),
        )
    )
    return orders.where(~F.col("ended")).select(
        "order_id",
        F.col("last.status").alias("last_status"),
        F.col("last.partner_id").alias("last_partner_id"),
        "first_event_at",
        F.col("last.event_time").alias("last_event_at"),
        minutes_between("last.event_time", timestamp_literal(as_of)).alias(
            "idle_minutes"
        ),
    )


def compute_drop_impact(events: DataFrame) -> DataFrame:
    """Aggregate deliveries, cancellations and delivery time by month and dropping partner count."""
    dropping_partner = F.when(has_status(DROPPED) & is_assigned(), F.col("partner_id"))
    orders = (
        filter_timeline_events(events)
        .groupBy("order_id")
        .agg(
            month_start(F.coalesce(first_time(PENDING), F.min("event_time"))),
            F.count_distinct(dropping_partner).alias("dropping_partners"),
            any_status(DELIVERED).alias("delivered"),
            any_status(CANCELLED).alias("cancelled"),
            minutes_between(first_time(PENDING), first_time(DELIVERED)).alias(
                "minutes"
            ),
        )
    )
    return orders.groupBy("month_start", "dropping_partners").agg(
        F.count("*").alias("order_count"),
        F.count_if("delivered").alias("delivered_orders"),
        F.count_if("cancelled").alias("cancelled_orders"),
        F.avg("minutes").alias("mean_minutes"),
    )


def find_failure_resolutions(events: DataFrame) -> DataFrame:
    """Find each order with a failed delivery and the resolving delivery or return, if any."""
    outcome_events = filter_timeline_events(events).where(
        has_status(FAILED, DELIVERED, RETURNED)
    )
    is_failed = has_status(FAILED)
    failure = F.when(
        is_failed, F.struct("event_time", *nulls_last("requestor_id", "partner_id"))
    )
    resolution = F.when(
        ~is_failed & (F.col("event_time") >= F.col("failed_at")),
        F.struct("event_time", ~has_status(DELIVERED), "status"),
    )

    def aggregate_failures(df: DataFrame) -> DataFrame:
        failed_orders = filter_not_null(df, "failed_at").groupBy(
            "order_id", "failed_at"
        )
        return failed_orders.agg(
            F.min(failure).alias("failure"),
            F.count_distinct(F.when(is_failed, F.col("event_time"))).alias(
                "failure_count"
            ),
            F.min(resolution).alias("settlement"),
        )

    orders = SkewAwareGroups.of(outcome_events, "order_id").with_aggregates(
        failed_at=first_time(FAILED)
    )
    failures = orders.transform(aggregate_failures).rows()
    return failures.select(
        "order_id",
        "failure.requestor_id",
        "failure.partner_id",
        "failed_at",
        "failure_count",
        F.coalesce("settlement.status", F.lit("Unresolved")).alias("resolution"),
        F.col("settlement.event_time").alias("resolved_at"),
        minutes_between("failed_at", "settlement.event_time").alias(
            "minutes_to_resolve"
        ),
    )

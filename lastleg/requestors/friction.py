"""Cancellation, delivery failure and pickup wait metrics per requestor."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lastleg.functions.columns import nulls_last
from lastleg.functions.events import any_status, first_time, has_status, is_assigned
from lastleg.functions.numbers import percentage
from lastleg.functions.times import minutes_between, month_start
from lastleg.operators.groups import SkewAwareGroups
from lastleg.operators.lineage import checkpoint
from lastleg.plans.events import (
    filter_not_null,
    filter_timeline_events,
    with_status_numbers,
)
from lastleg.schema import AT_PICKUP, CANCELLED, DELAYED, FAILED, PICKED_UP


def count_cancellations_by_stage(
    events: DataFrame, status_codes: DataFrame
) -> DataFrame:
    """Count cancelled orders per requestor by last known status before the first cancellation."""
    event_time = F.col("event_time")
    cancelled_at = F.col("cancelled_at")
    orders = SkewAwareGroups.of(filter_timeline_events(events), "order_id")
    with_cancelled_at = orders.with_aggregates(
        cancelled_at=first_time(CANCELLED)
    ).rows()
    cancelling_requestor = F.min(
        F.when(has_status(CANCELLED), F.struct(*nulls_last("requestor_id")))
    )
    is_prior_status = (event_time < cancelled_at) & F.col("status_no").isNotNull()
    stage = F.max(F.when(is_prior_status, F.struct(event_time, "status_no", "status")))[
        "status"
    ]
    cancellations = (
        with_status_numbers(
            with_cancelled_at.where(event_time <= cancelled_at), status_codes
        )
        .groupBy("order_id", cancelled_at)
        .agg(
            cancelling_requestor["requestor_id"].alias("requestor_id"),
            F.coalesce(stage, F.lit("NoEarlierEvent")).alias("stage"),
            minutes_between(F.min(event_time), cancelled_at).alias("minutes"),
        )
    )
    stages = cancellations.groupBy("requestor_id", "stage").agg(
        F.count("*").alias("cancelled_orders"), F.avg("minutes").alias("mean_minutes")
    )
    requestor_total = F.sum("cancelled_orders").over(Window.partitionBy("requestor_id"))
    stage_rate = percentage("cancelled_orders", requestor_total).alias("stage_rate")
    return stages.select(
        "requestor_id", "stage", "cancelled_orders", stage_rate, "mean_minutes"
    )


def find_high_failure_routes(
    events: DataFrame, min_orders: int = 5, min_z_score: float = 2.0
) -> DataFrame:
    """Find requestor and PIN pairs whose failure rate is significantly above the network rate."""
    route_key = ["requestor_id", "pin_code"]
    routes = checkpoint(
        filter_not_null(events, "order_id", *route_key)
        .groupBy(*route_key, "order_id")
        .agg(any_status(FAILED).alias("failed"))
        .groupBy(*route_key)
        .agg(
            F.count("*").alias("order_count"),
            F.count_if("failed").alias("failed_orders"),
        )
    )
    orders = F.col("order_count")
    failed = F.col("failed_orders")
    base_rate = routes.agg(F.sum(failed) / F.sum(orders)).scalar()
    z_score = F.try_divide(
        failed - orders * base_rate, F.sqrt(orders * base_rate * (1 - base_rate))
    )
    scored = routes.withColumns(
        {"failure_rate": percentage(failed, orders), "z_score": z_score}
    )
    return scored.where((orders >= min_orders) & (F.col("z_score") >= min_z_score))


def compute_pickup_wait_times(events: DataFrame) -> DataFrame:
    """Compute partner wait times from arrival to pickup, per requestor and month."""
    visit_key = ["order_id", "requestor_id", "partner_id"]
    pickup_events = filter_not_null(
        filter_timeline_events(events), "requestor_id"
    ).where(is_assigned() & has_status(AT_PICKUP, DELAYED, PICKED_UP))
    wait_minutes = minutes_between(
        "arrived_at", first_time(PICKED_UP, not_before="arrived_at")
    )

    def aggregate_visits(df: DataFrame) -> DataFrame:
        by_visit = filter_not_null(df, "arrived_at").groupBy(*visit_key, "arrived_at")
        return by_visit.agg(
            wait_minutes.alias("wait"), any_status(DELAYED).alias("delayed")
        )

    visits = SkewAwareGroups.of(pickup_events, *visit_key).with_aggregates(
        arrived_at=first_time(AT_PICKUP)
    )
    by_month = (
        visits.transform(aggregate_visits)
        .rows()
        .groupBy("requestor_id", month_start("arrived_at"))
    )
    return by_month.agg(
        F.count("*").alias("visit_count"),
        F.count("wait").alias("collected_visits"),
        F.count_if("delayed").alias("delayed_visits"),
        F.avg("wait").alias("mean_wait_minutes"),
        F.max("wait").alias("max_wait_minutes"),
    )

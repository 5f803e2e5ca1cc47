"""Detection of orders with conflicting events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastleg.functions.columns import matching_labels, sum_columns
from lastleg.functions.events import (
    any_status,
    event_count,
    has_status,
    is_assigned,
    milestone_times,
)
from lastleg.plans.events import filter_not_null
from lastleg.schema import CANCELLED, DELIVERED, SPANS


def find_conflicts(events: DataFrame) -> DataFrame:
    """Find orders with contradictory events, returning one row per order and conflict type."""
    delivered_by = F.when(has_status(DELIVERED) & is_assigned(), F.col("partner_id"))
    partial_aggregates = (
        filter_not_null(events, "order_id")
        .groupBy(
            "order_id", "requestor_id", "pin_code", delivered_by.alias("deliverer")
        )
        .agg(
            *milestone_times(),
            any_status(DELIVERED).alias("delivered"),
            any_status(CANCELLED).alias("cancelled"),
            event_count(),
            F.min("event_time").alias("first_at"),
            F.max("event_time").alias("last_at"),
        )
    )

    def has_multiple_values(column: str) -> Column:
        return F.min(column) != F.max(column)

    conflicts = matching_labels(
        many_requestors=has_multiple_values("requestor_id"),
        many_pins=has_multiple_values("pin_code"),
        many_deliverers=has_multiple_values("deliverer"),
        delivered_and_cancelled=F.bool_or("delivered") & F.bool_or("cancelled"),
        negative_span=F.greatest(
            *(F.min(span.end) < F.min(span.start) for span in SPANS)
        ),
    )
    orders = partial_aggregates.groupBy("order_id").agg(
        conflicts.alias("conflicts"),
        *sum_columns("event_count"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
    )
    conflict_type = F.explode("conflicts").alias("conflict_type")
    return orders.select(
        "order_id", conflict_type, "event_count", "first_at", "last_at"
    )

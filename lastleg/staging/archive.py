"""Assign events to the archive or staging, keeping each order's events together."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastleg.functions.times import timestamp_literal
from lastleg.operators.joins import lookup, split_by_keys
from lastleg.operators.lineage import written
from lastleg.plans.events import filter_not_null

ARCHIVE, STAGING = "archive", "staging"


def assign_stores(events: DataFrame, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
    """Add `due_store`: the archive if the order's last event is before the cutoff, else staging.

    Events without an order are assigned by their own timestamp. That also works for all orders
    except those that span the cutoff or have null timestamps. Only events of these exceptions are
    joined, so the full log isn't shuffled even if the exceptions are too large to broadcast.

    Returns two DataFrames: the events that keep their partitioning, and the joined events.
    """

    def store_for(event_time: Column) -> Column:
        return F.when(event_time < timestamp_literal(cutoff), ARCHIVE).otherwise(
            STAGING
        )

    event_time = F.col("event_time")
    is_exception = (
        store_for(F.min(event_time)) != store_for(F.max(event_time))
    ) | F.bool_or(event_time.isNull())
    orders = filter_not_null(events, "order_id").groupBy("order_id")
    order_stores = orders.agg(
        store_for(F.max(event_time)).alias("order_store"), is_exception.alias("keep")
    )
    exceptions = written(order_stores.where("keep").drop("keep"))
    exception_events, regular_events = split_by_keys(events, exceptions, ["order_id"])
    target_store = F.coalesce("order_store", store_for(event_time)).alias("due_store")
    joined_events = lookup(exception_events, exceptions, ["order_id"]).select(
        *events.columns, target_store
    )
    return regular_events.withColumn("due_store", store_for(event_time)), joined_events

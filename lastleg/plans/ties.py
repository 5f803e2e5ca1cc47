"""Requestor-partner relationships derived from deliveries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastleg.functions.events import has_status, is_assigned
from lastleg.plans.events import filter_not_null
from lastleg.schema import DELIVERED


def filter_identified_deliveries(events: DataFrame) -> DataFrame:
    """Return Delivered events with an order ID, a requestor ID and an assigned partner."""
    return filter_not_null(events, "order_id", "requestor_id").where(
        has_status(DELIVERED) & is_assigned()
    )


def working_ties(events: DataFrame) -> DataFrame:
    """Count distinct delivered orders per requestor-partner pair as `deliveries`."""
    pairs = filter_identified_deliveries(events).groupBy("requestor_id", "partner_id")
    return pairs.agg(F.count_distinct("order_id").alias("deliveries"))

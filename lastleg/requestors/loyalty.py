"""Requestor order trends and retention. Every window partition has one row per calendar month."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lastleg.functions.numbers import percentage
from lastleg.functions.times import months_apart
from lastleg.operators.lineage import checkpoint
from lastleg.plans.events import filter_not_null
from lastleg.plans.orders import order_facts


def count_monthly_orders(events: DataFrame) -> DataFrame:
    """Return `order_count` per requestor and month, for months with at least one order."""
    grouped = filter_not_null(order_facts(events), "requestor_id").groupBy(
        "requestor_id", "month_start"
    )
    return grouped.agg(F.count("*").alias("order_count"))


def compute_volume_trends(events: DataFrame) -> DataFrame:
    """Return monthly order counts and month-over-month changes for each requestor.

    Covers every month from the requestor's first order to the latest order in the log.
    """
    active_months = checkpoint(count_monthly_orders(events)).withColumnRenamed(
        "month_start", "active_month"
    )
    latest_month = active_months.agg(F.max("active_month")).scalar()
    next_active_month = F.lead("active_month").over(
        Window.partitionBy("requestor_id").orderBy("active_month")
    )
    # Fill gaps by expanding each active month to include the inactive months that follow it.
    month_ranges = active_months.withColumn(
        "until", F.coalesce(F.add_months(next_active_month, -1), latest_month)
    )
    idle_months = F.explode(F.sequence(F.lit(0), months_apart("active_month", "until")))
    gap_filled = month_ranges.withColumn("idle_months", idle_months).select(
        "requestor_id",
        F.add_months("active_month", "idle_months").alias("month_start"),
        F.when(F.col("idle_months") == 0, F.col("order_count"))
        .otherwise(0)
        .alias("order_count"),
        "idle_months",
    )
    requestor_window = Window.partitionBy("requestor_id").orderBy("month_start")
    return gap_filled.select(
        "requestor_id",
        "month_start",
        "order_count",
        (F.col("order_count") - F.lag("order_count").over(requestor_window)).alias(
            "order_change"
        ),
        F.avg("order_count")
        .over(requestor_window.rowsBetween(-3, -1))
        .alias("prior_mean"),
        "idle_months",
    )


def compute_cohort_retention(events: DataFrame) -> DataFrame:
    """Return active requestors and retention rate by first-order cohort and month offset."""
    cohort_month = F.min("month_start").over(Window.partitionBy("requestor_id"))
    cohort_activity = (
        count_monthly_orders(events)
        .withColumn("cohort_month", cohort_month)
        .groupBy(
            "cohort_month",
            months_apart("cohort_month", "month_start").alias("months_since"),
        )
        .agg(F.count("*").alias("active_requestors"))
    )
    # Every member is active in the cohort's first month, so the maximum is the cohort size.
    cohort_size = F.max("active_requestors").over(Window.partitionBy("cohort_month"))
    with_cohort_size = cohort_activity.withColumn("cohort_size", cohort_size)
    return with_cohort_size.withColumn(
        "retention_rate", percentage("active_requestors", "cohort_size")
    )

"""The requestor report: volumes, rates and most frequent PIN and partner per merchant and month.

Events are assigned to months in two ways. Volumes use the order's first pending event, falling back
to the event's own time. The most frequent PIN and partner use each event's own month, and are then
joined to the volume rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lastleg.functions.columns import commonest, nulls_last, sum_columns
from lastleg.functions.events import event_count, has_status
from lastleg.functions.numbers import percentage, reported_mean
from lastleg.functions.times import month_and_year, month_start
from lastleg.operators.groups import SkewAwareGroups
from lastleg.operators.lineage import checkpoint
from lastleg.operators.windows import position
from lastleg.plans.orders import order_facts
from lastleg.reports.layout import REQUESTOR_REPORT
from lastleg.schema import CANCELLED, FAILED, PENDING

KEY = REQUESTOR_REPORT.key
ORDER_KEY = ["requestor_id", "order_id"]
VOLUMES = ("total_orders_placed", "total_cancelled", "total_delivery_failed")
RATES = ("cancellation_rate", "failure_rate")

# The measures from `compute_requestor_totals`, which are additive over disjoint sets of orders.
# A row exists as long as it has events, even if all of their order ids are null.
TOTALS = (*VOLUMES, "event_count")


def aggregate_order_activity(events: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate events per requestor, order and month of `event_time`."""
    return events.groupBy(*ORDER_KEY, month_start("event_time"), *extra_keys).agg(
        F.min(F.when(has_status(PENDING), F.col("event_time"))).alias("pending_at"),
        F.bool_or(has_status(CANCELLED)).alias("cancelled"),
        F.bool_or(has_status(FAILED)).alias("failed"),
        event_count(),
    )


def compute_requestor_totals(
    activity: DataFrame, *extra_keys: str, carried: Sequence[Column] = ()
) -> DataFrame:
    """Compute `TOTALS` per report key from each order's full `aggregate_order_activity` output.

    The window processes one row per order and calendar month, regardless of event count.
    `carried` are extra aggregates that must be safe to reapply to their own output, such as `min`.
    """
    first_pending = F.min("pending_at").over(
        Window.partitionBy(*ORDER_KEY, *extra_keys)
    )
    orders = (
        activity.withColumn(
            "month_start", F.coalesce(month_start(first_pending), "month_start")
        )
        .groupBy(*ORDER_KEY, *extra_keys, "month_start")
        .agg(
            F.bool_or("cancelled").alias("cancelled"),
            F.bool_or("failed").alias("failed"),
            *sum_columns("event_count"),
            *carried,
        )
    )
    return orders.groupBy(
        "requestor_id", *month_and_year("month_start"), *extra_keys
    ).agg(
        F.count("order_id").alias("total_orders_placed"),
        F.count(F.when(F.col("cancelled"), F.col("order_id"))).alias("total_cancelled"),
        F.count(F.when(F.col("failed"), F.col("order_id"))).alias(
            "total_delivery_failed"
        ),
        *sum_columns("event_count"),
        *carried,
    )


def with_rates(totals: DataFrame) -> DataFrame:
    """Add cancellation and failure rates as percentages of orders placed, or null if none were."""
    return totals.withColumns(
        {
            "cancellation_rate": percentage("total_cancelled", "total_orders_placed"),
            "failure_rate": percentage("total_delivery_failed", "total_orders_placed"),
        }
    )


def compute_volumes_and_rates(events: DataFrame) -> DataFrame:
    """Count distinct placed, cancelled and failed orders, with cancellation and failure rates."""
    return with_rates(
        compute_requestor_totals(aggregate_order_activity(events))
    ).select(*KEY, *VOLUMES, *RATES)


def compute_usage_counts(events: DataFrame, *extra_keys: str) -> DataFrame:
    """Count events per requestor, month of `event_time`, `kind` (pin or partner) and `value`.

    Null PINs count as a value. Events without a partner are excluded from the partner counts.
    """
    month_cols = month_and_year("event_time")
    kind_by_column = {"pin_code": "pin", "partner_id": "partner"}
    return (
        events.select("requestor_id", *month_cols, *extra_keys, *kind_by_column)
        .withColumnsRenamed(kind_by_column)
        .unpivot([*KEY, *extra_keys], None, "kind", "value")
        .where((F.col("kind") == "pin") | (F.col("value") != ""))
        .groupBy(*KEY, "kind", "value", *extra_keys)
        .agg(event_count())
    )


def rank_usage(usage: DataFrame) -> DataFrame:
    """Rank usage counts within each requestor, month and kind; rank 1 is the most frequent."""
    groups = SkewAwareGroups.of(checkpoint(usage), *KEY, "kind")
    by_frequency = groups.ordered_by(-F.col("event_count"), *nulls_last("value"))
    return by_frequency.with_windows(rank_no=position()).rows()


def get_most_frequent(usage: DataFrame) -> DataFrame:
    """Return the most frequent PIN and partner per requestor and month from usage counts."""
    kind = F.col("kind")
    return usage.groupBy(*KEY).agg(
        commonest("value", "event_count", kind == "pin").alias("most_used_pin"),
        commonest("value", "event_count", kind == "partner").alias(
            "most_frequent_partner_id"
        ),
    )


def with_rates_and_most_frequent(totals: DataFrame, usage: DataFrame) -> DataFrame:
    """Add rates and the most frequent PIN and partner to `totals`, without adding rows."""
    return with_rates(totals).join(get_most_frequent(usage), KEY, "left")


def requestor_rows(events: DataFrame) -> DataFrame:
    """Build the report rows for storage, including their intermediate aggregates."""
    report_df = with_rates_and_most_frequent(
        compute_requestor_totals(aggregate_order_activity(events)),
        compute_usage_counts(events),
    )
    return REQUESTOR_REPORT.conform(report_df)


def requestor_report(events: DataFrame) -> DataFrame:
    """Build the 11-column report. Null and overlong keys are kept until publishing rejects them.

    `avg_time_to_deliver` keeps its 0.00 default; `compute_mean_delivery_times` gives the real mean.
    """
    return requestor_rows(events).select(*REQUESTOR_REPORT.columns)


def compute_mean_delivery_times(events: DataFrame) -> DataFrame:
    """Average placement-to-delivery minutes per requestor and month, weighting orders equally."""
    grouped = order_facts(events).groupBy("requestor_id", *month_and_year("placed_at"))
    timed_orders = F.count("deliver_minutes")
    return grouped.agg(
        F.count("*").alias("order_count"),
        timed_orders.alias("timed_orders"),
        reported_mean(F.sum("deliver_minutes"), timed_orders).alias(
            "avg_time_to_deliver"
        ),
    )

"""Attribution of each order to its final partner.

The standard partner report attributes each event to its own partner, so an order's delivery time
also counts for a partner who dropped it. Here, each order is attributed to the partner with the
highest priority (`claim`): deliveries rank first, then the latest event. If that event is a drop,
or no partner was ever assigned, the final partner ID is an empty string.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastleg.functions.events import (
    any_status,
    event_count,
    has_status,
    is_assigned,
    last_time,
    milestone_times,
    status_totals,
)
from lastleg.functions.numbers import reported_mean
from lastleg.functions.times import minutes_between, month_and_year
from lastleg.operators.groups import SkewAwareGroups, HeavyKeys
from lastleg.operators.lineage import written
from lastleg.plans.events import filter_not_null
from lastleg.plans.orders import order_facts
from lastleg.reports.layout import PARTNER_REPORT
from lastleg.reports.partner import (
    merge_partials,
    compute_partner_totals,
    with_mean_durations,
)
from lastleg.reports.requestor import compute_usage_counts, with_rates_and_most_frequent
from lastleg.schema import CANCELLED, DELIVERED, DROPPED, EVENT_COLUMNS, FAILED


def resolve_final_partners(events: DataFrame, **status_flags: str) -> DataFrame:
    """Return each order's `final_partner_id` and, per flag, whether any event has that status."""
    by_order_partner = filter_not_null(events, "order_id").groupBy(
        "order_id", "partner_id"
    )
    priorities = by_order_partner.agg(
        _max_attribution_priority(),
        *(any_status(status).alias(name) for name, status in status_flags.items()),
    )
    orders = priorities.groupBy("order_id").agg(
        *(F.max(name).alias(name) for name in ("claim", *status_flags))
    )
    return orders.select(
        "order_id", _final_partner().alias("final_partner_id"), *status_flags
    )


def flag_isolated(events: DataFrame) -> DataFrame:
    """Flag drop events and events from superseded partners as `isolated`."""
    priority = _attribution_priority(
        has_status(DELIVERED), F.col("event_time"), has_status(DROPPED)
    )
    orders = SkewAwareGroups.of(
        filter_not_null(events, "order_id"), "order_id"
    ).with_aggregates(claim=F.max(priority))
    return orders.rows().select(
        *EVENT_COLUMNS,
        _final_partner().alias("final_partner_id"),
        (has_status(DROPPED) | _is_superseded()).alias("isolated"),
    )


def build_final_partner_report(events: DataFrame) -> DataFrame:
    """Build the partner report with one partner and month per order, excluding `isolated` events.

    Milestones are computed from the remaining events, and means weight each order equally.
    """
    return final_partner_rows(events).select(*PARTNER_REPORT.columns)


def final_partner_rows(events: DataFrame) -> DataFrame:
    """Return the rows of `build_final_partner_report` as stored, including intermediate columns."""
    events = filter_not_null(events, "order_id")
    partials = events.groupBy("order_id", "pin_code", "partner_id").agg(
        _max_attribution_priority(),
        F.min("event_time").alias("first_at"),
        event_count(),
        *status_totals(),
        *milestone_times(),
    )

    def attribute_to_final_partner(df: DataFrame) -> DataFrame:
        attributable = df.where(
            ~_is_superseded() & (F.col("event_count") > F.col("total_dropped"))
        )
        with_month = attributable.select(
            "*", *month_and_year(F.coalesce("opened_at", "first_at"))
        )
        overrides = {
            "partner_id": _final_partner(),
            "total_dropped": F.lit(0),
            "weight": F.lit(1),
        }
        return merge_partials(with_month.withColumns(overrides)).withColumn(
            "weight", F.lit(1)
        )

    orders = (
        HeavyKeys.find(events, "order_id")
        .split(partials, costly=True)
        .with_aggregates(
            claim=F.max("claim"),
            opened_at=F.min("pending_at"),
            first_at=F.min("first_at"),
        )
        .transform(attribute_to_final_partner)
    )
    return with_mean_durations(compute_partner_totals(orders))


def attributed_requestor_rows(events: DataFrame) -> DataFrame:
    """Build requestor report rows, counting each order once and populating mean delivery time.

    Each order uses its final partner and the requestor, month and PIN of its initial event.
    """
    facts = order_facts(events).withColumnRenamed("placed_at", "event_time")
    placed_orders = facts.select(
        "order_id", "requestor_id", "pin_code", "event_time", "deliver_minutes"
    )
    final_partners = resolve_final_partners(events, cancelled=CANCELLED, failed=FAILED)
    orders = written(placed_orders.join(final_partners, "order_id"))
    timed_order_count = F.count("deliver_minutes")
    totals = orders.groupBy("requestor_id", *month_and_year("event_time")).agg(
        F.count("*").alias("total_orders_placed"),
        F.count_if("cancelled").alias("total_cancelled"),
        F.count_if("failed").alias("total_delivery_failed"),
        timed_order_count.alias("timed_orders"),
        reported_mean(F.sum("deliver_minutes"), timed_order_count).alias(
            "avg_time_to_deliver"
        ),
    )
    usage_counts = compute_usage_counts(
        orders.withColumnRenamed("final_partner_id", "partner_id")
    )
    return with_rates_and_most_frequent(totals, usage_counts)


def compare_attributions(events: DataFrame) -> DataFrame:
    """Compare partners' orders and mean delivery minutes under event vs. final attribution."""
    events = filter_not_null(events, "order_id")
    partials = events.groupBy("order_id", "partner_id").agg(
        _max_attribution_priority(), event_count(), *milestone_times()
    )
    orders = (
        HeavyKeys.find(events, "order_id")
        .split(partials, costly=True)
        .with_aggregates(
            claim=F.max("claim"),
            pending_at=F.min("pending_at"),
            delivered_at=F.min("delivered_at"),
        )
    )
    minutes = minutes_between("pending_at", "delivered_at")
    weight = F.col("event_count")
    weighted_mean = F.sum(minutes * weight) / F.sum(F.when(minutes.isNotNull(), weight))
    is_final = F.col("partner_id") == _final_partner()
    by_partner = orders.rows().where(is_assigned()).groupBy("partner_id")
    return by_partner.agg(
        F.count("*").alias("touched_orders"),
        F.count_if(is_final).alias("final_orders"),
        weighted_mean.alias("event_weighted_minutes"),
        F.avg(F.when(is_final, minutes)).alias("final_minutes"),
    )


def _attribution_priority(
    is_delivered: Column, event_time: Column, is_dropped: Column
) -> Column:
    """Build a struct where greater values have higher priority; null if no partner is assigned."""
    fields = [
        is_delivered.alias("delivered"),
        event_time.alias("at"),
        is_dropped.alias("dropped"),
        "partner_id",
    ]
    return F.when(is_assigned(), F.struct(*fields))


def _max_attribution_priority() -> Column:
    """Compute a partner's highest priority, using fixed-width values to allow hash aggregation."""
    is_delivered = any_status(DELIVERED)
    last_event_time = F.max("event_time")
    ends_in_drop = (
        ~is_delivered
        & any_status(DROPPED)
        & last_time(DROPPED).eqNullSafe(last_event_time)
    )
    priority_time = F.when(is_delivered, last_time(DELIVERED)).otherwise(
        last_event_time
    )
    return _attribution_priority(is_delivered, priority_time, ends_in_drop).alias(
        "claim"
    )


def _final_partner() -> Column:
    return F.when(~F.col("claim.dropped"), F.col("claim.partner_id")).otherwise("")


def _is_superseded() -> Column:
    return is_assigned() & (F.col("partner_id") != _final_partner())

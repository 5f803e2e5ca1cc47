"""Partner reliability and speed metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastleg.functions.events import any_status, is_assigned
from lastleg.functions.numbers import percentage
from lastleg.functions.times import month_start
from lastleg.operators.joins import lookup
from lastleg.operators.lineage import written
from lastleg.operators.ranking import top_n_per_group
from lastleg.plans.events import filter_not_null, filter_timeline_events
from lastleg.plans.orders import get_delivered_orders
from lastleg.schema import DELIVER_SPAN, DELIVERED, DOORSTEP_SPAN, DROPPED, FAILED

ITERATIONS_PER_CHECKPOINT = 2


def build_monthly_scorecards(events: DataFrame) -> DataFrame:
    """Compute active days, PINs served, and order counts and rates per partner and month."""
    keys = ["partner_id", "month_start"]
    assigned = (
        filter_timeline_events(events)
        .where(is_assigned())
        .select("*", month_start("event_time"))
    )

    # Six distinct counts in one aggregation would expand every event six times. Instead, track days
    # in a bitmask and compute the four order counts in one pass over the distinct orders.
    day_mask = F.bit_or(F.expr("shiftleft(1L, dayofmonth(event_time))"))
    coverage = assigned.groupBy(*keys).agg(
        F.bit_count(day_mask).alias("active_days"),
        F.count_distinct("pin_code").alias("pins_served"),
    )
    outcomes = {
        "delivered_orders": DELIVERED,
        "dropped_orders": DROPPED,
        "failed_orders": FAILED,
    }
    order_counts = (
        assigned.groupBy(*keys, "order_id")
        .agg(*(any_status(status).alias(name) for name, status in outcomes.items()))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("handled_orders"),
            *(F.count_if(n).alias(n) for n in outcomes)
        )
    )
    return coverage.join(order_counts, keys).withColumns(
        {
            "completion_rate": percentage("delivered_orders", "handled_orders"),
            "drop_rate": percentage("dropped_orders", "handled_orders"),
        }
    )


def count_sla_breaches(events: DataFrame, pin_areas: DataFrame) -> DataFrame:
    """Count deliveries that exceeded their PIN's SLA, per completing partner and month."""
    slas = filter_not_null(pin_areas, "sla_minutes").select("pin_code", "sla_minutes")
    rated_orders = get_delivered_orders(events, DELIVER_SPAN).join(slas, "pin_code")
    excess = F.greatest(F.col("deliver_minutes") - F.col("sla_minutes"), F.lit(0))
    order_count = F.count("*")
    breach_count = F.count_if(excess > 0)
    return rated_orders.groupBy("partner_id", month_start("pending_at")).agg(
        order_count.alias("rated_orders"),
        breach_count.alias("breached_orders"),
        percentage(breach_count, order_count).alias("breach_rate"),
        F.sum(excess).alias("excess_minutes"),
    )


def rank_fastest_partners(
    events: DataFrame, top_n: int = 3, min_orders: int = 3
) -> DataFrame:
    """Return the `top_n` partners with the lowest mean delivery time per PIN and month."""
    keys = ["pin_code", "month_start"]
    eligible_partners = (
        filter_not_null(get_delivered_orders(events, DELIVER_SPAN), "pin_code")
        .groupBy("pin_code", month_start("pending_at"), "partner_id")
        .agg(
            F.count("*").alias("order_count"),
            F.avg("deliver_minutes").alias("mean_minutes"),
        )
        .where(F.col("order_count") >= min_orders)
    )
    order_by = ["mean_minutes", F.desc("order_count"), "partner_id"]
    ranked = top_n_per_group(eligible_partners, keys, order_by, top_n)
    return ranked.select(*keys, "rank_no", "partner_id", "order_count", "mean_minutes")


def estimate_pace_factors(events: DataFrame, iterations: int = 10) -> DataFrame:
    """Estimate each partner's ride time relative to their PINs' baselines; below 1 is faster.

    Ride time is modelled as PIN baseline times partner factor, and the two are fitted alternately
    using geometric means. In log space this needs only a count and a sum per partner and PIN, so
    the iterations never scan individual orders.
    """
    ride_minutes = F.col(DOORSTEP_SPAN.minutes)
    ride_stats = written(
        filter_not_null(get_delivered_orders(events, DOORSTEP_SPAN), "pin_code")
        .where(ride_minutes >= 1)
        .groupBy("partner_id", "pin_code")
        .agg(
            F.count("*").alias("orders"),
            F.sum(ride_minutes).alias("minutes"),
            F.sum(F.log(ride_minutes)).alias("log_minutes"),
        )
    )

    def mean_residual(effect_col: str) -> Column:
        return F.sum(
            F.col("log_minutes") - F.col("orders") * F.col(effect_col)
        ) / F.sum("orders")

    partners = ride_stats.select(
        "partner_id", F.lit(0.0).alias("log_factor")
    ).distinct()
    for iteration in range(1, iterations + 1):
        by_pin = lookup(ride_stats, partners, ["partner_id"]).groupBy("pin_code")
        pins = by_pin.agg(mean_residual("log_factor").alias("log_base"))
        by_partner = lookup(ride_stats, pins, ["pin_code"]).groupBy("partner_id")
        partners = by_partner.agg(mean_residual("log_base").alias("log_factor"))
        if iteration % ITERATIONS_PER_CHECKPOINT == 0:
            partners = written(partners)
    unadjusted_stats = ride_stats.groupBy("partner_id").agg(
        F.sum("orders").alias("order_count"),
        (F.sum("minutes") / F.sum("orders")).alias("mean_ride_minutes"),
    )
    factors = partners.select("partner_id", F.exp("log_factor").alias("pace_factor"))
    return unadjusted_stats.join(factors, "partner_id")

"""Forecast daily orders per district as a weekly level multiplied by a weekday share."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastleg.functions.columns import nulls_last
from lastleg.functions.events import has_status
from lastleg.functions.times import calendar_day
from lastleg.operators.lineage import checkpoint
from lastleg.plans.events import filter_timeline_events
from lastleg.schema import PENDING

# Exponential decay factor: the weight of each week relative to the following week.
WEEKLY_DECAY = 0.8

# Weight of the network-wide weekday prior, as an equivalent number of a district's own orders.
PATTERN_PRIOR_ORDERS = 2_000


def count_daily_orders(events: DataFrame, pin_areas: DataFrame) -> DataFrame:
    """Count orders per district and day, using each order's first pending event."""
    return (
        filter_timeline_events(events)
        .where(has_status(PENDING))
        .groupBy("order_id")
        .agg(F.min(F.struct("event_time", *nulls_last("pin_code"))).alias("first"))
        .select("first.*")
        .join(pin_areas, "pin_code")
        .groupBy("district", calendar_day("event_time").alias("day"))
        .agg(F.count("*").alias("orders"))
    )


def forecast_demand(
    events: DataFrame, pin_areas: DataFrame, start: date, horizon_days: int = 28
) -> DataFrame:
    """Return actual and forecast orders per district for `horizon_days` days from `start`.

    Only districts with earlier orders are included. The level is an exponentially weighted mean
    over all weeks since the district's first order, including weeks with no orders. Weekday
    seasonality is shrunk toward the network-wide pattern, which dominates for small districts.
    """
    daily_orders = checkpoint(count_daily_orders(events, pin_areas))
    offset = F.datediff("day", F.lit(start))
    orders = F.col("orders")
    history = daily_orders.where(offset < 0)
    weeks_ago = F.floor((-offset - 1) / 7)
    total_weight = (1 - F.pow(WEEKLY_DECAY, F.max(weeks_ago) + 1)) / (1 - WEEKLY_DECAY)
    weekday_counts = [
        F.sum(F.when(F.pmod(offset, 7) == i, orders).otherwise(0)) for i in range(7)
    ]
    district_stats = history.groupBy("district").agg(
        (F.sum(orders * F.pow(WEEKLY_DECAY, weeks_ago)) / total_weight).alias(
            "weekly_level"
        ),
        F.array(*weekday_counts).alias("by_weekday"),
        F.sum(orders).alias("total"),
    )
    network_shares = history.agg(
        F.array(*(count / F.sum(orders) for count in weekday_counts))
    ).scalar()

    weekday = F.col("ahead") % 7
    smoothed_count = (
        F.col("by_weekday")[weekday] + PATTERN_PRIOR_ORDERS * network_shares[weekday]
    )
    weekday_share = smoothed_count / (F.col("total") + PATTERN_PRIOR_ORDERS)
    days_ahead = F.explode(F.sequence(F.lit(0), F.lit(horizon_days - 1)))
    forecasts = district_stats.withColumn("ahead", days_ahead).select(
        "district",
        F.date_add(F.lit(start), "ahead").alias("day"),
        (F.col("weekly_level") * weekday_share).alias("forecast_orders"),
    )
    return forecasts.join(daily_orders, ["district", "day"], "left").select(
        "district",
        F.col("day").alias("forecast_day"),
        F.coalesce(orders, F.lit(0)).alias("actual_orders"),
        "forecast_orders",
    )

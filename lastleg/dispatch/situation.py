"""Point-in-time snapshot of waiting orders and available partners."""

import math
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastleg.functions.columns import commonest, sum_columns
from lastleg.functions.events import (
    any_status,
    first_time,
    has_status,
    has_valid_partner_id,
)
from lastleg.functions.times import minutes_between, timestamp_literal
from lastleg.schema import (
    ACCEPTED,
    DROPPED,
    TERMINAL_STATUSES,
    PENDING,
    PICKED_UP,
    STATUS_TOTALS,
)


@dataclass(frozen=True)
class DispatchPolicy:
    """Assignment assumptions used in place of shift data, which the event log lacks."""

    # Maximum number of concurrent orders per partner.
    capacity: int = 3
    # How long a partner stays available, and an order stays live, after its last event.
    available_for: timedelta = timedelta(days=14)
    live_for: timedelta = timedelta(days=1)
    # Speed and drop risk use a partner's full history, with weights decaying at this half-life.
    half_life: timedelta = timedelta(days=90)
    # Priors for a partner with no history, and their weight as an equivalent number of orders.
    prior_pickup_minutes: float = 15.0
    prior_drop_rate: float = 0.1
    prior_orders: int = 5
    # Time penalties for each order ahead in the partner's queue and for a drop.
    minutes_per_order_ahead: float = 20.0
    minutes_lost_per_drop: float = 30.0


def get_unfinished_orders(
    events: DataFrame, as_of: datetime, policy: DispatchPolicy
) -> DataFrame:
    """Return orders that have no terminal status, with `is_waiting`, `holder` and `is_stale`.

    A stale order has been inactive for so long that its terminal event was probably never reported.
    """
    event_time = F.col("event_time")

    def latest_value(column: str, condition: Column) -> Column:
        return F.max(F.when(condition, F.struct(event_time, column)))[column]

    # Break timestamp ties in lifecycle order: offer, acceptance, drop.
    offered, held, dropped = range(3)
    stage = (
        F.when(has_status(PENDING), offered)
        .when(has_status(DROPPED), dropped)
        .otherwise(held)
    )
    latest_event = F.max(F.struct(event_time, stage.alias("stage"), "partner_id"))
    dropped_by = F.when(has_status(DROPPED), F.col("partner_id"))
    orders = events.where(has_status(*STATUS_TOTALS.values())).groupBy("order_id")
    states = orders.agg(
        *(
            latest_value(n, F.col(n).isNotNull()).alias(n)
            for n in ("requestor_id", "pin_code")
        ),
        F.sort_array(F.collect_set(dropped_by)).alias("dropped_by"),
        F.min(event_time).alias("placed_at"),
        (F.max(event_time) <= timestamp_literal(as_of - policy.live_for)).alias(
            "is_stale"
        ),
        (latest_event["stage"] != held).alias("is_waiting"),
        F.when(latest_event["stage"] == held, latest_event["partner_id"]).alias(
            "holder"
        ),
        any_status(*TERMINAL_STATUSES).alias("ended"),
    )
    return states.where(~F.col("ended")).drop("ended")


def get_available_partners(
    events: DataFrame, pin_areas: DataFrame, as_of: datetime, policy: DispatchPolicy
) -> DataFrame:
    """Return recently active partners with their usual district, `pickup_minutes` and `drop_risk`.

    Pickup time is a geometric mean over all pickups, which limits the effect of outliers caused by
    missed status updates.
    """
    pickup_minutes = minutes_between(first_time(ACCEPTED), first_time(PICKED_UP))
    age_minutes = minutes_between(F.max("event_time"), timestamp_literal(as_of))
    weight = F.pow(0.5, age_minutes / (policy.half_life / timedelta(minutes=1)))
    pickup_weight = F.when(pickup_minutes >= 0, weight)
    location_stats = (
        events.where(has_valid_partner_id())
        .join(pin_areas, "pin_code")
        .groupBy("partner_id", "region_name", "district", "order_id")
        .agg(
            weight.alias("orders"),
            F.when(any_status(DROPPED), weight).alias("drops"),
            pickup_weight.alias("pickups"),
            (pickup_weight * F.log1p(pickup_minutes)).alias("log_minutes"),
            F.max("event_time").alias("seen_at"),
        )
        .groupBy("partner_id", F.struct("region_name", "district").alias("place"))
        .agg(
            *sum_columns("orders", "drops", "pickups", "log_minutes"),
            F.max("seen_at").alias("seen_at"),
        )
    )

    def smoothed_mean(total_col: str, count_col: str, prior: float) -> Column:
        total, count = (
            F.coalesce(F.sum(name), F.lit(0)) for name in (total_col, count_col)
        )
        smoothed = F.try_divide(
            total + prior * policy.prior_orders, count + policy.prior_orders
        )
        return F.coalesce(smoothed, F.lit(prior))

    log_minutes = smoothed_mean(
        "log_minutes", "pickups", math.log1p(policy.prior_pickup_minutes)
    )
    partners = location_stats.groupBy("partner_id").agg(
        commonest("place", "orders").alias("home"),
        F.expm1(log_minutes).alias("pickup_minutes"),
        smoothed_mean("drops", "orders", policy.prior_drop_rate).alias("drop_risk"),
        (F.max("seen_at") > timestamp_literal(as_of - policy.available_for)).alias(
            "is_around"
        ),
    )
    return partners.where("is_around").select(
        "partner_id", "home.*", "pickup_minutes", "drop_risk"
    )


def build_open_slots(
    partners: DataFrame, unfinished: DataFrame, policy: DispatchPolicy
) -> DataFrame:
    """Return one row per additional order that a partner can take, with its `expected_minutes`.

    `expected_minutes` estimates time to pickup as the sum of the partner's typical pickup time, a
    penalty for each order ahead in the queue, and the drop penalty weighted by drop risk.
    """
    orders_by_partner = unfinished.where(~F.col("is_stale")).groupBy(
        F.col("holder").alias("partner_id")
    )
    expected_minutes = (
        F.col("pickup_minutes")
        + (F.col("slot_no") - 1) * policy.minutes_per_order_ahead
        + F.col("drop_risk") * policy.minutes_lost_per_drop
    )
    return (
        partners.join(
            orders_by_partner.agg(F.count("*").alias("load")), "partner_id", "left"
        )
        .withColumn("slot_no", F.explode(F.sequence(F.lit(1), F.lit(policy.capacity))))
        .where(F.col("slot_no") > F.coalesce("load", F.lit(0)))
        .withColumn("expected_minutes", F.round(expected_minutes, 6))
    )

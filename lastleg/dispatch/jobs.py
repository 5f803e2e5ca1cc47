"""Dispatch jobs that read from a directory of input tables."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastleg.dispatch import pools
from lastleg.dispatch.assignment import assign_waiting_orders
from lastleg.dispatch.rounds import plan_rounds
from lastleg.dispatch.situation import DispatchPolicy
from lastleg.plans.events import append_arrivals
from lastleg.sources.inputs import (
    read_arrivals,
    read_events,
    read_pin_areas,
    read_table,
)


def dispatch_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster requestors and partners that mostly work with one another.

    No strong relationship spans two pools, so each pool can have its own dispatcher.
    """
    return pools.build_dispatch_pools(read_events(spark, data_dir))


def preferred_partner_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match requestors and partners one-to-one, highest affinity first.

    The result is the basis for offering merchants a dedicated courier.
    """
    return pools.match_dedicated_partners(read_events(spark, data_dir))


def dispatch_optimization(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime | None = None,
    capacity: int = 3,
    available_days: float = 14,
    live_days: float = 1,
    half_life_days: float = 90,
) -> DataFrame:
    """Assign waiting orders to available partners by speed, load, drop risk and affinity.

    `as_of` defaults to the latest `received_at` in the arrivals feed, or to the latest event time
    if the feed is empty. After their last event, partners stay available for `available_days` and
    orders stay live for `live_days`. The weight of a past order halves every `half_life_days`.
    """
    events = read_events(spark, data_dir)
    arrivals = read_arrivals(spark, data_dir)
    as_of = (
        as_of
        or arrivals.agg(F.max("received_at")).first()[0]
        or events.agg(F.max("event_time")).first()[0]
        or datetime.now()
    )
    durations = (
        timedelta(days=days) for days in (available_days, live_days, half_life_days)
    )
    policy = DispatchPolicy(capacity, *durations)
    pin_areas = read_pin_areas(spark, data_dir)
    return assign_waiting_orders(
        append_arrivals(events, arrivals), pin_areas, as_of, policy
    )


def dispatch_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each dispatch round's waiting orders to nearby partners with spare capacity.

    This job uses shift and location data, whereas `dispatch_optimization` only has the event log.
    """
    queue, shifts = (
        read_table(spark, data_dir, t) for t in ("dispatch_queue", "partner_shifts")
    )
    return plan_rounds(queue, shifts)

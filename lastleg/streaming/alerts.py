"""Alerts for offers that time out without a response.

An offer is a pending event, and a response is an acceptance or cancellation of its order. Time is
split into periods of one timeout each, so an offer's deadline falls in the next period. Two
timestamps then resolve all of an order's offers in a period: that period's latest response and the
next period's earliest. State is one fixed-size entry per period and one per offer, however often an
order is re-offered. Alerts are partitioned by month, and a micro-batch reads only the partitions
that its responses can affect.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastleg.functions.events import has_status
from lastleg.functions.times import period_number, period_start
from lastleg.operators.joins import lookup
from lastleg.operators.lineage import written
from lastleg.operators.small import collect_bounded
from lastleg.plans.events import filter_not_null, filter_timeline_events
from lastleg.schema import ACCEPTED, CANCELLED, PENDING
from lastleg.sources.keyed import KeyedTable
from lastleg.sources.warehouse import Warehouse
from lastleg.streaming.runner import run_stream, skip_committed_batches

ALERT_KEY = ["order_id", "pending_at"]
ALERT_SCHEMA = "order_id string, pending_at timestamp_ntz, pin_code string, deadline_at timestamp_ntz"


def track_unanswered_offers(
    feed: DataFrame, warehouse: Warehouse, timeout: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Maintain and return a table of alerts for offers with no response within `timeout`.

    An alert is written immediately and becomes due at `deadline_at`. A response within the timeout
    retracts it, no matter how late that event arrives.
    """
    name = "acceptance_alerts"
    pending_at = F.col("pending_at")
    alerts = KeyedTable(
        warehouse.spark,
        warehouse.path(name),
        ALERT_SCHEMA,
        ALERT_KEY,
        part=_month_partition(pending_at),
    )
    deadline_at = pending_at + F.lit(timeout)
    has_response = (F.col("latest_answer") >= pending_at) | (
        F.col("next_answer") <= deadline_at
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates = written(batch_df, read_with=warehouse.spark)
        periods = updates.where(pending_at.isNull()).drop("pending_at", "pin_code")
        incoming = filter_not_null(updates, "pending_at").select(
            *ALERT_KEY, "pin_code", F.lit(False)
        )
        boundary_months = [
            _month_partition(period_start(F.col("period") + offset, timeout))
            for offset in (0, 1)
        ]
        with_responses = periods.where(
            F.coalesce("latest_answer", "next_answer").isNotNull()
        )
        affected_months = with_responses.select(
            F.explode(F.array(*boundary_months))
        ).distinct()
        months = [month for (month,) in collect_bounded(affected_months, "months")]
        existing = alerts.read_parts(months).select(*ALERT_KEY, "pin_code", F.lit(True))
        offers = incoming.union(existing).toDF(*ALERT_KEY, "pin_code", "is_stored")
        with_deadlines = offers.withColumns(
            {"period": period_number(pending_at, timeout), "deadline_at": deadline_at}
        )
        # Insert alerts for incoming offers with no response; delete existing alerts that have one.
        changes = lookup(with_deadlines, periods, ["order_id", "period"]).where(
            has_response.eqNullSafe(True) == F.col("is_stored")
        )
        alerts.upsert(changes, batch_id, delete_where=F.col("is_stored"))

    run_stream(
        _build_state_entries(feed, timeout),
        warehouse,
        name,
        skip_committed_batches(alerts, write_batch),
    )
    return alerts.read()


def _month_partition(timestamp: Column) -> Column:
    return F.concat_ws("_", F.year(timestamp), F.month(timestamp))


def _build_state_entries(feed: DataFrame, timeout: timedelta) -> DataFrame:
    """Aggregate the feed into state entries for periods (null `pending_at`) and for offers.

    Each event updates its own period and one more entry: an offer updates its offer entry, and a
    response updates the previous period. An offer is thus always emitted with its period's state.
    """
    event_time = F.col("event_time")
    is_offer = has_status(PENDING)
    is_own_period = F.col("is_own_period")
    period_offset = (~is_offer & ~is_own_period).cast("int")
    return (
        filter_timeline_events(feed)
        .where(has_status(PENDING, ACCEPTED, CANCELLED))
        .withColumn("is_own_period", F.explode(F.lit([True, False])))
        .groupBy(
            "order_id",
            (period_number(event_time, timeout) - period_offset).alias("period"),
            F.when(is_offer & ~is_own_period, event_time).alias("pending_at"),
        )
        .agg(
            F.min("pin_code").alias("pin_code"),
            F.max(F.when(~is_offer & is_own_period, event_time)).alias("latest_answer"),
            F.min(F.when(~is_offer & ~is_own_period, event_time)).alias("next_answer"),
        )
    )

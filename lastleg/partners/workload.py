"""Partner workload metrics: work sessions and concurrent orders."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastleg.functions.columns import sum_columns
from lastleg.functions.events import any_status, event_count, is_assigned
from lastleg.operators.groups import SkewAwareGroups, HeavyKeys
from lastleg.operators.runs import number_runs, within_gap
from lastleg.operators.windows import RunningTotal
from lastleg.plans.events import filter_not_null, filter_timeline_events
from lastleg.schema import DELIVERED

# Sweep-line markers for an interval, in the order used to break timestamp ties. Intervals are
# inclusive at both ends, so starts sort first and ends last.
_START, _AFTER_STARTS, _END = range(3)


def build_work_sessions(
    events: DataFrame, max_gap: timedelta = timedelta(minutes=60)
) -> DataFrame:
    """Sessionize each partner's events on gaps over `max_gap` and count orders per session."""
    assigned_events = (
        filter_not_null(events, "event_time")
        .where(is_assigned())
        .drop("requestor_id", "pin_code")
    )

    def aggregate_sessions(df: DataFrame) -> DataFrame:
        orders = df.groupBy("partner_id", "run_no", "order_id").agg(
            F.min("event_time").alias("first_at"),
            F.max("event_time").alias("last_at"),
            any_status(DELIVERED).alias("delivered"),
            event_count(),
        )
        return orders.groupBy("partner_id", "run_no").agg(
            F.min("first_at").alias("started_at"),
            F.max("last_at").alias("ended_at"),
            *sum_columns("event_count"),
            F.count("order_id").alias("order_count"),
            F.count(F.when(F.col("delivered"), F.col("order_id"))).alias(
                "delivered_orders"
            ),
        )

    ordered_events = SkewAwareGroups.of(assigned_events, "partner_id").ordered_by(
        "event_time"
    )
    sessions = number_runs(ordered_events, "event_time", within_gap(max_gap))
    return sessions.unordered().transform(aggregate_sessions).rows().drop("run_no")


def count_concurrent_orders(events: DataFrame) -> DataFrame:
    """For each partner and order, count the partner's other orders that overlap it in time.

    Uses a sweep line to avoid a self-join. An interval's overlap count is the number of intervals
    started by its end minus the number ended before its start; one pass gives both running totals.
    """
    assigned_events = filter_timeline_events(events).where(is_assigned())
    interval_columns = ["partner_id", "order_id", "held_from", "held_until"]
    intervals = assigned_events.groupBy("partner_id", "order_id").agg(
        F.min("event_time").alias("held_from"), F.max("event_time").alias("held_until")
    )
    marker = F.col("mark")
    markers = intervals.withColumn(
        "mark", F.explode(F.lit([_START, _AFTER_STARTS, _END]))
    )
    running_totals = (
        HeavyKeys.find(assigned_events, "partner_id")
        .split(markers)
        .ordered_by(
            F.when(marker == _END, F.col("held_until")).otherwise(F.col("held_from")),
            marker,
        )
        .with_windows(
            started=RunningTotal(marker == _START), ended=RunningTotal(marker == _END)
        )
    )

    def running_total_at(marker_type: int, column: str) -> Column:
        return F.max(F.when(marker == marker_type, F.col(column)))

    ended_or_self_count = running_total_at(_AFTER_STARTS, "ended") + 1
    overlap_counts = running_totals.unordered().transform(
        lambda df: df.groupBy(*interval_columns).agg(
            (running_total_at(_END, "started") - ended_or_self_count).alias(
                "overlapping_orders"
            ),
            (running_total_at(_AFTER_STARTS, "started") - ended_or_self_count).alias(
                "held_at_start"
            ),
        )
    )
    return overlap_counts.rows()

"""Order backlog and active partner counts per district.

Partitioning by district yields a few large partitions, so no window runs over all of a district's
orders or partners. Deltas are pre-aggregated by day before computing running totals per district.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lastleg.functions.columns import sum_columns
from lastleg.functions.events import first_time, has_status, is_assigned
from lastleg.functions.times import calendar_day
from lastleg.operators.groups import SkewAwareGroups
from lastleg.operators.lineage import checkpoint
from lastleg.operators.windows import RunningTotal
from lastleg.plans.events import filter_not_null, filter_timeline_events
from lastleg.schema import ACCEPTED, CANCELLED, PENDING


def compute_assignment_waits(events: DataFrame) -> DataFrame:
    """Return each order's wait from first pending event to the next acceptance or cancellation."""
    wait_events = filter_timeline_events(events).where(
        has_status(PENDING, ACCEPTED, CANCELLED)
    )
    event_time = F.col("event_time")
    started_at = F.col("started_at")
    is_start = has_status(PENDING) & (event_time == started_at)
    is_end = ~has_status(PENDING) & (event_time > started_at)

    def aggregate_waits(df: DataFrame) -> DataFrame:
        return df.groupBy("order_id", started_at).agg(
            F.min(F.when(is_end, event_time)).alias("ended_at"),
            F.min(F.when(is_start, F.col("pin_code"))).alias("pin_code"),
        )

    orders = SkewAwareGroups.of(wait_events, "order_id").with_aggregates(
        started_at=first_time(PENDING)
    )
    return filter_not_null(orders.transform(aggregate_waits).rows(), "ended_at")


def compute_peak_backlog(events: DataFrame, pin_areas: DataFrame) -> DataFrame:
    """Compute waits started and peak backlog (measured at wait starts) per district and day."""
    deltas = F.array(
        F.struct(F.col("started_at").alias("at"), F.lit(1).alias("change")),
        F.struct(F.col("ended_at").alias("at"), F.lit(-1).alias("change")),
    )
    deltas_by_time = checkpoint(
        compute_assignment_waits(events)
        .join(pin_areas, "pin_code")
        .select("district", F.inline(deltas))
        .groupBy("district", calendar_day("at").alias("wait_day"), "at")
        .agg(
            *sum_columns("change"),
            F.count_if(F.col("change") > 0).alias("waits_started"),
        )
    )
    max_increase = F.max(F.when(F.col("waits_started") > 0, F.col("rise")))
    daily_stats = (
        SkewAwareGroups.of(deltas_by_time, "district", "wait_day")
        .ordered_by("at")
        .with_windows(rise=RunningTotal("change"))
        .rows()
        .groupBy("district", "wait_day")
        .agg(*sum_columns("change", "waits_started"), max_increase.alias("rise"))
    )
    closing_backlog = F.sum("change").over(
        Window.partitionBy("district").orderBy("wait_day")
    )
    peaks = daily_stats.withColumn(
        "peak_waiting", closing_backlog - F.col("change") + F.col("rise")
    )
    return peaks.where(F.col("waits_started") > 0).drop("change", "rise")


def count_active_partners(
    events: DataFrame, pin_areas: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Compute exact rolling distinct partner counts per district and day with activity.

    For each length in `window_days`, an active day counts until it leaves the window or the partner
    is next active in that district. Emitting a +1 and a -1 delta per active day avoids exploding
    it into a row for every day covered.
    """
    partner_days = (
        filter_not_null(events, "event_time")
        .where(is_assigned())
        .join(pin_areas, "pin_code")
        .select("district", "partner_id", calendar_day("event_time").alias("day"))
        .distinct()
    )
    next_day = F.lead("day").over(
        Window.partitionBy("district", "partner_id").orderBy("day")
    )
    boundaries = [
        F.struct(F.col("day").alias("activity_day"), F.lit(0).alias("leaves"))
    ]
    for length in window_days:
        expiry_day = F.least(F.date_add("day", length), "next_day")
        boundaries.append(
            F.struct(expiry_day.alias("activity_day"), F.lit(length).alias("leaves"))
        )
    arrivals = F.count_if(F.col("leaves") == 0)
    deltas = {
        f"partners_{n}d": arrivals - F.count_if(F.col("leaves") == n)
        for n in window_days
    }
    daily_deltas = (
        partner_days.withColumn("next_day", next_day)
        .select("district", F.inline(F.array(*boundaries)))
        .groupBy("district", "activity_day")
        .agg(
            arrivals.alias("arrivals"),
            *(delta.alias(name) for name, delta in deltas.items()),
        )
    )
    running_window = Window.partitionBy("district").orderBy("activity_day")
    totals = daily_deltas.withColumns(
        {name: F.sum(name).over(running_window) for name in deltas}
    )
    return totals.where(F.col("arrivals") > 0).drop("arrivals")

"""Estimate and correct partner device clock skew relative to the receiver's clock."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastleg.functions.events import has_status, is_assigned
from lastleg.functions.times import seconds_between
from lastleg.operators.joins import lookup
from lastleg.operators.ranking import compute_exact_percentiles
from lastleg.plans.events import filter_not_null
from lastleg.schema import EVENT_COLUMNS, MILESTONES, SPANS

_TIME_COLUMN_BY_METRIC = {
    "negative_before": "event_time",
    "negative_after": "corrected_time",
}


def estimate_offsets(messages: DataFrame) -> DataFrame:
    """Return `event_count` and `offset_seconds` (negative for a slow clock) per partner.

    The offset is the median of event time minus earliest receipt time. Most messages arrive
    within seconds, so the median is robust to those that arrive days late.
    """
    events = (
        filter_not_null(messages, "event_time")
        .where(is_assigned())
        .groupBy(*EVENT_COLUMNS)
    )
    offset = F.floor(seconds_between(F.min("received_at"), "event_time")).cast("bigint")
    offsets = events.agg(offset.alias("lead"))
    medians = compute_exact_percentiles(
        offsets, ["partner_id"], "lead", {"offset_seconds": 50}
    )
    return medians.withColumnRenamed("value_count", "event_count")


def correct_clock_skew(messages: DataFrame, offsets: DataFrame) -> DataFrame:
    """Add `corrected_time` to each message; messages without a partner keep their event time."""
    offset = F.make_dt_interval(secs=F.coalesce("offset_seconds", F.lit(0)))
    corrected_time = (F.col("event_time") - offset).alias("corrected_time")
    return lookup(messages, offsets, ["partner_id"]).select(
        *messages.columns, corrected_time
    )


def measure_correction_impact(corrected: DataFrame, offsets: DataFrame) -> DataFrame:
    """Add order counts to `offsets`: total, and with a negative span before/after correction."""

    def get_milestone_time(name: str, time_col: str) -> Column:
        return F.min(F.when(has_status(MILESTONES[name]), F.col(time_col)))

    def has_negative_span(time_col: str) -> Column:
        checks = (
            get_milestone_time(s.end, time_col) < get_milestone_time(s.start, time_col)
            for s in SPANS
        )
        return F.greatest(*checks)

    valid = filter_not_null(corrected, "order_id", "event_time")
    orders = valid.groupBy("order_id").agg(
        *(has_negative_span(c).alias(n) for n, c in _TIME_COLUMN_BY_METRIC.items())
    )
    partner_orders = (
        valid.where(is_assigned()).select("partner_id", "order_id").distinct()
    )
    counts = (
        lookup(partner_orders, orders, ["order_id"])
        .groupBy("partner_id")
        .agg(
            F.count("*").alias("order_count"),
            *(F.count_if(n).alias(n) for n in _TIME_COLUMN_BY_METRIC)
        )
    )
    return offsets.join(counts, "partner_id", "left").fillna(0)

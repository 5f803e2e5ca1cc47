"""Predicates and aggregates over the columns of the event log."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lastleg.functions.columns import nulls_last
from lastleg.functions.times import minutes_between
from lastleg.schema import CASE_INSENSITIVE_COLLATION, MILESTONES, SPANS, STATUS_TOTALS


def has_status(*statuses: str) -> Column:
    """Check whether the event's status is in `statuses`. A null status yields false, not null."""
    status = F.col("status")
    if len(statuses) == 1:
        return F.equal_null(status, F.lit(statuses[0]))
    return status.isNotNull() & status.isin(*statuses)


def is_assigned() -> Column:
    """Check whether the event has a partner. `partner_id` is empty or null when unassigned."""
    return F.col("partner_id").isNotNull() & (F.col("partner_id") != "")


def has_valid_partner_id() -> Column:
    """Check that `partner_id` is valid for dispatch.

    Unlike `is_assigned`, this rejects whitespace-only IDs.
    """
    return F.col("partner_id").rlike(r"(?U)\S").eqNullSafe(True)


def normalize_status(column: str) -> Column:
    """Map text to its canonical status, ignoring case and accents. Unknown values become null."""
    collated = F.collate(column, CASE_INSENSITIVE_COLLATION)
    return F.coalesce(
        *(F.when(collated == status, status) for status in STATUS_TOTALS.values())
    )


def any_status(*statuses: str) -> Column:
    """Check whether any event in the group has one of `statuses`."""
    return F.bool_or(has_status(*statuses))


def first_time(*statuses: str, not_before: str | None = None) -> Column:
    """Return the group's earliest event time for the given statuses.

    If `not_before` is set, events earlier than that column's timestamp are ignored.
    """
    condition = has_status(*statuses)
    if not_before is not None:
        condition &= F.col("event_time") >= F.col(not_before)
    return F.min(F.when(condition, F.col("event_time")))


def last_time(*statuses: str) -> Column:
    """Return the group's latest event time for the given statuses."""
    return F.max(F.when(has_status(*statuses), F.col("event_time")))


def event_count() -> Column:
    """Count the group's events, including duplicates."""
    return F.count("*").alias("event_count")


def milestone_times() -> list[Column]:
    """Return aggregates for the earliest timestamp of each of the five milestones."""
    return [first_time(status).alias(name) for name, status in MILESTONES.items()]


def status_totals() -> list[Column]:
    """Return aggregates that count events for each of the 14 statuses."""
    return [
        F.count_if(has_status(status)).alias(name)
        for name, status in STATUS_TOTALS.items()
    ]


def span_minutes() -> dict[str, Column]:
    """Return the four durations between milestone columns, in minutes, keyed by column name."""
    return {span.minutes: minutes_between(span.start, span.end) for span in SPANS}


def stage_sort_keys() -> list[Column]:
    """Return keys that sort an order's events by time, breaking ties by lifecycle stage."""
    unknown_stage = F.lit(2**31)
    stage = F.coalesce("status_no", unknown_stage).alias("stage")
    return [*nulls_last("event_time"), stage, *nulls_last("status")]


def lifecycle_sort_keys() -> list[Column]:
    """Return `stage_sort_keys` with `partner_id` as the final tiebreaker."""
    return [*stage_sort_keys(), *nulls_last("partner_id")]

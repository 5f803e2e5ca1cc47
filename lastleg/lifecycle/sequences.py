"""Sequence analysis of consecutive events within an order."""

from operator import eq

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lastleg.functions.events import is_assigned, lifecycle_sort_keys, stage_sort_keys
from lastleg.functions.times import minutes_between, month_start
from lastleg.operators.groups import SLICE, HeavyKeys, OrderedGroups
from lastleg.operators.lineage import checkpoint
from lastleg.operators.runs import collapse_runs
from lastleg.operators.windows import lead, position
from lastleg.plans.events import (
    filter_not_null,
    filter_timeline_events,
    with_status_numbers,
)


def group_order_histories(
    events: DataFrame, status_codes: DataFrame, sort_keys: list[Column]
) -> OrderedGroups:
    """Add `status_no` to the events, group them by order and sort each group by `sort_keys`."""
    orders = HeavyKeys.find(events, "order_id").split(
        with_status_numbers(events, status_codes)
    )
    return orders.ordered_by(*sort_keys)


def number_steps(events: DataFrame, status_codes: DataFrame) -> DataFrame:
    """Return each event with its step number, next status and minutes until the next event."""
    events = filter_not_null(events, "order_id").drop("requestor_id", "pin_code")
    steps = group_order_histories(
        events, status_codes, lifecycle_sort_keys()
    ).with_windows(
        step_no=position(), next_status=lead("status"), next_time=lead("event_time")
    )
    return steps.rows().select(
        "order_id",
        F.col("step_no").cast("int"),
        "status",
        "partner_id",
        "event_time",
        "next_status",
        minutes_between("event_time", "next_time").alias("minutes_to_next"),
    )


def build_transition_matrix(
    events: DataFrame, status_codes: DataFrame, allowed_transitions: DataFrame
) -> DataFrame:
    """Compute each transition's monthly frequency and mean duration, and flag if it is allowed."""
    events = filter_not_null(filter_timeline_events(events), "status").select(
        "order_id", "status", "event_time"
    )
    steps = group_order_histories(events, status_codes, stage_sort_keys()).with_windows(
        to_status=lead("status"), next_time=lead("event_time")
    )
    transitions = filter_not_null(steps.rows(), "to_status")
    transition_stats = transitions.groupBy(
        month_start("event_time"), F.col("status").alias("from_status"), "to_status"
    ).agg(
        F.count("*").alias("move_count"),
        F.avg(minutes_between("event_time", "next_time")).alias("mean_minutes"),
    )
    outgoing_total = F.sum("move_count").over(
        Window.partitionBy("month_start", "from_status")
    )
    allowlist = allowed_transitions.withColumn("listed", F.lit(True))
    return transition_stats.join(
        allowlist, ["from_status", "to_status"], "left"
    ).select(
        "month_start",
        "from_status",
        "to_status",
        "move_count",
        (F.col("move_count") / outgoing_total).alias("share"),
        "mean_minutes",
        F.col("listed").isNotNull().alias("allowed"),
    )


def compute_path_variants(events: DataFrame, status_codes: DataFrame) -> DataFrame:
    """Compute the frequency and mean duration of each distinct status path.

    Unknown statuses are dropped and consecutive duplicates are collapsed.
    """
    timeline = filter_timeline_events(events).select("order_id", "status", "event_time")
    orders = HeavyKeys.find(timeline, "order_id").split(
        timeline.join(status_codes, "status")
    )
    time_bounds = [
        F.min("event_time").alias("first_at"),
        F.max("event_time").alias("last_at"),
    ]
    histories = orders.ordered_by("event_time", "status_no", "status")
    unsliced, slices = histories.to_arrays("statuses", "status", *time_bounds)
    changes = F.filter(
        "statuses", lambda status, i: ~status.eqNullSafe(F.get("statuses", i - 1))
    )
    paths = unsliced.withColumn("status_path", F.array_join(changes, ">")).drop(
        "statuses"
    )
    if slices is not None:
        paths = paths.unionByName(
            _merge_partial_paths(slices.withColumn("changes", changes))
        )
    variants = checkpoint(
        paths.groupBy("status_path").agg(
            F.count("*").alias("order_count"),
            F.avg(minutes_between("first_at", "last_at")).alias("mean_minutes"),
        )
    )
    share = F.col("order_count") / variants.agg(F.sum("order_count")).scalar()
    return variants.select(
        "status_path", "order_count", share.alias("share"), "mean_minutes"
    )


def _merge_partial_paths(slices: DataFrame) -> DataFrame:
    """Concatenate a skewed order's partial paths, deduplicating statuses at slice boundaries."""
    changes = F.col("changes")
    slice_window = Window.partitionBy("order_id").orderBy(SLICE)
    previous_status = F.lag(F.element_at(changes, -1)).over(slice_window)
    start = F.when(changes[0] == previous_status, 2).otherwise(1)
    deduplicated = slices.withColumn("fresh", F.slice(changes, start, F.size(changes)))
    segment = F.when(
        F.size("fresh") > 0, F.struct(SLICE, F.array_join("fresh", ">").alias("text"))
    )
    return deduplicated.groupBy("order_id").agg(
        F.array_join(F.sort_array(F.collect_list(segment))["text"], ">").alias(
            "status_path"
        ),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
    )


def compute_partner_stints(events: DataFrame, status_codes: DataFrame) -> DataFrame:
    """Return each order's continuous partner assignment intervals, with the next partner."""
    events = (
        filter_timeline_events(events)
        .where(is_assigned())
        .drop("requestor_id", "pin_code")
    )
    steps = group_order_histories(events, status_codes, lifecycle_sort_keys())
    stints = collapse_runs(
        steps, "partner_id", eq, ended_at="event_time", last_status="status"
    )
    numbered = stints.with_windows(stint_no=position()).rows()
    return numbered.select(
        "order_id",
        F.col("stint_no").cast("int"),
        "partner_id",
        F.col("event_time").alias("started_at"),
        "ended_at",
        "last_status",
        F.col("run_length").alias("event_count"),
        F.col("next_value").alias("next_partner_id"),
    )

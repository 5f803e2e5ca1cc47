"""Data quality profiling and deduplication ahead of reporting."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastleg.functions.columns import commonest
from lastleg.functions.times import calendar_day, month_start, seconds_between
from lastleg.operators.groups import SkewAwareGroups
from lastleg.operators.runs import collapse_runs, within_gap
from lastleg.plans.events import filter_timeline_events
from lastleg.schema import EVENT_COLUMNS, TEXT_COLUMNS


def profile_columns(events: DataFrame) -> DataFrame:
    """Profile each text column by month: null, empty and padded counts, cardinality and mode."""
    unpivoted = events.select(month_start("event_time"), *TEXT_COLUMNS).unpivot(
        "month_start", list(TEXT_COLUMNS), "column_name", "value"
    )
    value_counts = unpivoted.groupBy("month_start", "column_name", "value").agg(
        F.count("*").alias("rows")
    )
    value = F.col("value")

    def row_count_if(condition: Column) -> Column:
        return F.when(condition, F.col("rows")).otherwise(0)

    return value_counts.groupBy("month_start", "column_name").agg(
        F.sum("rows").alias("row_count"),
        F.sum(row_count_if(value.isNull())).alias("null_count"),
        F.sum(row_count_if(value == "")).alias("empty_count"),
        F.sum(row_count_if(value.startswith(" ") | value.endswith(" "))).alias(
            "padded_count"
        ),
        F.count(value).alias("distinct_count"),
        F.max(F.length(value)).alias("max_length"),
        commonest("value", "rows", value.isNotNull()).alias("top_value"),
        F.max(row_count_if(value.isNotNull())).alias("top_count"),
    )


def deduplicate_bursts(
    events: DataFrame, max_gap: timedelta = timedelta(seconds=60)
) -> DataFrame:
    """Keep the first event of each burst of retries, adding `last_sent_at` and `copies`.

    Events in a burst differ only in timestamp, with no gap longer than `max_gap`. Events with a
    null order id or timestamp can't be identified as retries and are passed through.
    """
    groups = SkewAwareGroups.of(
        filter_timeline_events(events), *TEXT_COLUMNS
    ).ordered_by("event_time")
    bursts = collapse_runs(
        groups, "event_time", within_gap(max_gap), last_sent_at="event_time"
    ).rows()
    deduplicated = bursts.select(
        *EVENT_COLUMNS, "last_sent_at", F.col("run_length").alias("copies")
    )
    passthrough = events.where(
        F.col("order_id").isNull() | F.col("event_time").isNull()
    ).select(
        *EVENT_COLUMNS,
        F.col("event_time").alias("last_sent_at"),
        F.lit(1).alias("copies")
    )
    return deduplicated.unionByName(passthrough)


def compute_daily_lateness(arrivals: DataFrame) -> DataFrame:
    """Count the events that arrived early, late, or after their month ended, per arrival date."""
    delay = seconds_between("event_time", "received_at")
    is_earlier_month = month_start("event_time") < month_start("received_at")
    return arrivals.groupBy(calendar_day("received_at").alias("received_day")).agg(
        F.count("*").alias("arrival_count"),
        F.count_if(F.col("event_time").isNull()).alias("undated"),
        F.count_if(delay < 0).alias("early"),
        F.count_if(delay > 60).alias("over_minute"),
        F.count_if(delay > 60 * 60).alias("over_hour"),
        F.count_if(delay > 24 * 60 * 60).alias("over_day"),
        F.count_if(is_earlier_month).alias("earlier_month"),
        F.max(delay).cast("bigint").alias("max_delay_seconds"),
    )

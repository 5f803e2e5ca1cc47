"""Order duration distributions, complementing the means in the reports."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastleg.functions.columns import nulls_last, sum_columns
from lastleg.functions.events import first_time, has_status
from lastleg.functions.times import minutes_between, month_start
from lastleg.operators.joins import lookup
from lastleg.operators.lineage import written
from lastleg.operators.ranking import compute_exact_percentiles
from lastleg.plans.events import filter_not_null, filter_timeline_events
from lastleg.plans.orders import order_facts
from lastleg.schema import DELIVERED, PENDING, SPANS


def unpivot_spans(
    orders: DataFrame, keys: list[str], duration_fn: Callable[[str, str], Column]
) -> DataFrame:
    """Unpivot each order's spans into `span_name` and `duration`, dropping null durations."""
    wide = orders.select(
        *keys, *(duration_fn(span.start, span.end).alias(span.name) for span in SPANS)
    )
    return filter_not_null(
        wide.unpivot(keys, None, "span_name", "duration"), "duration"
    )


def compute_duration_percentiles(events: DataFrame) -> DataFrame:
    """Compute the exact p50, p90 and p99 of each span, in minutes, per PIN and month."""
    keys = ["pin_code", "month_start"]
    spans = unpivot_spans(order_facts(events), keys, minutes_between)
    percents = {f"p{percent}_minutes": percent for percent in (50, 90, 99)}
    percentiles = compute_exact_percentiles(
        spans, [*keys, "span_name"], "duration", percents
    )
    return percentiles.withColumnRenamed("value_count", "order_count")


def find_slow_deliveries(
    events: DataFrame, min_orders: int = 20, iqr_multiplier: int = 3
) -> DataFrame:
    """Return deliveries whose duration exceeds Q3 + `iqr_multiplier` * IQR for their PIN.

    PINs with fewer than `min_orders` timed deliveries have no reliable quartiles and are skipped.
    """
    facts = order_facts(events).select("order_id", "pin_code", "deliver_minutes")
    deliveries = written(filter_not_null(facts, "pin_code", "deliver_minutes"))
    quartiles = compute_exact_percentiles(
        deliveries,
        ["pin_code"],
        "deliver_minutes",
        {"q1_minutes": 25, "q3_minutes": 75},
    ).where(F.col("value_count") >= min_orders)
    q1, q3 = F.col("q1_minutes"), F.col("q3_minutes")
    is_slow = F.col("deliver_minutes") > q3 + iqr_multiplier * (q3 - q1)
    return (
        lookup(deliveries, quartiles, ["pin_code"])
        .where(is_slow)
        .select(*deliveries.columns, q1, q3)
    )


def decompose_mean_changes(events: DataFrame) -> DataFrame:
    """Decompose the month-over-month change in overall mean delivery minutes by PIN.

    `speed_effect` is the change in the PIN's mean weighted by its average share of orders, and
    `mix_effect` is the change in its share weighted by its average mean. Summed over all PINs, they
    equal the month's total change. A PIN with no orders in one month uses its mean from the other.
    """
    first_pending = F.min(
        F.when(has_status(PENDING), F.struct("event_time", *nulls_last("pin_code")))
    )
    orders = (
        filter_timeline_events(events)
        .where(has_status(PENDING, DELIVERED))
        .groupBy("order_id")
        .agg(
            month_start(first_pending["event_time"]),
            first_pending["pin_code"].alias("pin_code"),
            minutes_between(first_pending["event_time"], first_time(DELIVERED)).alias(
                "minutes"
            ),
        )
    )
    keys = ["month_start", "pin_code"]
    grouped_deliveries = filter_not_null(orders, "minutes").groupBy(*keys)
    pin_totals = grouped_deliveries.agg(
        F.count("*").alias("orders"), *sum_columns("minutes")
    )
    # Duplicate each month's totals so they also serve as the next month's prior values.
    exploded = pin_totals.withColumn("lag", F.explode(F.lit([0, 1])))
    grouped_periods = exploded.withColumn(
        "month_start", F.add_months("month_start", "lag")
    ).groupBy(*keys)

    def build_period_aggs(lag: int, count_alias: str, mean_alias: str) -> list[Column]:
        in_period = F.col("lag") == lag
        return [
            F.sum(F.when(in_period, F.col("orders")).otherwise(0)).alias(count_alias),
            F.max(F.when(in_period, F.col("minutes") / F.col("orders"))).alias(
                mean_alias
            ),
        ]

    pin_stats = written(
        grouped_periods.agg(
            *build_period_aggs(0, "order_count", "now"),
            *build_period_aggs(1, "prior_orders", "before"),
        )
    )
    monthly_totals = pin_stats.groupBy("month_start").agg(
        F.sum("order_count").alias("total"), F.sum("prior_orders").alias("prior_total")
    )
    mean = F.coalesce("now", "before")
    prior_mean = F.coalesce("before", "now")
    share = F.expr("order_count / total")
    prior_share = F.expr("prior_orders / prior_total")
    return pin_stats.join(
        monthly_totals.where("total > 0 AND prior_total > 0"), "month_start"
    ).select(
        *keys,
        "order_count",
        "prior_orders",
        mean.alias("mean_minutes"),
        prior_mean.alias("prior_mean_minutes"),
        ((mean - prior_mean) * (share + prior_share) / 2).alias("speed_effect"),
        ((share - prior_share) * (mean + prior_mean) / 2).alias("mix_effect"),
    )

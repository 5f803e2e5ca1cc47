"""Churn prediction for active requestors."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastleg.functions.events import has_status
from lastleg.functions.times import calendar_day
from lastleg.models.learning import fit_logistic_regression
from lastleg.operators.lineage import written
from lastleg.plans.events import filter_not_null, filter_timeline_events
from lastleg.schema import CANCELLED, FAILED

# A requestor is active with at least MIN_ORDERS in a period, and churned after a period with none.
PERIOD_DAYS = 60
MIN_ORDERS = 3

# Training snapshots are taken this many days before the cutoff. Each offset leaves a full period
# in which to observe the label.
TRAINING_OFFSETS_DAYS = tuple(range(PERIOD_DAYS, PERIOD_DAYS + 200, 20))


def predict_churn_risk(events: DataFrame, cutoff: date) -> DataFrame:
    """Return the churn risk and actual outcome for each requestor active at the cutoff."""
    day_offset = F.datediff(calendar_day("event_time"), F.lit(cutoff))
    dated_events = filter_not_null(
        filter_timeline_events(events), "requestor_id"
    ).withColumn("day", day_offset)
    snapshots = written(
        _build_snapshots(_count_daily_orders(dated_events.where(F.col("day") < 0)))
    )
    risk = fit_logistic_regression(
        snapshots.where(F.col("days_back") > 0), _features(), "fell_silent"
    )
    next_period = dated_events.where(F.col("day").between(0, PERIOD_DAYS - 1))
    retained = next_period.groupBy("requestor_id").agg(
        F.count("*").alias("later_events")
    )
    cutoff_snapshot = snapshots.where(F.col("days_back") == 0).join(
        retained, "requestor_id", "left"
    )
    churned = F.col("later_events").isNull().alias("churned")
    return cutoff_snapshot.select(
        "requestor_id", "recent_orders", churned, risk.alias("churn_risk")
    )


def _count_daily_orders(events: DataFrame) -> DataFrame:
    """Count orders, cancellations and failures by requestor and day of the order's last event."""
    orders = events.groupBy("requestor_id", "order_id").agg(
        F.max("day").alias("day"),
        F.bool_or(has_status(CANCELLED)).alias("cancelled"),
        F.bool_or(has_status(FAILED)).alias("failed"),
    )
    return orders.groupBy("requestor_id", "day").agg(
        F.count("*").alias("orders"),
        *(F.count_if(c).alias(c) for c in ("cancelled", "failed")),
    )


def _build_snapshots(daily_orders: DataFrame) -> DataFrame:
    """Build point-in-time snapshots of requestors active at the cutoff or a training offset."""
    age_days = -F.col("day") - F.col("days_back")

    def sum_in_window(column: str, min_age: int, max_age: int) -> Column:
        return F.sum(
            F.when(age_days.between(min_age, max_age), F.col(column)).otherwise(0)
        )

    exploded = daily_orders.withColumn(
        "days_back", F.explode(F.lit([0, *TRAINING_OFFSETS_DAYS]))
    )
    snapshots = exploded.groupBy("requestor_id", "days_back").agg(
        sum_in_window("orders", 1, PERIOD_DAYS).alias("recent_orders"),
        sum_in_window("orders", 1, PERIOD_DAYS // 2).alias("last_half"),
        sum_in_window("orders", 1, PERIOD_DAYS // 4).alias("last_quarter"),
        sum_in_window("orders", PERIOD_DAYS + 1, 2 * PERIOD_DAYS).alias(
            "period_before"
        ),
        *(
            sum_in_window(c, 1, 3 * PERIOD_DAYS).alias(c)
            for c in ("orders", "cancelled", "failed")
        ),
        F.min(F.when(age_days >= 1, age_days)).alias("idle_days"),
        (sum_in_window("orders", 1 - PERIOD_DAYS, 0) == 0).alias("fell_silent"),
    )
    return snapshots.where(F.col("recent_orders") >= MIN_ORDERS)


def _features() -> list[Column]:
    volume_cols = ["recent_orders", "last_half", "last_quarter", "period_before"]
    missed_orders = F.col("idle_days") * F.col("recent_orders") / PERIOD_DAYS
    smoothed_rates = [
        (F.col(c) + 0.5) / (F.col("orders") + 10) for c in ("cancelled", "failed")
    ]
    return [
        *map(F.log1p, [*volume_cols, missed_orders]),
        F.col("idle_days"),
        *smoothed_rates,
    ]

"""The partner report: orders, status counts and mean durations per PIN, partner and month.

Three rules are easy to miss:

* Events are grouped by event month, so an order that spans a month boundary appears in both months.
* An order's milestones come from its full history, regardless of partner, PIN or month.
* Means are computed over events, so each order is weighted by its event count in the report row.

After sampling order ids, the log is scanned once and reduced to *partials*: partial aggregates of
one order's events within one report row.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lastleg.functions.columns import min_columns, sum_columns
from lastleg.functions.events import milestone_times, span_minutes, status_totals
from lastleg.functions.numbers import reported_mean
from lastleg.functions.times import month_and_year
from lastleg.operators.groups import SkewAwareGroups, HeavyKeys
from lastleg.operators.totals import sum_tables
from lastleg.plans.events import filter_not_null
from lastleg.reports.layout import PARTNER_REPORT
from lastleg.schema import MILESTONES, SPANS, STATUS_TOTALS

KEY = PARTNER_REPORT.key

# The measures from `compute_partner_totals`, which are additive over disjoint sets of orders.
TOTALS = ("total_orders", *STATUS_TOTALS, *PARTNER_REPORT.workings)

# Bound task size by scaling task count with the log, regardless of the shuffle partition setting.
EVENTS_PER_TASK = 750_000

_MONTH_COLUMNS = ["month_of_order", "year_of_order"]
_GROUPING_SETS = {
    "pin": [*_MONTH_COLUMNS, "pin_code"],
    "partner": [*_MONTH_COLUMNS, "partner_id"],
    "all": _MONTH_COLUMNS,
}


def event_key() -> list[Column]:
    """Return the expressions that map an event to its report key."""
    return [F.col("pin_code"), F.col("partner_id"), *month_and_year("event_time")]


def compute_order_partials(events: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate status counts, milestones and event count (`weight`) per order and report key."""
    grouped = events.groupBy("order_id", *event_key(), *extra_keys)
    return grouped.agg(
        F.count("*").alias("weight"), *status_totals(), *milestone_times()
    )


def merge_partials(partials: DataFrame, carried: Sequence[Column] = ()) -> DataFrame:
    """Merge partials into one row per order and report key, with extra aggregates `carried`."""
    grouped = partials.groupBy("order_id", *KEY)
    return grouped.agg(
        *sum_columns("weight", *STATUS_TOTALS), *min_columns(*MILESTONES), *carried
    )


def group_by_order(events: DataFrame, partials: DataFrame) -> SkewAwareGroups:
    """Group partials by order. Those with a null order id are independent, so they are salted."""
    salt = F.when(F.col("order_id").isNull(), F.hash(*KEY)).otherwise(0)
    order_events = filter_not_null(events, "order_id").withColumn("alone", F.lit(0))
    heavy = HeavyKeys.find(order_events, "order_id", "alone")
    return heavy.split(partials.withColumn("alone", salt), costly=True)


def compute_partner_totals(
    orders: SkewAwareGroups, carried: Sequence[Column] = ()
) -> DataFrame:
    """Compute `TOTALS` and `carried` aggregates per report key from partials grouped by order."""
    grouped = _with_order_spans(orders).rows().groupBy(*KEY)
    return grouped.agg(
        F.count("order_id").alias("total_orders"), *_event_sums(), *carried
    )


def with_mean_durations(totals: DataFrame) -> DataFrame:
    """Add the four mean durations to rows of `TOTALS`."""
    means = {
        s.report_column: reported_mean(f"{s.name}_sum", f"{s.name}_weight")
        for s in SPANS
    }
    return totals.withColumns(means)


def partner_rows(events: DataFrame) -> DataFrame:
    """Build the report rows for storage, including their intermediate aggregates."""
    return with_mean_durations(compute_partner_totals(_group_partials_by_order(events)))


def partner_report(events: DataFrame) -> DataFrame:
    """Build the 23-column report. Null and overlong keys are kept until publishing rejects them."""
    return partner_rows(events).select(*PARTNER_REPORT.columns)


def compute_status_counts(events: DataFrame) -> DataFrame:
    """Compute the report without durations, which saves a shuffle."""
    grouped = compute_order_partials(events).groupBy(*KEY)
    return grouped.agg(
        F.count("order_id").alias("total_orders"), *sum_columns(*STATUS_TOTALS)
    )


def compute_partner_subtotals(events: DataFrame) -> DataFrame:
    """Compute the report's monthly measures at three levels: `pin`, `partner` and `all`.

    Summing report rows would double-count orders that span multiple PINs or partners.
    """
    orders = _with_order_spans(
        _group_partials_by_order(filter_not_null(events, "event_time"))
    )
    # A distinct count buffers all measures per order and level, so use it only for the few skewed
    # orders. Every other order is in a single partition and is counted at its first partial.
    is_first = {
        level: _is_first_partial(*orders.keys, *key)
        for level, key in _GROUPING_SETS.items()
    }
    flagged = orders.light.withColumns(
        {f"first_in_{level}": c for level, c in is_first.items()}
    )
    counts = {level: F.count_if(f"first_in_{level}") for level in _GROUPING_SETS}
    totals = _aggregate_levels(flagged, _select_by_level(counts))
    if orders.heavy is not None:
        heavy_totals = _aggregate_levels(orders.heavy, F.count_distinct("order_id"))
        totals = sum_tables([totals, heavy_totals], ["level_name", *KEY], TOTALS)
    return with_mean_durations(totals).select("level_name", *PARTNER_REPORT.columns)


def _is_first_partial(*partition_cols: str) -> Column:
    row_number = F.row_number().over(
        Window.partitionBy(*partition_cols).orderBy("pin_code")
    )
    return F.col("order_id").isNotNull() & (row_number == 1)


def _select_by_level(values: Mapping[str, Column]) -> Column:
    return (
        F.when(F.grouping("pin_code") == 0, values["pin"])
        .when(F.grouping("partner_id") == 0, values["partner"])
        .otherwise(values["all"])
    )


def _aggregate_levels(partials: DataFrame, order_count: Column) -> DataFrame:
    level_name = _select_by_level(
        {level: F.lit(level) for level in _GROUPING_SETS}
    ).alias("level_name")
    grouped = partials.groupingSets(list(_GROUPING_SETS.values()), *KEY)
    return grouped.agg(level_name, order_count.alias("total_orders"), *_event_sums())


def _group_partials_by_order(events: DataFrame) -> SkewAwareGroups:
    """Compute partials and group them by order, in a single shuffle unless a key is skewed.

    Events with a null order id only contribute to sums, so they are salted by event time.
    """
    salt = F.when(F.col("order_id").isNull(), F.hash("event_time")).otherwise(0)
    salted = events.withColumn("alone", salt)
    heavy = HeavyKeys.find(salted, "order_id", "alone")
    parallelism = events.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, math.ceil(heavy.total_rows / EVENTS_PER_TASK))
    if heavy.values is None:
        return heavy.split(
            compute_order_partials(
                salted.repartition(num_partitions, *heavy.keys), "alone"
            )
        )
    orders = heavy.split(compute_order_partials(salted, "alone"), costly=True)
    return replace(orders, light=orders.light.repartition(num_partitions, *heavy.keys))


def _with_order_spans(orders: SkewAwareGroups) -> SkewAwareGroups:
    has_order = F.col("order_id").isNotNull()
    milestones = {name: F.min(F.when(has_order, F.col(name))) for name in MILESTONES}
    with_milestones = orders.with_aggregates(**milestones)
    return with_milestones.transform(
        lambda partials: partials.withColumns(span_minutes())
    )


def _event_sums() -> list[Column]:
    measures = sum_columns(*STATUS_TOTALS)
    for span in SPANS:
        has_duration = f"{span.minutes} IS NOT NULL"
        measures.append(F.expr(f"sum({span.minutes} * weight) AS {span.name}_sum"))
        measures.append(
            F.expr(f"sum(if({has_duration}, weight, 0)) AS {span.name}_weight")
        )
    return measures

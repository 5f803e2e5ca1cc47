"""Partner and requestor reports grouped with a case- and accent-insensitive collation.

Collated comparison is slow, so events are pre-aggregated on exact values, as in the standard
reports, and only the aggregates are collated. Each key column and most frequent value is displayed
using the lexicographically smallest spelling among the events that contribute to it in that row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastleg.functions.columns import min_columns, sum_columns
from lastleg.functions.events import has_status, normalize_status
from lastleg.reports import partner, requestor
from lastleg.reports.layout import REQUESTOR_REPORT
from lastleg.schema import CASE_INSENSITIVE_COLLATION, STATUS_TOTALS


def partner_rows(events: DataFrame) -> DataFrame:
    """Build the partner report rows, including intermediate columns."""
    display_columns = ("pin_code", "partner_id")
    partials = _apply_collation(
        partner.compute_order_partials(_normalize_statuses(events)),
        "order_id",
        *display_columns,
    )
    merged = partner.merge_partials(partials, carried=_min_spellings(*display_columns))
    orders = partner.group_by_order(_apply_collation(events, "order_id"), merged)
    totals = partner.compute_partner_totals(
        orders, carried=_min_spellings(*display_columns)
    )
    return partner.with_mean_durations(_restore_spellings(totals, *display_columns))


def requestor_rows(events: DataFrame) -> DataFrame:
    """Build the requestor report rows, including intermediate columns."""
    usage_counts = (
        _apply_collation(
            requestor.compute_usage_counts(events), "requestor_id", "value"
        )
        .where((F.col("kind") == "pin") | (F.col("value") != ""))
        .groupBy(*requestor.KEY, "kind", "value")
        .agg(*sum_columns("event_count"), *_min_spellings("value"))
    )
    report_rows = requestor.with_rates_and_most_frequent(
        _compute_requestor_totals(events), _restore_spellings(usage_counts, "value")
    )
    return REQUESTOR_REPORT.conform(_restore_spellings(report_rows, "requestor_id"))


def compute_requestor_volumes(events: DataFrame) -> DataFrame:
    """Compute order volumes and rates per requestor and month."""
    report_rows = requestor.with_rates(
        _restore_spellings(_compute_requestor_totals(events), "requestor_id")
    )
    return report_rows.select(*requestor.KEY, *requestor.VOLUMES, *requestor.RATES)


def _compute_requestor_totals(events: DataFrame) -> DataFrame:
    activity = _apply_collation(
        requestor.aggregate_order_activity(_normalize_statuses(events)),
        *requestor.ORDER_KEY,
    )
    return requestor.compute_requestor_totals(
        activity, carried=_min_spellings("requestor_id")
    )


def _normalize_statuses(events: DataFrame) -> DataFrame:
    known_status = F.when(has_status(*STATUS_TOTALS.values()), F.col("status"))
    return events.withColumn(
        "status", known_status.otherwise(normalize_status("status"))
    )


def _apply_collation(df: DataFrame, *columns: str) -> DataFrame:
    """Collate `columns`, preserving the original values in `<name>_spelling` columns."""
    with_spellings = df.withColumns(
        {f"{name}_spelling": F.col(name) for name in columns}
    )
    return with_spellings.withColumns(
        {name: F.collate(name, CASE_INSENSITIVE_COLLATION) for name in columns}
    )


def _min_spellings(*columns: str) -> list[Column]:
    return min_columns(*(f"{name}_spelling" for name in columns))


def _restore_spellings(df: DataFrame, *columns: str) -> DataFrame:
    return df.withColumns({name: F.col(f"{name}_spelling") for name in columns})

"""Data quality checks for report refreshes: key validation and reconciliation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastleg.functions.events import event_count, has_status
from lastleg.functions.times import month_and_year, month_start
from lastleg.reports import partner, requestor
from lastleg.reports.layout import (
    LAYOUTS,
    PARTNER_REPORT,
    REQUESTOR_REPORT,
    ReportLayout,
)
from lastleg.reports.store import ReportTable
from lastleg.schema import EVENT_COLUMNS, STATUS_TOTALS
from lastleg.staging.archive import ARCHIVE, STAGING

# Union of the partner and requestor report key columns.
ALL_KEY_COLUMNS = ("pin_code", "partner_id", *requestor.KEY)


def filter_reportable_events(events: DataFrame) -> DataFrame:
    """Return events with a valid partner report key."""
    return (
        _with_partner_key(events)
        .where(~PARTNER_REPORT.has_bad_key())
        .select(*EVENT_COLUMNS)
    )


def find_key_violations(events: DataFrame) -> DataFrame:
    """Return one row per report, key and violated rule, with the key's event count."""
    invalid_events = _with_partner_key(events).where(PARTNER_REPORT.has_bad_key())
    partner_keys = invalid_events.groupBy(*partner.KEY).agg(event_count())
    requestor_keys = requestor.compute_requestor_totals(
        requestor.aggregate_order_activity(events)
    )

    def explode_violations(keys: DataFrame, layout: ReportLayout) -> DataFrame:
        rule = F.explode(layout.broken_key_rules()).alias("broken_rule")
        report_name = F.lit(layout.name).alias("report_name")
        return keys.select(report_name, *layout.key, rule, "event_count")

    violations = explode_violations(partner_keys, PARTNER_REPORT).unionByName(
        explode_violations(requestor_keys, REQUESTOR_REPORT), allowMissingColumns=True
    )
    return violations.select(
        "report_name", *ALL_KEY_COLUMNS, "broken_rule", "event_count"
    )


def get_quarantined_rows(
    partner_report: ReportTable, requestor_report: ReportTable
) -> DataFrame:
    """Return both reports' rejected rows. Requestor rows use their most frequent PIN and partner."""
    column_mapping = {
        "total_orders": "order_count",
        "total_orders_placed": "order_count",
        "most_used_pin": "pin_code",
        "most_frequent_partner_id": "partner_id",
    }
    partner_rejects, requestor_rejects = (
        report.rejected()
        .withColumnsRenamed(column_mapping)
        .withColumn("name", F.lit(report.layout.name))
        for report in (partner_report, requestor_report)
    )
    return partner_rejects.unionByName(
        requestor_rejects, allowMissingColumns=True
    ).select(
        F.col("name").alias("report_name"),
        *ALL_KEY_COLUMNS,
        "order_count",
        "reject_reason"
    )


def reconcile(events: DataFrame, published: DataFrame) -> DataFrame:
    """Reconcile monthly staged event counts against rejected, unknown-status and reported counts.

    Comparing `reported_orders` with `distinct_orders` shows how much summing the report's order
    totals overcounts.
    """
    is_rejected = PARTNER_REPORT.has_bad_key()
    has_unknown_status = ~is_rejected & ~has_status(*STATUS_TOTALS.values())
    staged_counts = (
        _with_partner_key(events)
        .groupBy(month_start("event_time"))
        .agg(
            F.count("*").alias("staged_events"),
            F.count_if(is_rejected).alias("rejected_events"),
            F.count_if(has_unknown_status).alias("unknown_status_events"),
            F.count_distinct("order_id").alias("distinct_orders"),
        )
    )
    reported_counts = published.groupBy(_report_month()).agg(
        F.sum(sum(map(F.col, STATUS_TOTALS))).alias("reported_events"),
        F.sum("total_orders").alias("reported_orders"),
    )
    monthly_counts = staged_counts.join(reported_counts, "month_start", "full").fillna(
        0
    )
    return monthly_counts.select(
        "month_start",
        "staged_events",
        "rejected_events",
        "unknown_status_events",
        "reported_events",
        "distinct_orders",
        "reported_orders",
    )


def compute_control_totals(
    partner_report: ReportTable, requestor_report: ReportTable
) -> DataFrame:
    """Compute row counts and sums per stored report and month, for cross-system reconciliation."""
    is_published = F.col("reject_reason").isNull()

    def compute_monthly_totals(
        report: ReportTable, report_name: str, mean_column: str
    ) -> DataFrame:
        by_month = report.candidates().groupBy(
            F.lit(report_name).alias("report_name"), "month_of_order", "year_of_order"
        )
        return by_month.agg(
            F.count_if(is_published).alias("row_count"),
            F.count("reject_reason").alias("rejected_count"),
            _total(report.layout.order_total, is_published).alias("order_total"),
            _total("total_cancelled", is_published).alias("cancelled_total"),
            _total(mean_column, is_published)
            .cast("decimal(20,2)")
            .alias("deliver_minutes_sum"),
        )

    partner_totals = compute_monthly_totals(
        partner_report, LAYOUTS.partner.name, "time_to_deliver"
    )
    return partner_totals.union(
        compute_monthly_totals(
            requestor_report, LAYOUTS.requestor.name, "avg_time_to_deliver"
        )
    )


def build_monthly_reconciliation(
    events: DataFrame, partner_report: DataFrame, requestor_report: DataFrame
) -> DataFrame:
    """Join monthly staging and archive counts to published totals. `events` needs `store_name`."""
    store_counts = events.groupBy(month_start("event_time")).agg(
        F.count_if(F.col("store_name") == STAGING).alias("staged_events"),
        F.count_if(F.col("store_name") == ARCHIVE).alias("archived_events"),
    )
    partner_totals = partner_report.groupBy(_report_month()).agg(
        F.count("*").alias("partner_rows"),
        F.sum("total_orders").alias("partner_orders"),
        F.sum("time_to_deliver").alias("deliver_minutes_sum"),
    )
    requestor_totals = requestor_report.groupBy(_report_month()).agg(
        F.count("*").alias("requestor_rows"),
        F.sum("total_orders_placed").alias("orders_placed"),
        F.sum("total_cancelled").alias("orders_cancelled"),
    )
    monthly_totals = store_counts.join(partner_totals, "month_start", "left")
    return monthly_totals.join(requestor_totals, "month_start", "left").fillna(0)


def _total(column: str, condition: Column) -> Column:
    return F.coalesce(F.sum(F.when(condition, F.col(column))), F.lit(0))


def _report_month() -> Column:
    return F.make_date("year_of_order", "month_of_order", F.lit(1)).alias("month_start")


def _with_partner_key(events: DataFrame) -> DataFrame:
    return events.select("*", *month_and_year("event_time"))

"""Report jobs that read from a directory of input tables."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from lastleg.plans.events import append_arrivals
from lastleg.reports import attribution, audit, case_blind, partner, requestor, updates
from lastleg.reports.layout import (
    ATTRIBUTED_LAYOUTS,
    CASE_INSENSITIVE_LAYOUTS,
    LAYOUTS,
    PARTNER_REPORT,
    REQUESTOR_REPORT,
)
from lastleg.reports.refresh import (
    try_refresh_reports,
    try_refresh_from_logs,
    refresh_report,
    get_or_build_report,
)
from lastleg.reports.store import ReportTable
from lastleg.schema import ACCEPT_SPAN, DELIVER_SPAN, DOORSTEP_SPAN, PICKUP_SPAN
from lastleg.sources.inputs import get_log_fingerprint, read_arrivals, read_events
from lastleg.sources.warehouse import Warehouse
from lastleg.staging.jobs import staging_load_csv
from lastleg.staging.log import INPUT_SOURCE, StagedLog, open_log


def load_and_publish_reports(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    exports: str | None = None,
    source: str = INPUT_SOURCE,
    cutoff: datetime = datetime(2024, 1, 1),
) -> DataFrame:
    """Load exports, merge arrivals, archive old orders, then publish and reconcile both reports.

    This is the nightly job, and it is safe to rerun if interrupted. The first run initializes the
    staging table from `source`, which is `input` or the name of a catalog table.
    """
    warehouse = warehouse or Warehouse(spark)
    staged_log = StagedLog(warehouse)
    staged_log.start_from(open_log(spark, data_dir, source))
    staging_load_csv(spark, data_dir, warehouse, exports)
    staged_log.merge(read_arrivals(spark, data_dir))
    staged_log.archive(cutoff)
    published = [
        refresh_report(warehouse, layout, staged_log.events()).read()
        for layout in LAYOUTS
    ]
    return audit.build_monthly_reconciliation(
        staged_log.events("store_name"), *published
    )


def refresh_all_reports(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    source: str = INPUT_SOURCE,
) -> DataFrame:
    """Rebuild both reports and return their stored and rejected row counts.

    `source` is `input`, `staging` (the stored staging table and its archive), or the name of a
    catalog table. The job is safe to rerun if interrupted.
    """
    warehouse = warehouse or Warehouse(spark)
    events = open_log(spark, data_dir, source, warehouse)
    fingerprint = get_log_fingerprint(spark, data_dir) if source == INPUT_SOURCE else {}
    partner_report, requestor_report = (
        refresh_report(warehouse, layout, events, fingerprint) for layout in LAYOUTS
    )
    return partner_report.row_counts().unionByName(requestor_report.row_counts())


def delivery_statistics_refresh(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild and publish the partner report.

    Rows with invalid keys are quarantined, so one bad event doesn't block the refresh.
    """
    events = read_events(spark, data_dir)
    fingerprint = get_log_fingerprint(spark, data_dir)
    return refresh_report(
        warehouse or Warehouse(spark), PARTNER_REPORT, events, fingerprint
    ).read()


def requestor_statistics_refresh(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild and publish the requestor report.

    Rows are quarantined if the key is invalid or the most frequent PIN or partner ID is too long.
    """
    events = read_events(spark, data_dir)
    fingerprint = get_log_fingerprint(spark, data_dir)
    return refresh_report(
        warehouse or Warehouse(spark), REQUESTOR_REPORT, events, fingerprint
    ).read()


def attributed_reports_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    source: str = INPUT_SOURCE,
) -> DataFrame:
    """Publish both reports with each order counted once, and return the requestor report.

    Each order is attributed to its final partner and the month it was placed, and mean delivery
    time is populated. Table names have the suffix `_attributed`.
    """
    warehouse = warehouse or Warehouse(spark)
    events = open_log(spark, data_dir, source, warehouse)
    refresh_report(warehouse, ATTRIBUTED_LAYOUTS.partner, events)
    return refresh_report(warehouse, ATTRIBUTED_LAYOUTS.requestor, events).read()


def case_blind_reports_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    source: str = INPUT_SOURCE,
) -> DataFrame:
    """Publish both case- and accent-insensitive reports and return their monthly control totals.

    Use these to reconcile with a similarly collated database. Table names end in `_case_blind`.
    """
    warehouse = warehouse or Warehouse(spark)
    events = open_log(spark, data_dir, source, warehouse)
    reports = [
        refresh_report(warehouse, layout, events) for layout in CASE_INSENSITIVE_LAYOUTS
    ]
    return audit.compute_control_totals(*reports)


def scheduled_report_refresh(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Refresh each report atomically from the event log plus arrivals, and return the outcomes.

    A validation failure in one report doesn't block the other. Missing reports are first built
    from the event log. To fail the run on invalid data, use the `publish_report` command.
    """
    warehouse, events = warehouse or Warehouse(spark), read_events(spark, data_dir)
    reports = [get_or_build_report(warehouse, layout, events) for layout in LAYOUTS]
    return try_refresh_reports(
        reports, append_arrivals(events, read_arrivals(spark, data_dir))
    )


def strict_report_refresh(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Attempt three atomic refreshes of the partner report and return the outcomes.

    Intended for consumers who prefer a stale report to an incomplete one. The first attempt uses
    the valid staged events. The second uses all events and arrivals, and is rejected if any key is
    invalid. The third uses all events and arrivals that have valid keys.
    """
    events = read_events(spark, data_dir)
    all_events = append_arrivals(events, read_arrivals(spark, data_dir))
    event_logs = [
        audit.filter_reportable_events(events),
        all_events,
        audit.filter_reportable_events(all_events),
    ]
    report = ReportTable(warehouse or Warehouse(spark), PARTNER_REPORT)
    return try_refresh_from_logs(report, event_logs)


def delivery_statistics_incremental(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Incrementally update the stored partner report with unprocessed arrival batches.

    The result matches a full rebuild, but only the orders in those batches are recomputed.
    """
    report = ReportTable(warehouse or Warehouse(spark), PARTNER_REPORT)
    events = read_events(spark, data_dir)
    arrivals = read_arrivals(spark, data_dir)
    updates.update_partner_report(
        report, events, arrivals, get_log_fingerprint(spark, data_dir)
    )
    return report.read()


def requestor_statistics_incremental(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Incrementally update the stored requestor report with unprocessed arrival batches.

    A late-arriving pending event can move an order to another month, so rows may also be deleted.
    """
    report = ReportTable(warehouse or Warehouse(spark), REQUESTOR_REPORT)
    events = read_events(spark, data_dir)
    arrivals = read_arrivals(spark, data_dir)
    updates.update_requestor_report(
        report, events, arrivals, get_log_fingerprint(spark, data_dir)
    )
    return report.read()


def delivery_statistics_month_backfill(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    month: date = date(2024, 5, 1),
) -> DataFrame:
    """Backfill one month of the stored partner report from the event log plus arrivals.

    This corrects a closed month without changing the published figures for other months.
    """
    events = read_events(spark, data_dir)
    report = get_or_build_report(warehouse or Warehouse(spark), PARTNER_REPORT, events)
    all_events = append_arrivals(events, read_arrivals(spark, data_dir))
    updates.restate_partner_month(report, all_events, month)
    return report.read()


def requestor_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return before and after values for requestor volumes that the arrivals would change.

    This lets account managers preview restatements before an update is applied.
    """
    return updates.compute_volume_restatements(
        read_events(spark, data_dir), read_arrivals(spark, data_dir)
    )


def report_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List report keys that are null or too long, with the violated rule and event count.

    Run this before a refresh to see what would be rejected.
    """
    return audit.find_key_violations(read_events(spark, data_dir))


def report_quarantine(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return the stored reports' quarantined rows with their rejection reasons.

    Shows how many orders the published figures exclude. Missing reports are built and stored first.
    """
    warehouse, events = warehouse or Warehouse(spark), read_events(spark, data_dir)
    return audit.get_quarantined_rows(
        *(get_or_build_report(warehouse, layout, events) for layout in LAYOUTS)
    )


def report_row_counts(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return the published and quarantined row counts for each stored report.

    This is a cheap health check between refreshes. Missing reports are built and stored first.
    """
    warehouse, events = warehouse or Warehouse(spark), read_events(spark, data_dir)
    partner_counts, requestor_counts = (
        get_or_build_report(warehouse, layout, events).row_counts()
        for layout in LAYOUTS
    )
    return partner_counts.unionByName(requestor_counts)


def report_reconciliation(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Reconcile monthly staged event counts against reported, rejected and unknown-status counts.

    A mismatch means the stored report is stale. A missing report is built and stored first.
    """
    events = read_events(spark, data_dir)
    report = get_or_build_report(warehouse or Warehouse(spark), PARTNER_REPORT, events)
    return audit.reconcile(events, report.read())


def delivery_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the partner report without storing it or rejecting invalid rows."""
    return partner.partner_report(read_events(spark, data_dir))


def delivery_statistics_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly partner report subtotals by PIN, by partner and overall.

    Order counts and means are non-additive because an order can appear in several report rows.
    """
    return partner.compute_partner_subtotals(read_events(spark, data_dir))


def partner_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the order count and the 14 status counts per PIN, partner and month."""
    return partner.compute_status_counts(read_events(spark, data_dir))


def time_to_accept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean minutes from order placement to acceptance per PIN, partner and month."""
    return delivery_statistics(spark, data_dir).select(
        *partner.KEY, ACCEPT_SPAN.report_column
    )


def time_to_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean minutes from acceptance to pickup per PIN, partner and month."""
    return delivery_statistics(spark, data_dir).select(
        *partner.KEY, PICKUP_SPAN.report_column
    )


def time_to_doorstep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean minutes from pickup to doorstep arrival per PIN, partner and month."""
    return delivery_statistics(spark, data_dir).select(
        *partner.KEY, DOORSTEP_SPAN.report_column
    )


def time_to_deliver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean minutes from order placement to delivery per PIN, partner and month."""
    return delivery_statistics(spark, data_dir).select(
        *partner.KEY, DELIVER_SPAN.report_column
    )


def requestor_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the requestor report without storing it or rejecting invalid rows."""
    return requestor.requestor_report(read_events(spark, data_dir))


def requestor_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count placed, cancelled and failed orders per requestor and month."""
    return requestor.compute_volumes_and_rates(read_events(spark, data_dir)).drop(
        *requestor.RATES
    )


def cancellation_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of orders cancelled per requestor and month."""
    rates = requestor.compute_volumes_and_rates(read_events(spark, data_dir))
    return rates.select(*requestor.KEY, "cancellation_rate")


def failure_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of orders with a failed delivery per requestor and month."""
    rates = requestor.compute_volumes_and_rates(read_events(spark, data_dir))
    return rates.select(*requestor.KEY, "failure_rate")


def value_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events for each PIN and each partner, per requestor and month."""
    return requestor.compute_usage_counts(read_events(spark, data_dir))


def rank_by_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank PINs and partners by event count within each requestor and month."""
    return requestor.rank_usage(value_frequency(spark, data_dir))


def most_used_pin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PIN with the most events per requestor and month."""
    pin_counts = value_frequency(spark, data_dir).where("kind = 'pin'")
    return requestor.get_most_frequent(pin_counts).select(
        *requestor.KEY, "most_used_pin"
    )


def most_frequent_partner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the assigned partner with the most events per requestor and month."""
    partner_counts = value_frequency(spark, data_dir).where("kind = 'partner'")
    return requestor.get_most_frequent(partner_counts).select(
        *requestor.KEY, "most_frequent_partner_id"
    )


def delivery_statistics_case_blind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the partner report with case- and accent-insensitive keys."""
    return case_blind.partner_rows(read_events(spark, data_dir)).select(
        *PARTNER_REPORT.columns
    )


def requestor_statistics_case_blind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the requestor report with case- and accent-insensitive keys and frequency counts."""
    return case_blind.requestor_rows(read_events(spark, data_dir)).select(
        *REQUESTOR_REPORT.columns
    )


def requestor_volumes_case_blind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute requestor volumes and rates with case- and accent-insensitive keys.

    IDs that differ only in case or accents are counted as a single requestor.
    """
    return case_blind.compute_requestor_volumes(read_events(spark, data_dir))


def requestor_avg_time_to_deliver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean minutes from order placement to delivery per requestor and month.

    The requestor report has a column for this but leaves it at zero.
    """
    return requestor.compute_mean_delivery_times(read_events(spark, data_dir))


def final_partner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final partner to whom each order is attributed.

    This is the partner who delivered it, or else the last assigned partner, unless they dropped it.
    """
    return attribution.resolve_final_partners(read_events(spark, data_dir))


def isolate_dropped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag drop events and events from superseded partners as `isolated`.

    Filter on the flag to exclude these events from metrics.
    """
    return attribution.flag_isolated(read_events(spark, data_dir))


def final_partner_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the partner report with each order attributed only to its final partner.

    A partner's delivery times therefore exclude orders that another partner completed.
    """
    return attribution.build_final_partner_report(read_events(spark, data_dir))


def attribution_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each partner's order count and delivery time under event vs. final attribution.

    Shows which partners' metrics depend on the attribution method.
    """
    return attribution.compare_attributions(read_events(spark, data_dir))

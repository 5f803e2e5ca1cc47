"""Full refresh of stored reports from the event log."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastleg.operators.small import create_literal_df
from lastleg.reports import attribution, case_blind, partner, requestor
from lastleg.reports.layout import (
    ATTRIBUTED_LAYOUTS,
    CASE_INSENSITIVE_LAYOUTS,
    LAYOUTS,
    PARTNER_REPORT,
    ReportLayout,
)
from lastleg.reports.store import ReportValidationError, ReportTable, require_valid
from lastleg.sources.tables import CommitMetadata
from lastleg.sources.warehouse import Warehouse

ROW_BUILDERS = {
    LAYOUTS.partner: partner.partner_rows,
    LAYOUTS.requestor: requestor.requestor_rows,
    ATTRIBUTED_LAYOUTS.partner: attribution.final_partner_rows,
    ATTRIBUTED_LAYOUTS.requestor: attribution.attributed_requestor_rows,
    CASE_INSENSITIVE_LAYOUTS.partner: case_blind.partner_rows,
    CASE_INSENSITIVE_LAYOUTS.requestor: case_blind.requestor_rows,
}

_ATTEMPT_SCHEMA = "candidate_rows bigint, violating_rows bigint, published boolean, stored_rows bigint"


class _RefreshResult(NamedTuple):
    candidate_rows: int
    violating_rows: int
    published: bool
    stored_rows: int


def get_layout(name: str) -> ReportLayout:
    layouts = {layout.name: layout for layout in ROW_BUILDERS}
    if name not in layouts:
        raise ValueError(f"there is no report {name}; choose from {', '.join(layouts)}")
    return layouts[name]


def refresh_report(
    warehouse: Warehouse,
    layout: ReportLayout,
    events: DataFrame,
    origin: CommitMetadata = {},
) -> ReportTable:
    """Overwrite the report, quarantining invalid rows and creating the table if needed.

    `origin` identifies the source log, so that later batches can be applied incrementally.
    """
    report = ReportTable(warehouse, layout)
    report.publish(ROW_BUILDERS[layout](events), origin)
    return report


def get_or_build_report(
    warehouse: Warehouse, layout: ReportLayout, events: DataFrame
) -> ReportTable:
    """Return the last published report, building it from `events` only if none exists."""
    report = ReportTable(warehouse, layout)
    return (
        report if report.table.exists() else refresh_report(warehouse, layout, events)
    )


def refresh_report_strict(report: ReportTable, events: DataFrame) -> None:
    """Rebuild a report, or raise `ReportValidationError` and leave it unchanged."""
    layout = report.layout
    if layout == PARTNER_REPORT:
        # Invalid keys can be detected on individual events, so fail fast before aggregating
        # by order.
        keys = events.select(*partner.event_key())
        is_invalid = layout.has_bad_key()
        if not keys.where(is_invalid).isEmpty():
            reason = F.when(is_invalid, F.array_join(layout.broken_key_rules(), ","))
            require_valid(
                layout.name, keys.distinct().withColumn("reject_reason", reason)
            )
    report.publish_strictly(ROW_BUILDERS[layout](events))


def try_refresh_from_logs(report: ReportTable, logs: Sequence[DataFrame]) -> DataFrame:
    """Attempt a strict refresh from each log in order, and return one result row per attempt."""
    attempts = [
        (attempt_no, *_try_refresh(report, log))
        for attempt_no, log in enumerate(logs, start=1)
    ]
    return create_literal_df(
        report.warehouse.spark, attempts, f"attempt_no int, {_ATTEMPT_SCHEMA}"
    )


def try_refresh_reports(reports: Sequence[ReportTable], events: DataFrame) -> DataFrame:
    """Attempt a strict refresh of each report independently, and return one result row each."""
    results = []
    for report in reports:
        previous_rows = report.read().count()
        attempt = _try_refresh(report, events)
        order_count = report.read().agg(F.sum(report.layout.order_total)).first()[0]
        results.append((report.layout.name, previous_rows, *attempt, order_count or 0))
    schema = f"report_name string, previous_rows bigint, {_ATTEMPT_SCHEMA}, stored_orders bigint"
    return create_literal_df(events.sparkSession, results, schema)


def _try_refresh(report: ReportTable, events: DataFrame) -> _RefreshResult:
    try:
        refresh_report_strict(report, events)
    except ReportValidationError as error:
        return _RefreshResult(
            error.candidate_rows, error.violating_rows, False, report.read().count()
        )
    row_count = report.read().count()
    return _RefreshResult(row_count, 0, True, row_count)

"""Scheduler commands. Unlike jobs, these intentionally fail on invalid data."""

from pyspark.sql import DataFrame, SparkSession

from lastleg.reports.refresh import get_layout, refresh_report_strict
from lastleg.reports.store import ReportTable
from lastleg.sources.warehouse import Warehouse
from lastleg.staging.log import INPUT_SOURCE, open_log


def publish_report(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse,
    report: str,
    source: str = INPUT_SOURCE,
) -> DataFrame:
    """Refresh one report atomically and return its row counts.

    If any row is invalid, the published report is left unchanged and the command fails, listing
    the violated rules. `source` is `input`, `staging` or the name of a catalog table.
    """
    table = ReportTable(warehouse, get_layout(report))
    refresh_report_strict(table, open_log(spark, data_dir, source, warehouse))
    return table.row_counts()

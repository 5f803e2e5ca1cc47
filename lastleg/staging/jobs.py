"""Staging jobs over a directory of input tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lastleg.sources.exports import ensure_export_dir
from lastleg.sources.inputs import read_arrivals, read_events
from lastleg.sources.tables import Table
from lastleg.sources.warehouse import Warehouse
from lastleg.staging import quality
from lastleg.staging.intake import IngestionTable
from lastleg.staging.log import StagedLog
from lastleg.staging.milestones import upsert_milestones
from lastleg.staging.repair import repair_keys
from lastleg.staging.spellings import find_variants

LOADED_EXPORTS = "loaded_exports"


def staging_load_csv(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    exports: str | None = None,
) -> DataFrame:
    """Load new CSV exports and return the staging table.

    Malformed lines are quarantined rather than coerced. `exports` is a directory of CSV files;
    if omitted, the exports stored in the input tables are loaded.
    """
    warehouse = warehouse or Warehouse(spark)
    ingestion = IngestionTable(warehouse, LOADED_EXPORTS)
    log = StagedLog(warehouse)
    ingestion.load_new_files(exports or ensure_export_dir(warehouse, data_dir))
    log.take_loads(ingestion)
    return log.events()


def staging_quarantine(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return the malformed lines quarantined by `staging_load_csv`, with file and reason.

    Send them back to the hub for correction. If no load has run yet, one runs first.
    """
    warehouse = warehouse or Warehouse(spark)
    ingestion = IngestionTable(warehouse, LOADED_EXPORTS)
    if not ingestion.lines.exists():
        staging_load_csv(spark, data_dir, warehouse)
    return ingestion.quarantined()


def staging_merge_arrivals(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Initialize the staging table from the event log, merge in new arrivals, and return it.

    The feed replays events, so appending without deduplication would double-count them.
    """
    log = StagedLog(warehouse or Warehouse(spark))
    log.start_from(read_events(spark, data_dir))
    log.merge(read_arrivals(spark, data_dir))
    return log.events("batch_no")


def order_milestones_upsert(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert each arrival batch into the order milestones table and return the table.

    After the first run it needs only the arrivals, not the event log.
    """
    events = read_events(spark, data_dir)
    arrivals = read_arrivals(spark, data_dir)
    return upsert_milestones(warehouse or Warehouse(spark), events, arrivals).read()


def staging_archive_old_orders(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    cutoff: datetime = datetime(2024, 1, 1),
) -> DataFrame:
    """Move old orders from staging to the archive and return monthly counts for both.

    Once an order's last event is before the cutoff, all its events move together, so durations
    stay correct.
    """
    log = StagedLog(warehouse or Warehouse(spark))
    log.start_from(read_events(spark, data_dir))
    log.archive(cutoff)
    return log.contents()


def staging_repair_keys(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write and return a copy of the log with null and over-length ids repaired where possible.

    A missing id can usually be filled from the order's other events, so fewer report rows are
    rejected.
    """
    repaired = repair_keys(read_events(spark, data_dir))
    table = Table(
        spark, (warehouse or Warehouse(spark)).path("repaired_log"), repaired.schema
    )
    table.replace(repaired)
    return table.read()


def staging_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each text column by month: nulls, empty strings, padding, cardinality and mode.

    A jump from one month to the next usually means that an upstream source has changed or broken.
    """
    return quality.profile_columns(read_events(spark, data_dir))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids and statuses that differ from a canonical spelling only in case or accents.

    Each variant splits or drops counts in the exact-match reports until it is fixed upstream.
    """
    return find_variants(read_events(spark, data_dir))


def collapse_resent_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event log with each burst of resent events deduplicated to one row.

    Devices retry within a minute, and the reports would otherwise count every retry.
    """
    return quality.deduplicate_bursts(read_events(spark, data_dir))


def arrival_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the delay between event time and arrival time for each arrival date.

    Use it to decide how long to wait before treating a month's figures as final.
    """
    return quality.compute_daily_lateness(read_arrivals(spark, data_dir))

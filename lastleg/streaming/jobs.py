"""Streaming jobs over a directory of input tables.

Each job processes the files added since its last run on the same warehouse, then returns its
output table. Run it on a schedule, or set `spark.lastleg.streamTrigger` to keep it running.
"""

from pyspark.sql import DataFrame, SparkSession

from lastleg.sources.exports import ensure_export_dir, stream_exports
from lastleg.sources.inputs import read_pin_areas, read_status_transitions, stream_table
from lastleg.sources.warehouse import Warehouse
from lastleg.staging.intake import IngestionTable
from lastleg.staging.log import StagedLog
from lastleg.streaming import alerts, feed, reports
from lastleg.streaming.runner import run_stream


def stream_file_ingest(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    exports: str | None = None,
) -> DataFrame:
    """Watch a directory of CSV exports, load each file once, and count its lines by class.

    Events reach staging as soon as a hub uploads them. `exports` is the directory to watch; if
    omitted, the exports stored in the input tables are loaded.
    """
    warehouse = warehouse or Warehouse(spark)
    name = "streamed_exports"
    ingestion = IngestionTable(warehouse, name)
    log = StagedLog(warehouse)

    def write_batch(lines: DataFrame, batch_id: int) -> None:
        ingestion.load(lines, batch_id)
        log.take_loads(ingestion)

    export_dir = exports or ensure_export_dir(warehouse, data_dir)
    run_stream(stream_exports(spark, export_dir), warehouse, name, write_batch)
    return ingestion.audit()


def stream_partner_status_counts(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Update the partner report's counts from the event stream.

    Counts stay exact between refreshes, regardless of how an order's events are spread over time.
    """
    events = stream_table(spark, data_dir, "delivery_events")
    return reports.track_partner_counts(events, warehouse or Warehouse(spark))


def stream_requestor_rates(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Update requestor volumes and rates from the event stream.

    A rise in cancellations is visible the same day. An order is reassigned to the correct month
    when its pending event arrives late.
    """
    events = stream_table(spark, data_dir, "delivery_events")
    return reports.track_requestor_rates(events, warehouse or Warehouse(spark))


def stream_order_tracker(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Track the current status and partner of each order on the live feed.

    Events arrive out of order, so the latest is chosen by event time rather than arrival time.
    """
    arrivals = stream_table(spark, data_dir, "event_arrivals")
    status_codes = read_status_transitions(spark, data_dir)
    return feed.track_orders(arrivals, status_codes, warehouse or Warehouse(spark))


def stream_acceptance_timeouts(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Alert on offers in the live feed that get no response within ten minutes.

    This lets dispatchers intervene. An alert is retracted if the response was only reported late.
    """
    arrivals = stream_table(spark, data_dir, "event_arrivals")
    return alerts.track_unanswered_offers(arrivals, warehouse or Warehouse(spark))


def stream_district_load_windows(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Count offers, acceptances, drops and deliveries per district in sliding one-hour windows.

    More offers than acceptances indicates that a district is currently short of partners.
    """
    arrivals = stream_table(spark, data_dir, "event_arrivals")
    pin_areas = read_pin_areas(spark, data_dir)
    return feed.track_district_load(arrivals, pin_areas, warehouse or Warehouse(spark))


def stream_dedup_arrivals(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Deduplicate the live feed into a persisted table.

    Downstream consumers can count its rows without checking for duplicates.
    """
    arrivals = stream_table(spark, data_dir, "event_arrivals")
    return feed.store_distinct_events(arrivals, warehouse or Warehouse(spark))

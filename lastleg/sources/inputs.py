"""Read input tables from a data directory using explicit schemas.

Each table is a Parquet file, or a directory of Parquet files, at `<data_dir>/<name>.parquet`.

The lookup tables (areas, status codes and transitions) never get broadcast hints: Spark uses
their file sizes to broadcast them when they are small and shuffles them otherwise.
"""

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from lastleg.schema import EVENT_SCHEMA
from lastleg.sources.files import get_size_bytes

SCHEMAS = {
    "delivery_events": EVENT_SCHEMA,
    "event_arrivals": f"arrival_id bigint, batch_no int, received_at timestamp_ntz, {EVENT_SCHEMA}",
    "event_file_lines": "line_id bigint, file_name string, line_no int, line_text string",
    "pin_areas": (
        "pin_code string, district string, region_name string, area_km2 double, sla_minutes int"
    ),
    "status_codes": "status string, status_no int",
    "status_moves": "from_status string, to_status string",
    "device_events": f"message_id bigint, received_at timestamp_ntz, {EVENT_SCHEMA}",
    "partner_shifts": (
        "shift_id bigint, round_id bigint, partner_id string, on_duty_since timestamp_ntz, "
        "x_m int, y_m int, held_orders int, max_orders int"
    ),
    "dispatch_queue": (
        "request_id bigint, round_id bigint, order_id string, requestor_id string, "
        "pin_code string, pending_at timestamp_ntz, x_m int, y_m int, dropped_by array<string>"
    ),
}

# Cap the micro-batch size when processing a backlog. Raise `maxFileAge` because by default Spark
# skips new files with a modification time over a week old, such as restored or copied files.
STREAM_OPTIONS = {"maxBytesPerTrigger": str(32 * 2**30), "maxFileAge": "36500d"}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream that picks up new files in its directory."""
    # Use a glob so the path can also match a single file, which the file source otherwise rejects.
    pattern = f"{data_dir}/{{{name}.parquet}}"
    return (
        spark.readStream.schema(SCHEMAS[name])
        .options(**STREAM_OPTIONS)
        .parquet(pattern)
    )


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the staging log: one row per reported status change, with no primary key."""
    return read_table(spark, data_dir, "delivery_events")


def get_log_fingerprint(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Hash the staging log's file paths and size into commit metadata for change detection."""
    files = sorted(read_events(spark, data_dir).inputFiles())
    size_bytes = get_size_bytes(spark, f"{data_dir}/delivery_events.parquet")
    return {"log": sha256(repr((files, size_bytes)).encode()).hexdigest()}


def read_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the numbered batches of events received since the staging log was loaded."""
    return read_table(spark, data_dir, "event_arrivals")


def read_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw CSV exports stored as a table with one row per line."""
    return read_table(spark, data_dir, "event_file_lines")


def read_pin_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the serviced PINs with their district, region, area and delivery SLA."""
    return read_table(spark, data_dir, "pin_areas")


def read_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the known statuses, numbered in lifecycle order."""
    return read_table(spark, data_dir, "status_codes")


def read_status_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the allowed status transitions."""
    return read_table(spark, data_dir, "status_moves")

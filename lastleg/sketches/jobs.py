"""Approximate aggregation jobs over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from lastleg.sketches import estimates
from lastleg.sources.inputs import read_events
from lastleg.sources.tables import Table
from lastleg.sources.warehouse import Warehouse


def approx_distinct_orders(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Estimate distinct orders and partners by PIN, by month, by both and overall.

    The underlying sketches are persisted. Unlike distinct counts, they can be merged across groups.
    """
    sketches = estimates.distinct_summaries(read_events(spark, data_dir))
    path = (warehouse or Warehouse(spark)).path("distinct_summaries")
    table = Table(spark, path, sketches.schema)
    table.replace(sketches)
    return estimates.roll_up_summaries(table.read())


def approx_span_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate network-wide duration percentiles in seconds, per span and month.

    This avoids sorting a full month of data to compute three percentiles.
    """
    return estimates.estimate_monthly_span_percentiles(read_events(spark, data_dir))


def approx_frequent_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find (requestor, PIN) pairs with at least 0.05% of all events.

    Detects the log's hot keys in a single pass, without counting every pair.
    """
    return estimates.estimate_frequent_pairs(read_events(spark, data_dir))

"""Demand and supply jobs that read from a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from lastleg.demand import patterns, supply
from lastleg.sources.inputs import read_events, read_pin_areas


def regional_demand_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly orders, requestors and orders per km² from PIN to network level.

    Order density shows where adding partners is most worthwhile.
    """
    return patterns.compute_demand_density(
        read_events(spark, data_dir), read_pin_areas(spark, data_dir)
    )


def demand_by_hour_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order count and mean time to accept per PIN and hour of the week.

    Busy hours with slow acceptance indicate when more partners are needed.
    """
    return patterns.compute_weekly_profile(read_events(spark, data_dir))


def assignment_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of orders waiting for a partner per district and day.

    The number of partners needed depends on the peak backlog rather than the daily total.
    """
    return supply.compute_peak_backlog(
        read_events(spark, data_dir), read_pin_areas(spark, data_dir)
    )


def rolling_active_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active partners per district over rolling 1-, 7- and 28-day windows.

    The differences between the three counts indicate reserve capacity.
    """
    return supply.count_active_partners(
        read_events(spark, data_dir), read_pin_areas(spark, data_dir)
    )

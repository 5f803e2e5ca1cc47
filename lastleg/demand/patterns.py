"""Demand aggregations by location and hour of the week."""

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from lastleg.functions.columns import sum_columns
from lastleg.operators.joins import lookup
from lastleg.plans.orders import order_facts

LOCATION_COLUMNS = ["region_name", "district", "pin_code"]


def compute_demand_density(events: DataFrame, pin_areas: DataFrame) -> DataFrame:
    """Compute monthly orders, requestors and orders per km² by PIN, district, region and overall.

    A location's area includes all of its listed PINs, even those without orders.
    """
    grouped = order_facts(events).groupBy("pin_code", "month_start", "requestor_id")
    order_counts = grouped.agg(F.count("*").alias("order_count")).join(
        pin_areas, "pin_code"
    )
    demand = _group_by_location_levels(order_counts, "month_start").agg(
        *sum_columns("order_count"),
        F.count_distinct("requestor_id").alias("requestor_count")
    )
    areas = _group_by_location_levels(pin_areas).agg(*sum_columns("area_km2"))
    density = F.when(F.col("area_km2") > 0, F.col("order_count") / F.col("area_km2"))
    return lookup(demand, areas, LOCATION_COLUMNS).select(
        _level_name(), *demand.columns, density.alias("orders_per_km2")
    )


def _group_by_location_levels(df: DataFrame, *extra_keys: str) -> GroupedData:
    levels = [
        [*LOCATION_COLUMNS[:depth], *extra_keys]
        for depth in range(len(LOCATION_COLUMNS) + 1)
    ]
    return df.groupingSets(levels, *LOCATION_COLUMNS, *extra_keys)


def _level_name() -> Column:
    return (
        F.when(F.col("pin_code").isNotNull(), "pin")
        .when(F.col("district").isNotNull(), "district")
        .when(F.col("region_name").isNotNull(), "region")
        .otherwise("all")
        .alias("level_name")
    )


def compute_weekly_profile(events: DataFrame) -> DataFrame:
    """Compute order count and mean time to accept per PIN, weekday (Monday = 1) and hour placed."""
    hour_of_week = [
        (F.weekday("placed_at") + 1).alias("weekday_no"),
        F.hour("placed_at").alias("hour_no"),
    ]
    grouped = order_facts(events).groupBy("pin_code", *hour_of_week)
    hourly_stats = grouped.agg(
        F.count("*").alias("order_count"),
        F.avg("accept_minutes").alias("mean_accept_minutes"),
    )
    pin_total = F.sum("order_count").over(Window.partitionBy("pin_code"))
    share = (F.col("order_count") / pin_total).alias("share")
    return hourly_stats.select(
        "pin_code", "weekday_no", "hour_no", "order_count", share, "mean_accept_minutes"
    )

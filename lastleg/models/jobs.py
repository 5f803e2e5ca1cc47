"""Machine learning jobs that read from a directory of input tables."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from lastleg.models.churn import predict_churn_risk
from lastleg.models.forecast import forecast_demand
from lastleg.models.orders import predict_delivery_minutes, predict_outcomes
from lastleg.models.recommendations import recommend_partners
from lastleg.models.segments import segment_requestors
from lastleg.sources.inputs import read_events, read_pin_areas


def delivery_time_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2024, 4, 1)
) -> DataFrame:
    """Return predicted and actual delivery minutes for orders placed at or after the cutoff.

    The model uses only features known at order placement, so it can give the customer an ETA.
    """
    events = read_events(spark, data_dir)
    pin_areas = read_pin_areas(spark, data_dir)
    return predict_delivery_minutes(events, pin_areas, cutoff)


def order_outcome_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2024, 4, 1)
) -> DataFrame:
    """Predict cancellation and failure risk for orders placed at or after the cutoff.

    High-risk orders can then be confirmed before a partner is dispatched.
    """
    return predict_outcomes(
        read_events(spark, data_dir), read_pin_areas(spark, data_dir), cutoff
    )


def requestor_churn_model(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 4, 15)
) -> DataFrame:
    """Predict each active requestor's risk of placing no orders in the 60 days from the cutoff.

    Used to identify requestors to contact before they churn.
    """
    return predict_churn_risk(read_events(spark, data_dir), cutoff)


def requestor_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster requestors into five segments by size, reach and order problems.

    Commercial terms and support can then be set per segment.
    """
    return segment_requestors(read_events(spark, data_dir))


def partner_recommendations(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2024, 4, 1)
) -> DataFrame:
    """For each requestor, recommend the five new partners most likely to deliver for it next.

    Used to expand a merchant's partner pool before its regular couriers leave.
    """
    return recommend_partners(read_events(spark, data_dir), cutoff)


def district_demand_forecast(
    spark: SparkSession, data_dir: str, start: date = date(2024, 5, 6)
) -> DataFrame:
    """Return forecast and actual daily orders per district over a 28-day horizon.

    Used for recruitment and shift planning.
    """
    return forecast_demand(
        read_events(spark, data_dir), read_pin_areas(spark, data_dir), start
    )

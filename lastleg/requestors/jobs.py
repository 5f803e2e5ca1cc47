"""Requestor analytics jobs that read from a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from lastleg.requestors import friction, loyalty, preferences
from lastleg.sources.inputs import read_events, read_status_transitions


def requestor_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each requestor's order count and recent trend for every month since its first.

    Months without orders are zero-filled, so churning merchants stay visible.
    """
    return loyalty.compute_volume_trends(read_events(spark, data_dir))


def requestor_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each monthly requestor cohort that orders in each later month.

    This shows whether newer merchants are retained as long as earlier ones.
    """
    return loyalty.compute_cohort_retention(read_events(spark, data_dir))


def cancellation_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each requestor's cancelled orders by their status before cancellation.

    Cancellations while pending suggest a partner shortage; those at pickup, a merchant issue.
    """
    events = read_events(spark, data_dir)
    status_codes = read_status_transitions(spark, data_dir)
    return friction.count_cancellations_by_stage(events, status_codes)


def failure_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requestor and PIN pairs with failures at least two standard deviations above expected.

    These clusters often have a fixable cause, such as bad addresses.
    """
    return friction.find_high_failure_routes(read_events(spark, data_dir))


def requestor_pickup_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute minutes between partner arrival and pickup, per requestor and month.

    This wait should be attributed to the merchant rather than the partner.
    """
    return friction.compute_pickup_wait_times(read_events(spark, data_dir))


def requestor_partner_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requestor's top three partners by deliveries, with share and lift.

    Lift distinguishes a real preference from a partner with high volume overall.
    """
    return preferences.rank_top_partners(read_events(spark, data_dir))


def requestor_core_pins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requestor's highest-volume PINs that together cover 80% of its orders.

    These are the areas where delivery coverage matters most to that merchant.
    """
    return preferences.find_core_pins(read_events(spark, data_dir))

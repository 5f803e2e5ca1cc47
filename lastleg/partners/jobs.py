"""Partner analytics jobs that read from a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from lastleg.operators.lineage import written
from lastleg.partners import clocks, network, performance, workload
from lastleg.sources.inputs import read_events, read_pin_areas, read_table
from lastleg.sources.tables import Table
from lastleg.sources.warehouse import Warehouse


def partner_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active days and handled, delivered, dropped and failed orders per partner and month.

    Counts distinct orders rather than events, so duplicate events don't distort the metrics.
    """
    return performance.build_monthly_scorecards(read_events(spark, data_dir))


def sla_breach_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute SLA breach rates and excess minutes per partner and month.

    Each order is measured against its own PIN's SLA, which makes areas comparable.
    """
    events = read_events(spark, data_dir)
    areas = read_pin_areas(spark, data_dir)
    return performance.count_sla_breaches(events, areas)


def partner_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three partners with the lowest mean delivery time per PIN and month.

    Partners need at least three orders to qualify, so a single outlier can't rank first.
    """
    return performance.rank_fastest_partners(read_events(spark, data_dir))


def partner_adjusted_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each partner's ride time relative to the baseline of the PINs they serve.

    Unadjusted means would penalize partners who work in large or congested areas.
    """
    return performance.estimate_pace_factors(read_events(spark, data_dir))


def partner_work_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each partner's events, starting a new session after a gap of over an hour.

    The log has no shift data, so sessions serve as a proxy when measuring output per hour.
    """
    return workload.build_work_sessions(read_events(spark, data_dir))


def partner_concurrent_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the other orders a partner was handling concurrently with each order.

    This identifies order stacking, which may explain slow deliveries.
    """
    return workload.count_concurrent_orders(read_events(spark, data_dir))


def substitute_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find partner pairs whose requestor sets have a Jaccard similarity of at least 0.5.

    These partners can substitute for each other with requestors they already serve.
    """
    return network.find_substitute_partners(read_events(spark, data_dir))


def partner_handoff_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank over handoffs, where one partner delivers an order another dropped.

    High scores identify the partners the network depends on most.
    """
    return network.compute_handoff_pagerank(read_events(spark, data_dir))


def partner_clock_offsets(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Estimate each partner's device clock offset and its effect on negative durations.

    Also writes every message to `corrected_messages` with its original and corrected timestamps.
    """
    messages = read_table(spark, data_dir, "device_events")
    offsets = written(clocks.estimate_offsets(messages))
    corrected = clocks.correct_clock_skew(messages, offsets)
    path = (warehouse or Warehouse(spark)).path("corrected_messages")
    table = Table(spark, path, corrected.schema)
    table.replace(corrected)
    return clocks.measure_correction_impact(table.read(), offsets)

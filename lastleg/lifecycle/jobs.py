"""Order lifecycle jobs over a folder of input tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lastleg.functions.events import has_status, is_assigned
from lastleg.lifecycle import conflicts, durations, odds, progress, replay, sequences
from lastleg.plans import events, orders
from lastleg.schema import DELIVERED, MILESTONES, SPANS
from lastleg.sources.inputs import (
    read_events,
    read_status_transitions,
    read_status_moves,
)
from lastleg.sources.tables import Table
from lastleg.sources.warehouse import Warehouse


def scan_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the staging event log with its declared schema."""
    return read_events(spark, data_dir)


def filter_status(
    spark: SparkSession, data_dir: str, status: str = DELIVERED
) -> DataFrame:
    """Return events with the given status."""
    return read_events(spark, data_dir).where(has_status(status))


def filter_assigned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events with an assigned partner."""
    return read_events(spark, data_dir).where(is_assigned())


def attach_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the order's five milestone timestamps to each event."""
    return events.with_milestones(read_events(spark, data_dir))


def window_first_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the first pending timestamp per requestor and order to each event."""
    return events.with_first_pending(read_events(spark, data_dir))


def order_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's five milestone timestamps and event count."""
    return orders.order_milestones(read_events(spark, data_dir))


def order_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each order to a single reporting month.

    Uses the month of the first pending event, falling back to the first event of any status.
    """
    return orders.assign_order_months(read_events(spark, data_dir))


def order_lifecycle_facts(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write and return the order fact table with milestones, durations and outcomes.

    Most order-level queries can use this table instead of rescanning the events.
    """
    facts = orders.order_facts(read_events(spark, data_dir)).select(
        "order_id",
        "requestor_id",
        "pin_code",
        "placed_at",
        *MILESTONES,
        *(span.minutes for span in SPANS),
        "outcome",
        "event_count",
    )
    table = Table(
        spark, (warehouse or Warehouse(spark)).path("order_facts"), facts.schema
    )
    table.replace(facts)
    return table.read()


def next_status_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event with its step number, next status and minutes until the next event.

    Shows how long an order spends in each status.
    """
    status_codes = read_status_transitions(spark, data_dir)
    return sequences.number_steps(read_events(spark, data_dir), status_codes)


def status_transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly frequency and mean duration of each status transition.

    Frequent invalid transitions indicate missing events or a faulty app.
    """
    status_codes = read_status_transitions(spark, data_dir)
    allowed_transitions = read_status_moves(spark, data_dir)
    return sequences.build_transition_matrix(
        read_events(spark, data_dir), status_codes, allowed_transitions
    )


def lifecycle_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct status sequence with its share of orders and mean duration in minutes.

    Shows how many orders follow the happy path and how much time deviations add.
    """
    status_codes = read_status_transitions(spark, data_dir)
    return sequences.compute_path_variants(read_events(spark, data_dir), status_codes)


def assignment_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's continuous partner assignment intervals, with the next partner.

    Provides an audit trail for disputed reassignments.
    """
    status_codes = read_status_transitions(spark, data_dir)
    return sequences.compute_partner_stints(read_events(spark, data_dir), status_codes)


def lifecycle_state_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each order's event sequence against the allowed status transitions.

    The first rejected event marks where the order's history becomes invalid.
    """
    status_codes = read_status_transitions(spark, data_dir)
    allowed_transitions = read_status_moves(spark, data_dir)
    return replay.replay_histories(
        read_events(spark, data_dir), status_codes, allowed_transitions
    )


def order_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders with conflicting events.

    Conflicts are multiple requestors, PINs or delivering partners, two terminal statuses, or
    out-of-order timestamps. These orders need review because they are double-counted or skew means.
    """
    return conflicts.find_conflicts(read_events(spark, data_dir))


def lifecycle_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders that reach each milestone in sequence, per PIN and month.

    The largest drop-off marks the stage where orders, or their events, are lost.
    """
    return progress.build_milestone_funnel(read_events(spark, data_dir))


def open_orders_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = datetime(2024, 6, 1)
) -> DataFrame:
    """Return the orders open at a point in time, with their last event and idle time.

    Lists the orders that need follow-up at month-end close.
    """
    status_codes = read_status_transitions(spark, data_dir)
    return progress.get_open_orders(read_events(spark, data_dir), status_codes, as_of)


def reassignment_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate deliveries, cancellations and delivery time by number of dropping partners.

    Quantifies the impact of a partner dropping an order.
    """
    return progress.compute_drop_impact(read_events(spark, data_dir))


def failed_delivery_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each order with a failed delivery and the delivery or return that resolved it.

    Unresolved orders are parcels that remain unaccounted for.
    """
    return progress.find_failure_resolutions(read_events(spark, data_dir))


def span_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact p50, p90 and p99 of each duration per PIN and month.

    A mean hides the long tail of delays that customers complain about.
    """
    return durations.compute_duration_percentiles(read_events(spark, data_dir))


def slow_delivery_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deliveries whose duration exceeds Q3 + 3 * IQR for their PIN.

    A few outliers can account for a high monthly mean.
    """
    return durations.find_slow_deliveries(read_events(spark, data_dir))


def delivery_time_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the monthly change in mean delivery time into speed and mix effects per PIN.

    The overall mean can rise even when every PIN gets faster, if demand shifts to slower PINs.
    """
    return durations.decompose_mean_changes(read_events(spark, data_dir))


def status_outcome_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability of each terminal status per PIN and current status.

    Identifies the open orders that are most at risk.
    """
    return odds.compute_outcome_probabilities(
        read_events(spark, data_dir), read_status_transitions(spark, data_dir)
    )

"""Outcome probabilities for each order status, modelled as a Markov chain per PIN."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastleg.functions.events import has_status
from lastleg.operators.groups import HeavyKeys
from lastleg.operators.windows import RunningTotal, lead
from lastleg.plans.events import filter_not_null, filter_timeline_events
from lastleg.schema import TERMINAL_STATUSES


def count_transitions(events: DataFrame, status_codes: DataFrame) -> DataFrame:
    """Count transitions between known statuses per PIN, up to each order's first terminal status.

    The last event of an open order is counted with a null `next_status`.
    """
    events_with_pin = filter_not_null(filter_timeline_events(events), "pin_code").drop(
        "requestor_id", "partner_id"
    )
    steps = (
        HeavyKeys.find(events_with_pin, "order_id")
        .split(events_with_pin.join(status_codes, "status"))
        .ordered_by("event_time", "status_no", "status", "pin_code")
        .with_windows(
            next_status=lead("status"),
            endings=RunningTotal(has_status(*TERMINAL_STATUSES)),
        )
    )
    in_progress = steps.rows().where(F.col("endings") == 0)
    return in_progress.groupBy("pin_code", "status", "next_status").agg(
        F.count("*").alias("moves")
    )


def compute_outcome_probabilities(
    events: DataFrame, status_codes: DataFrame, max_steps: int = 20
) -> DataFrame:
    """Compute each outcome's probability within `max_steps` transitions, per PIN and status.

    A PIN's chain has at most one entry per pair of known statuses, so it fits in one row and can be
    iterated without a shuffle per step.
    """
    transitions = F.sort_array(F.collect_list(F.struct("next_status", "moves")))
    state = F.struct(F.sum("moves").alias("move_count"), transitions.alias("exits"))
    chains = (
        count_transitions(events, status_codes)
        .groupBy("pin_code", "status")
        .agg(state.alias("state"))
        .groupBy("pin_code")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("status", "state"))).alias(
                "chain"
            )
        )
    )
    prob_maps = {
        f"p_{status.lower()}": _absorption_probabilities(
            F.col("chain"), status, max_steps
        )
        for status in TERMINAL_STATUSES
    }
    states = chains.withColumns(prob_maps).select(
        "*", F.explode("chain").alias("status", "state")
    )
    prob_columns = [F.col(name)[F.col("status")].alias(name) for name in prob_maps]
    return states.select("pin_code", "status", "state.move_count", *prob_columns)


def _absorption_probabilities(
    chain: Column, terminal_status: str, max_steps: int
) -> Column:
    def update_probs(probs: Column, _: Column) -> Column:
        def add_transition(acc: Column, transition: Column) -> Column:
            status = transition["next_status"]
            next_prob = F.when(status == terminal_status, 1.0).otherwise(
                F.coalesce(probs[status], F.lit(0.0))
            )
            return acc + transition["moves"] * next_prob

        def compute_state_prob(_: Column, state: Column) -> Column:
            return (
                F.aggregate(state["exits"], F.lit(0.0), add_transition)
                / state["move_count"]
            )

        return F.transform_values(chain, compute_state_prob)

    initial_probs = F.create_map().cast("map<string, double>")
    return F.aggregate(F.array_repeat(F.lit(0), max_steps), initial_probs, update_probs)

"""Replay each order's events through a state machine of allowed status transitions.

An order starts with a pending event. After that, an allowed transition is accepted and updates the
state, an event matching the current state counts as a repeat, and any other is rejected and
skipped. Each event is validated against the last *accepted* one, so this needs a fold, not `lag`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastleg.functions.events import stage_sort_keys
from lastleg.lifecycle.sequences import group_order_histories
from lastleg.operators.groups import SLICE
from lastleg.operators.small import collect_bounded
from lastleg.plans.events import filter_timeline_events
from lastleg.schema import PENDING

MAX_TRANSITIONS = 10_000

# Replays from different start states usually converge within this many events.
WARMUP_EVENTS = 64

_COUNT_COLUMNS = ("accepted_events", "repeated_events", "rejected_events")
_EVENT_SCHEMA = "struct<code: int, status: string, event_time: timestamp_ntz>"


class _StateMachine:
    """Allowed transitions between integer-encoded states.

    Code 0 represents both the initial state and any status that is not a valid state.
    """

    def __init__(self, transitions: list[tuple[str, str]]):
        self.names = [None, *sorted({PENDING, *(target for _, target in transitions)})]
        targets = [[] for _ in self.names]
        for source, target in [(None, PENDING), *transitions]:
            if source in self.names:
                targets[self.names.index(source)].append(self.names.index(target))
        self.targets = F.lit(targets)

    def code(self, status: Column) -> Column:
        return F.greatest(
            F.array_position(F.lit(self.names), status) - 1, F.lit(0)
        ).cast("int")

    def replay(self, events: Column, state: Column) -> Column:
        return F.aggregate(events, _initial_result(state), self._step)

    def _step(self, so_far: Column, event: Column) -> Column:
        state = so_far["state"]
        code = event["code"]
        first_rejected = so_far["first_rejected"]
        accepted, repeated, rejected = (so_far[name] for name in _COUNT_COLUMNS)
        is_allowed = F.array_contains(self.targets[state], code)
        is_repeat = (code == state) & (code != 0)
        return (
            F.when(
                is_allowed,
                _replay_result(
                    code, [accepted + 1, repeated, rejected], first_rejected
                ),
            )
            .when(
                is_repeat,
                _replay_result(
                    state, [accepted, repeated + 1, rejected], first_rejected
                ),
            )
            .otherwise(
                _replay_result(
                    state,
                    [accepted, repeated, rejected + 1],
                    F.nvl(first_rejected, event),
                )
            )
        )


def replay_histories(
    events: DataFrame, status_codes: DataFrame, allowed_transitions: DataFrame
) -> DataFrame:
    """Return each order's end state, accepted/repeated/rejected counts and first rejected event."""
    transitions = allowed_transitions.select("from_status", "to_status")
    state_machine = _StateMachine(
        collect_bounded(transitions, "status moves", MAX_TRANSITIONS)
    )
    events = filter_timeline_events(events).select("order_id", "status", "event_time")
    event = F.struct(state_machine.code(F.col("status")), "status", "event_time").cast(
        _EVENT_SCHEMA
    )
    unsliced, slices = group_order_histories(
        events, status_codes, stage_sort_keys()
    ).to_arrays("events", event)
    replays = unsliced.select(
        "order_id", state_machine.replay(F.col("events"), F.lit(0)).alias("replay")
    )
    if slices is not None:
        replays = replays.unionByName(_replay_slices(slices, state_machine))
    return replays.select(
        "order_id",
        F.lit(state_machine.names)[F.col("replay.state")].alias("end_state"),
        *(f"replay.{name}" for name in _COUNT_COLUMNS),
        F.col("replay.first_rejected.status").alias("first_rejected_status"),
        F.col("replay.first_rejected.event_time").alias("first_rejected_at"),
    )


def _replay_slices(slices: DataFrame, state_machine: _StateMachine) -> DataFrame:
    """Replay a skewed order's slices in parallel from every start state, then merge them in order.

    Only a slice's warm-up prefix is actually replayed from every state. The remaining events are
    replayed from the few distinct states reached at the end of the warm-up.
    """
    prefix = F.slice("events", 1, WARMUP_EVENTS)
    suffix = F.slice("events", WARMUP_EVENTS + 1, F.size("events"))
    all_states = F.lit(list(range(len(state_machine.names))))
    reached_states = F.array_distinct("lead_ins.state")
    suffix_results = F.map_from_arrays(
        reached_states,
        F.transform(reached_states, lambda s: state_machine.replay(suffix, s)),
    )
    by_start = F.transform(
        "lead_ins", lambda prefix_result: _extend_replay(prefix_result, F.col("rests"))
    )
    sorted_results = F.sort_array(F.collect_list(F.struct(SLICE, "by_start")))[
        "by_start"
    ]
    return (
        slices.withColumn(
            "lead_ins",
            F.transform(all_states, lambda s: state_machine.replay(prefix, s)),
        )
        .withColumn("rests", suffix_results)
        .withColumn("by_start", by_start)
        .groupBy("order_id")
        .agg(
            F.aggregate(
                sorted_results, _initial_result(F.lit(0)), _extend_replay
            ).alias("replay")
        )
    )


def _replay_result(
    state: Column, counts: list[Column], first_rejected: Column
) -> Column:
    count_fields = [count.alias(name) for name, count in zip(_COUNT_COLUMNS, counts)]
    return F.struct(
        state.alias("state"), *count_fields, first_rejected.alias("first_rejected")
    )


def _initial_result(state: Column) -> Column:
    return _replay_result(
        state,
        [F.lit(0).cast("bigint")] * len(_COUNT_COLUMNS),
        F.lit(None).cast(_EVENT_SCHEMA),
    )


def _extend_replay(so_far: Column, by_start: Column) -> Column:
    """Merge `so_far` with the next segment's result, looked up in `by_start` by current state."""
    next_result = by_start[so_far["state"]]
    first_rejected = F.coalesce(so_far["first_rejected"], next_result["first_rejected"])
    return _replay_result(
        next_result["state"],
        [so_far[n] + next_result[n] for n in _COUNT_COLUMNS],
        first_rejected,
    )

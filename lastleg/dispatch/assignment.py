"""Point-in-time assignment of waiting orders to open partner slots.

Live orders are assigned in three passes, oldest first:

1. Affinity: each district's slots with the lowest expected minutes are reserved for its orders.
   Any pairing of these has the same total cost, so each slot is first offered to the waiting
   requestor that its partner has delivered for most often.
2. District: remaining orders get the best open slots in their district.
3. Region: orders still unassigned get the best open slots in their region.

Stale orders then get any remaining slots, by district and then by region. An order is never
assigned to a partner who previously dropped it.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastleg.dispatch.situation import (
    DispatchPolicy,
    get_available_partners,
    build_open_slots,
    get_unfinished_orders,
)
from lastleg.dispatch.slots import AssignmentState
from lastleg.functions.columns import commonest
from lastleg.functions.times import minutes_between, timestamp_literal
from lastleg.operators.lineage import written
from lastleg.operators.matching import pair_by_position
from lastleg.plans.events import filter_not_null
from lastleg.plans.ties import working_ties

# Orders and slots are packed into structs whose leading fields determine the sort order.
_LOCATION_COLUMNS = ("region_name", "district")
_ORDER_COLUMNS = (
    "is_stale",
    "placed_at",
    "order_id",
    "requestor_id",
    "dropped_by",
    "pin_code",
    *_LOCATION_COLUMNS,
)
_SLOT_COLUMNS = (
    "expected_minutes",
    "partner_id",
    "slot_no",
    "drop_risk",
    *_LOCATION_COLUMNS,
)


def assign_waiting_orders(
    events: DataFrame, pin_areas: DataFrame, as_of: datetime, policy: DispatchPolicy
) -> DataFrame:
    """Return one row per order waiting at `as_of`, with its recommended partner.

    `basis` is `affinity`, `district` or `region`, or `unassigned` if no slot was found or the
    PIN isn't served. `slot_no` is the order's position in the partner's queue.
    """
    history = filter_not_null(events, "order_id").where(
        F.col("event_time") <= timestamp_literal(as_of)
    )
    unfinished = written(get_unfinished_orders(history, as_of, policy))
    waiting = unfinished.where("is_waiting").join(pin_areas, "pin_code", "left")
    orders = waiting.select(F.struct(*_ORDER_COLUMNS).alias("order"))
    partners = get_available_partners(history, pin_areas, as_of, policy)
    slots = build_open_slots(partners, unfinished, policy).select(
        F.struct(*_SLOT_COLUMNS).alias("slot")
    )

    state = AssignmentState(written(orders), written(slots))
    live_orders = state.orders.where(~F.col("order.is_stale"))
    state.fill(
        "affinity",
        *_reserve_by_affinity(live_orders, state.slots, working_ties(history)),
    )
    for is_stale in (False, True):
        for basis, key in (("district", "district"), ("region", "region_name")):
            candidates = state.orders.where(F.col("order.is_stale") == is_stale)
            state.fill(
                basis,
                _select_with_join_key(candidates, key),
                _select_with_join_key(state.slots, key),
            )
    return state.rows().select(
        "order.order_id",
        "order.requestor_id",
        "order.pin_code",
        "order.district",
        minutes_between("order.placed_at", timestamp_literal(as_of)).alias(
            "waited_minutes"
        ),
        "order.is_stale",
        "slot.partner_id",
        "basis",
        "slot.slot_no",
        "slot.expected_minutes",
        "slot.drop_risk",
    )


def _select_with_join_key(df: DataFrame, key: str) -> DataFrame:
    (struct_name,) = df.columns
    return df.select(f"{struct_name}.{key}", struct_name)


def _reserve_by_affinity(
    orders: DataFrame, slots: DataFrame, affinities: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return each district's reserved orders and slots, keying slots by preferred requestor."""
    pairs = pair_by_position(
        _select_with_join_key(orders, "district"),
        _select_with_join_key(slots, "district"),
        ["district"],
    )
    reserved = written(filter_not_null(pairs, "order", "slot"))
    reserved_orders = reserved.select("district", "order.requestor_id", "order")
    reserved_slots = reserved.select("district", "slot.partner_id", "slot")
    preferences = (
        affinities.join(reserved_slots.drop("slot").distinct(), "partner_id")
        .join(reserved_orders, ["district", "requestor_id"], "semi")
        .groupBy("partner_id")
        .agg(commonest("requestor_id", "deliveries").alias("requestor_id"))
    )
    return reserved_orders, written(
        reserved_slots.join(preferences, "partner_id").drop("partner_id")
    )

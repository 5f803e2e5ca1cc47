"""Location-based dispatch that assigns each round's waiting orders to nearby partners.

Orders and open slots are bucketed into grid cells and matched within each cell. Unmatched rows are
retried on coarser grids, offset so that earlier cell boundaries don't keep neighbours apart, and
finally across the whole round. Within a cell, the longest-waiting order is assigned first, to the
least loaded partner.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastleg.dispatch.slots import AssignmentState
from lastleg.functions.columns import nulls_last
from lastleg.functions.events import has_valid_partner_id

GRID_CELL_SIZES_METRES = (1_000, 2_500, 6_000)


def plan_rounds(
    queue: DataFrame,
    shifts: DataFrame,
    cell_sizes_metres: Sequence[int] = GRID_CELL_SIZES_METRES,
) -> DataFrame:
    """Return one row per request with its assigned shift and the `distance_m` to its pickup.

    Partners never exceed `max_orders` or get an order they previously dropped. A request is left
    `unassigned` only if its round has no eligible open slot. `slot_no` is its queue position.
    """
    dropped_by = F.coalesce(F.array_compact("dropped_by"), F.array()).alias(
        "dropped_by"
    )
    location_cols = ["round_id", "x_m", "y_m"]
    order = F.struct(
        *nulls_last("pending_at"), "request_id", "order_id", dropped_by, *location_cols
    )
    available_shifts = shifts.where(
        has_valid_partner_id() & (F.col("held_orders") < F.col("max_orders"))
    )
    slots = available_shifts.withColumn(
        "slot_no", F.explode(F.sequence(F.col("held_orders") + 1, "max_orders"))
    )
    state = AssignmentState(
        queue.select(order.alias("order")),
        slots.select(
            F.struct("slot_no", "shift_id", "partner_id", *location_cols).alias("slot")
        ),
    )
    for cell_size in (*cell_sizes_metres, None):
        basis = "round" if cell_size is None else f"{cell_size} m square"
        state.fill(
            basis,
            _assign_grid_cells(state.orders, cell_size),
            _assign_grid_cells(state.slots, cell_size),
        )
    dx, dy = (
        F.col(f"order.{axis}").cast("double") - F.col(f"slot.{axis}")
        for axis in location_cols[1:]
    )
    return state.rows().select(
        "order.request_id",
        "order.round_id",
        "order.order_id",
        "slot.shift_id",
        "slot.partner_id",
        "slot.slot_no",
        F.hypot(dx, dy).alias("distance_m"),
        "basis",
    )


def _assign_grid_cells(df: DataFrame, cell_size: int | None) -> DataFrame:
    (struct_col,) = map(F.col, df.columns)
    cell_keys = [
        F.floor(struct_col[axis] / cell_size + 1 / 3).alias(axis)
        for axis in ("x_m", "y_m")
        if cell_size
    ]
    return df.select(struct_col["round_id"].alias("round_id"), *cell_keys, struct_col)

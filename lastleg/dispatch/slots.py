"""Multi-pass matching of orders to open partner slots.

An `order` is a struct with a non-null `dropped_by` array; a `slot` is a struct with `partner_id`.
Both are unique, and their leading fields sort the most urgent order and the best slot first.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastleg.operators.joins import join_null_safe
from lastleg.operators.lineage import written
from lastleg.operators.matching import with_row_numbers


def fill_slots(orders: DataFrame, slots: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Match orders to slots with the same join keys until no eligible pair remains.

    The n-th order proposes to the n-th slot, or to the next one whose partner hasn't dropped it.
    Each slot accepts its most urgent proposal. Without drops, one iteration is enough; otherwise
    rejected orders are retried. This avoids a cross join of orders and slots.
    """
    matches = []
    while True:
        ranked_slots = written(with_row_numbers(slots, keys))
        proposals = written(
            _propose_slots(with_row_numbers(orders, keys), ranked_slots, keys)
        )
        candidates = proposals.where("is_due")
        accepted = written(
            candidates.dropna(subset="slot")
            .groupBy("slot")
            .agg(F.min("order").alias("order"))
        )
        matches.append(accepted.select("order", "slot"))
        if accepted.count() == candidates.count():
            return reduce(DataFrame.union, matches)
        orders = (
            proposals.dropna(subset="slot")
            .join(accepted, "order", "anti")
            .select(*keys, "order")
        )
        slots = ranked_slots.join(accepted, "slot", "anti").select(*keys, "slot")


def _propose_slots(
    ranked_orders: DataFrame, ranked_slots: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return each order's proposed `slot`, or null if none is eligible.

    `is_due` is true if the order's rank does not exceed the number of slots in its group.
    """
    partner_slot_counts = ranked_slots.groupBy(*keys, "slot.partner_id").count()
    supply = partner_slot_counts.groupBy(*keys).agg(
        F.sum("count").alias("slots"), F.max("count").alias("most")
    )
    # Searching up to this offset covers all slots, or more than the `dropped_by` partners have.
    max_offset = F.least(F.col("slots") - 1, F.col("most") * F.size("order.dropped_by"))
    probes = (
        join_null_safe(ranked_orders.dropna(subset=list(keys)), supply, keys, "inner")
        .withColumn("is_due", F.col("place") <= F.col("slots"))
        .withColumn("step", F.explode(F.sequence(F.lit(0), max_offset)))
        .withColumn("place", (F.col("place") - 1 + F.col("step")) % F.col("slots") + 1)
    )
    is_eligible = ~F.array_contains("order.dropped_by", F.col("slot.partner_id"))
    proposed_slot = F.min_by("slot", F.when(is_eligible, F.col("step"))).alias("slot")
    return (
        probes.join(ranked_slots, [*keys, "place"])
        .groupBy(*keys, "order", "is_due")
        .agg(proposed_slot)
    )


@dataclass
class AssignmentState:
    """Unassigned orders, open slots and the matches accumulated across passes."""

    orders: DataFrame
    slots: DataFrame
    pairs: tuple[DataFrame, ...] = ()

    def fill(self, basis: str, orders: DataFrame, slots: DataFrame) -> None:
        """Match a subset of the orders and slots, using their other columns as join keys."""
        if orders.isEmpty():
            return
        matches = fill_slots(orders, slots, orders.drop("order").columns)
        self.pairs += (matches.withColumn("basis", F.lit(basis)),)
        self.orders = written(self.orders.join(matches, "order", "anti"))
        self.slots = written(self.slots.join(matches, "slot", "anti"))

    def rows(self) -> DataFrame:
        """Return every order with its `slot` and `basis` (null and `unassigned` if unmatched)."""
        null_slot = F.lit(None).cast(self.slots.schema["slot"].dataType).alias("slot")
        unassigned = self.orders.select(
            "order", null_slot, F.lit("unassigned").alias("basis")
        )
        return reduce(DataFrame.unionByName, self.pairs, unassigned)

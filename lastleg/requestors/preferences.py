"""The most used partners and PINs for each requestor."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastleg.operators.groups import SkewAwareGroups
from lastleg.operators.joins import lookup
from lastleg.operators.lineage import checkpoint
from lastleg.operators.ranking import top_n_per_group
from lastleg.operators.windows import RunningTotal, position
from lastleg.plans.events import filter_not_null
from lastleg.plans.orders import order_facts
from lastleg.plans.ties import working_ties


def rank_top_partners(events: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each requestor's `top_n` partners by delivery count.

    `lift` is the partner's share of the requestor's deliveries divided by its overall share.
    """
    pair_counts = checkpoint(working_ties(events))
    top_partners = top_n_per_group(
        pair_counts, ["requestor_id"], [F.desc("deliveries"), "partner_id"], top_n
    )
    for entity in ("requestor", "partner"):
        totals = pair_counts.groupBy(f"{entity}_id").agg(
            F.sum("deliveries").alias(f"{entity}_total")
        )
        top_partners = lookup(top_partners, totals, [f"{entity}_id"])
    share = F.col("deliveries") / F.col("requestor_total")
    overall_share = (
        F.col("partner_total") / pair_counts.agg(F.sum("deliveries")).scalar()
    )
    return top_partners.select(
        "requestor_id",
        "rank_no",
        "partner_id",
        "deliveries",
        share.alias("share"),
        (share / overall_share).alias("lift"),
    )


def find_core_pins(events: DataFrame, coverage: Fraction = Fraction(4, 5)) -> DataFrame:
    """Return the fewest PINs, ranked by volume, that reach `coverage` of a requestor's orders."""
    orders = filter_not_null(order_facts(events), "requestor_id", "pin_code")
    pin_counts = orders.groupBy("requestor_id", "pin_code").agg(
        F.count("*").alias("order_count")
    )
    count = F.col("order_count")
    running_total = F.col("so_far")
    total = F.col("total")
    ranked = (
        SkewAwareGroups.of(checkpoint(pin_counts), "requestor_id")
        .with_aggregates(total=F.sum(count))
        .ordered_by(-count, "pin_code")
        .with_windows(rank_no=position(), so_far=RunningTotal(count))
        .rows()
    )
    needed_for_coverage = (
        running_total - count
    ) * coverage.denominator < total * coverage.numerator
    return ranked.where(needed_for_coverage).select(
        "requestor_id",
        "pin_code",
        F.col("rank_no").cast("int"),
        count,
        (running_total / total).alias("cumulative_share"),
    )

"""Dispatch pools and dedicated partner matches derived from delivery history."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastleg.operators.components import find_component_roots
from lastleg.operators.joins import lookup
from lastleg.operators.lineage import written
from lastleg.operators.matching import greedy_matching
from lastleg.plans.ties import working_ties


def build_dispatch_pools(
    events: DataFrame, min_deliveries: int = 3, min_share: Fraction = Fraction(1, 10)
) -> DataFrame:
    """Group requestors and partners into pools using connected components over strong edges.

    An edge is strong if it has at least `min_deliveries` deliveries and at least `min_share` of the
    requestor's total. The pool ID is the smallest requestor ID in the pool.
    """
    affinities = written(working_ties(events))
    deliveries = F.col("deliveries")
    totals = affinities.groupBy("requestor_id").agg(F.sum(deliveries).alias("total"))
    is_strong = (deliveries >= min_deliveries) & (
        deliveries * min_share.denominator >= F.col("total") * min_share.numerator
    )
    strong_edges = written(
        lookup(affinities, totals, ["requestor_id"]).where(is_strong)
    )

    # Represent each partner by its smallest requestor ID to reduce the graph to requestors only.
    representatives = strong_edges.groupBy("partner_id").agg(
        F.min("requestor_id").alias("stand_in")
    )
    edges = lookup(strong_edges, representatives, ["partner_id"]).select(
        "requestor_id", "stand_in"
    )
    roots = find_component_roots(edges).toDF("requestor_id", "root")
    pool_edges = lookup(strong_edges, roots, ["requestor_id"]).select(
        F.coalesce("root", "requestor_id").alias("pool_id"),
        F.col("requestor_id").alias("requestor"),
        F.col("partner_id").alias("partner"),
    )
    members = pool_edges.unpivot("pool_id", None, "member_type", "member_id").distinct()
    sizes = members.groupBy("pool_id").agg(
        F.count_if(F.col("member_type") == "requestor").alias("pool_requestors"),
        F.count_if(F.col("member_type") == "partner").alias("pool_partners"),
    )
    return lookup(members, sizes, ["pool_id"]).select(
        "member_type", "member_id", *sizes.columns
    )


def match_dedicated_partners(events: DataFrame) -> DataFrame:
    """Greedily match requestors and partners one-to-one, highest affinity first."""
    return greedy_matching(working_ties(events))

"""Partner network analysis: potential substitutes and observed order handoffs."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastleg.functions.events import any_status, has_status, is_assigned
from lastleg.operators.groups import HeavyKeys
from lastleg.operators.joins import lookup
from lastleg.operators.lineage import written
from lastleg.operators.similarity import find_similar_sets
from lastleg.operators.totals import sum_tables
from lastleg.plans.events import filter_not_null
from lastleg.plans.ties import filter_identified_deliveries
from lastleg.schema import DELIVERED, DROPPED

# Orders whose dropper and deliverer counts both exceed this limit are not expanded into edges.
MAX_FANOUT = 4


def find_substitute_partners(
    events: DataFrame,
    min_similarity: Fraction = Fraction(1, 2),
    min_requestors: int = 5,
) -> DataFrame:
    """Find partner pairs whose requestor sets have Jaccard similarity >= `min_similarity`."""
    partner_requestors = filter_identified_deliveries(events).select(
        F.col("partner_id").alias("set_id"), F.col("requestor_id").alias("item")
    )
    pairs = find_similar_sets(partner_requestors, min_similarity, min_requestors)
    return pairs.toDF("partner_a", "partner_b", "shared_requestors", "similarity")


class HandoffGraph:
    """A directed graph from dropping partners to delivering partners, weighted by order count.

    An order with many droppers and many deliverers, such as a shared placeholder id, would produce
    an edge for every pair. It is stored as a *hub* node instead, which sums its incoming messages
    and forwards the total to each partner on the other side.
    """

    def __init__(self, events: DataFrame):
        outcomes = filter_not_null(events, "order_id").where(
            is_assigned() & has_status(DROPPED, DELIVERED)
        )
        roles = outcomes.groupBy("order_id", "partner_id").agg(
            any_status(DROPPED).alias("dropper"),
            any_status(DELIVERED).alias("deliverer"),
        )
        fanout = F.least("droppers", "deliverers")
        roles = written(
            HeavyKeys.find(outcomes, "order_id")
            .split(roles)
            .with_aggregates(
                droppers=F.count_if("dropper"), deliverers=F.count_if("deliverer")
            )
            .rows()
            .where(fanout > 0)
        )
        low_fanout = roles.where(fanout <= MAX_FANOUT)
        droppers, deliverers = (
            low_fanout.where(role).select("order_id", F.col("partner_id").alias(role))
            for role in ("dropper", "deliverer")
        )
        self.edges = written(
            droppers.join(deliverers, "order_id")
            .where(F.col("dropper") != F.col("deliverer"))
            .groupBy("dropper", "deliverer")
            .agg(F.count("*").alias("weight"))
        )
        hubs = roles.where(fanout > MAX_FANOUT)
        self.hubs = None if hubs.isEmpty() else written(hubs)
        self.partners = roles.select("partner_id").distinct()

    def send(self, amounts: DataFrame, source: str, target: str) -> DataFrame:
        """Propagate each partner's `amount`, times edge weight, from role `source` to `target`.

        The result may have several rows per receiving partner, which callers must sum.
        """
        amounts = amounts.select("partner_id", "amount")
        edge_messages = lookup(
            self.edges, amounts.toDF(source, "amount"), [source]
        ).select(
            F.col(target).alias("partner_id"),
            (F.col("amount") * F.col("weight")).alias("amount"),
        )
        if self.hubs is None:
            return edge_messages
        hub_inputs = lookup(self.hubs.where(source), amounts, ["partner_id"])
        hub_totals = sum_tables([hub_inputs], ["order_id"], ["amount"])
        hub_outputs = lookup(self.hubs.where(target), hub_totals, ["order_id"])
        self_loop_corrections = hub_inputs.where(target).withColumn(
            "amount", -F.col("amount")
        )
        hub_messages = hub_outputs.unionByName(self_loop_corrections).select(
            "partner_id", "amount"
        )
        return edge_messages.unionByName(hub_messages)

    def degrees(self) -> DataFrame:
        """Return each connected partner's weighted out/in-degree (`handed_over`/`taken_over`)."""
        ones = self.partners.withColumn("amount", F.lit(1))
        zero = F.lit(0)
        outgoing = self.send(ones, "deliverer", "dropper").select(
            "partner_id", "amount", zero
        )
        incoming = self.send(ones, "dropper", "deliverer").select(
            "partner_id", zero, "amount"
        )
        measures = ["handed_over", "taken_over"]
        degrees = sum_tables(
            [outgoing.union(incoming).toDF("partner_id", *measures)],
            ["partner_id"],
            measures,
        )
        return degrees.where(F.greatest(*measures) > 0)


def compute_handoff_pagerank(
    events: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank over `HandoffGraph`; partners who deliver orders others drop score highly.

    Scores of dangling nodes (no outgoing handoffs) are redistributed uniformly. Scores sum to 1.
    """
    graph = HandoffGraph(events)
    partners = written(graph.degrees())
    num_partners = max(partners.count(), 1)
    ranks = partners.withColumn("score", F.lit(1 / num_partners))
    measures = ["handed_over", "taken_over", "amount"]
    for _ in range(iterations):
        shares = ranks.withColumn("amount", F.try_divide("score", "handed_over"))
        messages = graph.send(shares, "dropper", "deliverer")
        contributions = partners.withColumn("amount", F.lit(0.0)).unionByName(
            messages, True
        )
        received = written(sum_tables([contributions], ["partner_id"], measures))
        # Rank mass that was not propagated along an edge is redistributed uniformly.
        propagated_mass = received.agg(F.sum("amount")).first()[0] or 0.0
        score = (
            damping * F.col("amount") + (1 - damping * propagated_mass) / num_partners
        )
        ranks = received.select(*partners.columns, score.alias("score"))
    return ranks

"""One-to-one bipartite matching."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastleg.operators.groups import SkewAwareGroups
from lastleg.operators.lineage import written
from lastleg.operators.windows import position

# Number of highest-weight remaining edges to process sequentially in each iteration.
SEQUENTIAL_EDGES = 3_000


def greedy_matching(
    edges: DataFrame, sequential_edges: int = SEQUENTIAL_EDGES
) -> DataFrame:
    """Select edges greedily by descending weight, skipping any with an already matched endpoint.

    `edges` has three non-null columns: left node, right node and weight, with no duplicate pairs.
    Ties are broken by the smaller left node, then the smaller right node.

    An edge that ranks first at both endpoints is always selected, so each iteration selects all
    such edges at once and removes the adjacent ones. This converges quickly except on chains of
    decreasing weights, so the top remaining edges are also processed sequentially, resolving a
    chain thousands of edges at a time. The loop runs until no edges remain.
    """
    columns = edges.columns
    remaining = written(edges.toDF("left", "right", "weight"))
    matches = [remaining.limit(0)]
    while not remaining.isEmpty():
        edge = F.struct((-F.col("weight")).alias("rank"), "left", "right", "weight")
        ranked = remaining.select(edge.alias("edge"))
        selected = _find_mutual_best_edges(ranked).union(
            _match_top_edges(ranked, sequential_edges)
        )
        matched = written(
            selected.distinct().select("edge.left", "edge.right", "edge.weight")
        )
        matches.append(matched)
        for side in ("left", "right"):
            remaining = remaining.join(matched, side, "left_anti")
        remaining = written(remaining)
    return reduce(DataFrame.union, matches).toDF(*columns)


def _find_mutual_best_edges(ranked: DataFrame) -> DataFrame:
    endpoints = F.posexplode(F.array("edge.left", "edge.right")).alias("side", "node")
    best = (
        ranked.select("edge", endpoints)
        .groupBy("side", "node")
        .agg(F.min("edge").alias("edge"))
    )
    return best.groupBy("edge").count().where(F.col("count") == 2).select("edge")


def _match_top_edges(ranked: DataFrame, n: int) -> DataFrame:
    def add_if_unmatched(acc: Column, edge: Column) -> Column:
        left, right = edge["left"], edge["right"]
        has_conflict = F.exists(
            acc, lambda e: (e["left"] == left) | (e["right"] == right)
        )
        return F.when(has_conflict, acc).otherwise(F.array_append(acc, edge))

    sorted_edges = F.sort_array(F.collect_list("edge"))
    empty = F.array().cast(f"array<{ranked.schema['edge'].dataType.simpleString()}>")
    matched = (
        ranked.orderBy("edge")
        .limit(n)
        .agg(F.aggregate(sorted_edges, empty, add_if_unmatched))
    )
    return matched.toDF("taken").select(F.explode("taken").alias("edge"))


def pair_by_position(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Pair the rows of `left` and `right` by row number within each key.

    Each side has the keys and one value column, which is also its sort key. Unmatched rows on the
    longer side are paired with null. This takes two sorts and avoids a cross join.
    """
    pairs = with_row_numbers(left, keys).join(
        with_row_numbers(right, keys), [*keys, "place"], "full"
    )
    return pairs.drop("place")


def with_row_numbers(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add `place`, the 1-based row number within each key, ordered by the only non-key column."""
    (value_col,) = df.drop(*keys).columns
    return (
        SkewAwareGroups.of(df, *keys)
        .ordered_by(value_col)
        .with_windows(place=position())
        .rows()
    )

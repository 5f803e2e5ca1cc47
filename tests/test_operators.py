"""Tests for the generic operators against brute-force reference implementations."""

import math
import random
from fractions import Fraction
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F

from lastleg.operators import joins, similarity
from lastleg.operators.components import find_component_roots
from lastleg.operators.matching import greedy_matching, pair_by_position
from lastleg.operators.ranking import compute_exact_percentiles
from lastleg.operators.small import collect_bounded
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    make_df,
    reference_greedy_matching,
    settings,
)

EDGE_SCHEMA = "a string, b string, weight bigint"


def reference_component_roots(edges):
    components = []
    for edge in map(set, edges):
        overlapping = [component for component in components if component & edge]
        components = [c for c in components if c not in overlapping] + [
            edge.union(*overlapping)
        ]
    return [(node, min(c)) for c in components for node in c if node != min(c)]


def test_connected_components_of_chain_star_and_random_graph(spark):
    rng = random.Random(0)
    chain = list(pairwise(rng.sample(range(300), 300)))
    star = [(1_500, leaf) for leaf in range(1_400, 1_600)]
    sparse = [
        (rng.randrange(2_000, 2_200), rng.randrange(2_000, 2_200)) for _ in range(130)
    ]
    edges = chain + star + sparse + sparse[:20]
    roots_df = find_component_roots(make_df(spark, edges, "a bigint, b bigint"))
    assert_same_rows(roots_df, reference_component_roots(edges))


@pytest.mark.parametrize("sequential_edges", [1, 25])
def test_greedy_matching_handles_tied_weights(spark, sequential_edges):
    rng = random.Random(1)
    pairs = {(f"n{rng.randrange(40)}", f"n{rng.randrange(25)}") for _ in range(150)}
    edges = [(*pair, rng.randrange(1, 4)) for pair in sorted(pairs)]
    matching_df = greedy_matching(make_df(spark, edges, EDGE_SCHEMA), sequential_edges)
    assert_same_rows(matching_df, reference_greedy_matching(edges))


def test_greedy_matching_handles_long_chain_with_decreasing_weights(spark):
    edges = [(f"l{(i + 1) // 2}", f"r{i // 2}", 9_000 - i) for i in range(7_000)]
    assert_same_rows(greedy_matching(make_df(spark, edges, EDGE_SCHEMA)), edges[::2])


def test_pair_by_position_keeps_unmatched_rows_from_both_sides(spark):
    left_df = make_df(
        spark, [("x", 2), ("x", 1), ("y", 5), (None, 6)], "key string, a int"
    )
    right_df = make_df(
        spark, [("x", 7), ("y", 9), ("y", 8), (None, 3)], "key string, b int"
    )
    assert_same_rows(
        pair_by_position(left_df, right_df, ["key"]).drop("key"),
        [(1, 7), (2, None), (5, 8), (None, 9), (6, None), (None, 3)],
    )


@pytest.mark.parametrize("threshold", [Fraction(1, 3), Fraction(1, 2), Fraction(4, 5)])
def test_finds_all_pairs_meeting_jaccard_threshold(
    spark, split_early, monkeypatch, threshold
):
    monkeypatch.setattr(similarity, "BLOCK_SIZE", 7)
    rng = random.Random(2)
    sets = {
        f"s{i:02}": {0, *rng.sample(range(14), rng.randrange(1, 10))} for i in range(70)
    }
    sets |= {"wide": set(range(150)), "wider": set(range(170))}
    expected = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations([name for name in sets if len(sets[name]) >= 3], 2)
        if len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    ]
    members = [(name, item) for name, items in sets.items() for item in items]
    df = make_df(spark, members * 2, "set_id string, item int")
    assert_same_rows(similarity.find_similar_sets(df, threshold, min_size=3), expected)


def test_percentiles_use_nearest_rank(spark):
    rng = random.Random(3)
    groups = {
        n: sorted(rng.randrange(-5, 30) for _ in range(n))
        for n in (1, 2, 10, 99, 100, 101)
    }
    percentiles = {"p25": 25, "p50": 50, "p99": 99}
    df = make_df(
        spark, [(n, v) for n, values in groups.items() for v in values], "n int, v int"
    )
    assert_same_rows(
        compute_exact_percentiles(df, ["n"], "v", percentiles),
        [
            (n, n, *(values[math.ceil(n * p / 100) - 1] for p in percentiles.values()))
            for n, values in groups.items()
        ],
    )


def test_lookup_uses_skew_join_when_broadcast_is_disabled(spark):
    df = spark.range(60_000).withColumn("key", F.expr("if(id % 3 > 0, 0, id)"))
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, skew_join_conf):
        joined_df = joins.lookup(df, df.groupBy("key").count(), ["key"])
        assert "skew=true" in get_executed_plan(joined_df)


def test_prefilter_keeps_all_matches_with_few_false_positives_and_no_shuffle(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "FILTER_WORDS", 420)
    df = spark.range(100_000).select(F.expr("nullif(id, 100)").alias("key"))
    keys_df = df.where("key % 100 = 0 OR key IS NULL")
    filtered_df = joins.prefilter_by_keys(df, keys_df, ["key"])
    assert set(keys_df.collect()) < set(filtered_df.collect())
    assert filtered_df.count() - keys_df.count() < 0.003 * df.count()
    assert "hashpartitioning(key" not in get_executed_plan(filtered_df)


def test_collect_bounded_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="at most 3 numbers"):
        collect_bounded(spark.range(4), "numbers", max_rows=3)

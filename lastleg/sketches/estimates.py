"""Approximate distinct counts, percentiles and frequent pairs with known error bounds."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastleg.functions.columns import sum_columns
from lastleg.functions.events import event_count, is_assigned
from lastleg.functions.times import month_start, seconds_between
from lastleg.lifecycle.durations import unpivot_spans
from lastleg.plans.events import filter_not_null, filter_timeline_events
from lastleg.plans.orders import get_placed_orders

# 2**14 registers: at most 16 KB per sketch, and a standard error of 0.8%.
HLL_BITS = 14

# Per-partition sketches are merged into this many intermediate groups before the final merge.
MERGE_GROUPS = 256


def distinct_summaries(events: DataFrame) -> DataFrame:
    """Return exact event counts and order and partner HyperLogLog sketches per PIN and month."""
    valid_events = filter_not_null(filter_timeline_events(events), "pin_code")
    # Hash the IDs because the sketch ignores empty strings, which are valid order IDs.
    partner_hash = F.when(is_assigned(), F.xxhash64("partner_id"))
    return valid_events.groupBy("pin_code", month_start("event_time")).agg(
        event_count(),
        F.hll_sketch_agg(F.xxhash64("order_id"), HLL_BITS).alias("orders"),
        F.hll_sketch_agg(partner_hash, HLL_BITS).alias("partners"),
    )


def roll_up_summaries(sketches: DataFrame) -> DataFrame:
    """Merge sketches into estimates at the `pin_month`, `pin`, `month` and `all` levels."""
    level_name = F.lit(["pin_month", "pin", "month", "all"])[
        F.grouping_id().cast("int")
    ]
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"approx_{name}")
        for name in ("orders", "partners")
    ]
    cube = sketches.cube("pin_code", "month_start")
    merged = cube.agg(
        *sum_columns("event_count"), *estimates, level_name.alias("level_name")
    )
    return merged.select("level_name", *merged.columns[:-1])


def estimate_monthly_span_percentiles(
    events: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate network-wide p50, p90 and p99 durations in seconds, per span and month.

    Each estimate is an observed duration whose rank is off by at most `rank_error` of the orders.
    """
    orders = get_placed_orders(events).select("*", month_start("placed_at"))
    spans = unpivot_spans(orders, ["month_start"], seconds_between)
    percentiles = (50, 90, 99)
    estimates = F.percentile_approx(
        F.col("duration").cast("double"),
        [p / 100 for p in percentiles],
        math.ceil(1 / rank_error),
    )
    return spans.groupBy("month_start", "span_name").agg(
        F.count("*").alias("order_count"),
        *(
            estimates[i].alias(f"p{percentile}_seconds")
            for i, percentile in enumerate(percentiles)
        ),
    )


def estimate_frequent_pairs(
    events: DataFrame,
    min_share: Fraction = Fraction(5, 10_000),
    max_error: Fraction = Fraction(1, 10_000),
) -> DataFrame:
    """Find (requestor, PIN) pairs with at least `min_share` of all events in a single pass.

    Each task maintains one fixed-size Misra-Gries sketch. Counts are never underestimated, so no
    frequent pair is missed, and are overestimated by at most `max_error` of all events.
    """
    max_items_tracked = F.lit(math.ceil(3.5 / max_error))
    max_pairs = F.lit(math.ceil(1 / (min_share - max_error)))
    # The sketch takes a single string, so encode the pair with the requestor ID length as a prefix.
    encoded_pair = F.concat_ws(
        ":", F.length("requestor_id"), F.concat("requestor_id", "pin_code")
    )
    partial_sketch = F.call_function(
        "approx_top_k_accumulate", F.col("pair"), max_items_tracked
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("summary"), max_items_tracked
    )
    # Group by a constant so that empty input yields no rows; merging zero sketches would fail.
    sketch_df = (
        filter_not_null(events, "requestor_id", "pin_code")
        .select(
            encoded_pair.alias("pair"),
            (F.spark_partition_id() % MERGE_GROUPS).alias("merge_group"),
        )
        .groupBy("merge_group")
        .agg(partial_sketch.alias("summary"), F.count("*").alias("total_events"))
        .groupBy(F.lit("all"))
        .agg(merged_sketch.alias("summary"), *sum_columns("total_events"))
    )
    top_pairs = F.call_function("approx_top_k_estimate", F.col("summary"), max_pairs)
    count = F.col("count")
    total = F.col("total_events")
    candidates = sketch_df.select(F.inline(top_pairs), total)
    parts = F.split("item", ":", 2)
    requestor_id_length = parts[0].cast("int")
    pair_text = parts[1]
    return candidates.where(
        count * min_share.denominator >= total * min_share.numerator
    ).select(
        F.left(pair_text, requestor_id_length).alias("requestor_id"),
        F.substr(pair_text, requestor_id_length + 1).alias("pin_code"),
        count.alias("approx_events"),
        total,
    )

"""An exact self-join of sets on Jaccard similarity.

Uses the prefix and positional filters from Xiao, Wang, Lin and Yu, "Efficient Similarity Joins
for Near Duplicate Detection" (2008). With items sorted by ascending frequency, two similar sets
must share an item in their prefixes. An item found in nearly all sets sorts last and generates no
candidate pairs. Sets are kept as one row per member, so no set has to fit in a single task.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastleg.operators.groups import HeavyKeys
from lastleg.operators.joins import lookup
from lastleg.operators.lineage import written
from lastleg.operators.windows import position

# Sets that share an item are compared in blocks of approximately this size.
BLOCK_SIZE = 2_000


def find_similar_sets(
    members: DataFrame, threshold: Fraction, min_size: int = 1
) -> DataFrame:
    """Return all pairs of sets with a Jaccard similarity of at least `threshold`.

    `members` has the non-null columns `set_id` and `item`. Sets under `min_size` are ignored.
    Returns `set_a` < `set_b`, `shared` and `similarity`.
    """
    members = written(members.select("set_id", "item").distinct())
    frequencies = members.groupBy("item").agg(F.count("*").alias("frequency"))
    ranked = written(
        HeavyKeys.find(members, "set_id")
        .split(lookup(members, frequencies, ["item"]))
        .with_aggregates(size=F.count("*"))
        .where(F.col("size") >= min_size)
        .ordered_by("frequency", "item")
        .with_windows(position=position())
        .rows()
    )
    small_items = ranked.select(F.col("set_id").alias("small_id"), "item")
    large_items = ranked.select(F.col("set_id").alias("large_id"), "item")
    pairs = (
        _spread(_candidates(ranked, threshold), "small_id", "large_id")
        .join(small_items, "small_id")
        .join(large_items, ["large_id", "item"])
        .groupBy("small_id", "large_id", "sizes")
        .agg(F.count("*").alias("shared"))
    )
    overlap = F.col("shared")
    size_sum = F.col("sizes")
    return pairs.where(_meets_jaccard_threshold(overlap, size_sum, threshold)).select(
        F.least("small_id", "large_id").alias("set_a"),
        F.greatest("small_id", "large_id").alias("set_b"),
        overlap,
        (overlap / (size_sum - overlap)).alias("similarity"),
    )


def _spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all shuffle partitions before an expensive join on a small input."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def _meets_jaccard_threshold(
    overlap: Column, size_sum: Column, threshold: Fraction
) -> Column:
    return overlap * threshold.denominator >= (size_sum - overlap) * threshold.numerator


def _candidates(ranked: DataFrame, threshold: Fraction) -> DataFrame:
    """Return pairs that share an item with enough items remaining to reach the threshold."""
    size = F.col("size")
    suffix_len = size - F.col("position") + 1
    num_blocks = F.ceil(F.col("frequency") / BLOCK_SIZE)

    def select_prefix(side: str, in_prefix: Column, block: Column) -> DataFrame:
        return ranked.where(in_prefix).select(
            "item",
            block.alias("block"),
            F.col("set_id").alias(f"{side}_id"),
            size.alias(f"{side}_size"),
            suffix_len.alias(f"{side}_left"),
        )

    # In the best case, the smaller set matches a set of equal size and the larger set matches a
    # subset of itself.
    all_blocks = F.explode(F.sequence(F.lit(0), num_blocks - 1))
    small = select_prefix(
        "small", _meets_jaccard_threshold(suffix_len, 2 * size, threshold), all_blocks
    )
    hash_block = F.pmod(F.xxhash64("set_id"), num_blocks)
    large = select_prefix(
        "large",
        _meets_jaccard_threshold(suffix_len, size + suffix_len, threshold),
        hash_block,
    )
    size_sum = F.col("small_size") + F.col("large_size")
    return (
        _spread(small, "item", "block")
        .join(_spread(large, "item", "block"), ["item", "block"])
        .where(F.struct("small_size", "small_id") < F.struct("large_size", "large_id"))
        .where(
            _meets_jaccard_threshold(
                F.least("small_left", "large_left"), size_sum, threshold
            )
        )
        .select("small_id", "large_id", size_sum.alias("sizes"))
        .distinct()
    )

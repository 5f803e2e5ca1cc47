"""Tests that skewed groups are split and produce the same results as a standard window."""

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lastleg.operators.groups import SLICE, SkewAwareGroups, HeavyKeys
from lastleg.operators.windows import RunningTotal, lead, position, lag
from tests.support import assert_same_rows, make_df, to_sorted_rows


@pytest.fixture
def rows(spark):
    rng = random.Random(0)
    keys = ["hot"] * 400 + [None] * 300 + [f"k{rng.randrange(40)}" for _ in range(300)]
    rng.shuffle(keys)
    labels = [None, "a", "b"]
    records = [
        (key, i, rng.choice(labels), rng.randrange(-3, 4)) for i, key in enumerate(keys)
    ]
    return make_df(
        spark, records, "key string, seq bigint, label string, amount bigint"
    )


def test_small_groups_are_not_split(rows):
    assert SkewAwareGroups.of(rows, "key").heavy is None


def test_heavy_keys_include_null(rows, split_early):
    assert to_sorted_rows(HeavyKeys.find(rows, "key").values) == [("hot",), (None,)]


def test_default_sampling_detects_key_with_one_third_of_rows(spark):
    keys_df = spark.range(600_000).select(
        F.when(F.col("id") % 3 > 0, F.col("id")).alias("key")
    )
    assert to_sorted_rows(HeavyKeys.find(keys_df, "key").values) == [(None,)]


def test_aggregates_match_standard_window(rows, split_early):
    aggregates = {"total": F.sum("amount"), "label": F.max("label")}
    expected_df = rows.withColumns(
        {name: agg.over(Window.partitionBy("key")) for name, agg in aggregates.items()}
    )
    assert_same_rows(
        SkewAwareGroups.of(rows, "key").with_aggregates(**aggregates).rows(),
        expected_df,
    )


def test_ordered_functions_match_standard_window(rows, split_early):
    window = Window.partitionBy("key").orderBy("seq")
    functions = [F.lag("label"), F.lead("label"), F.row_number(), F.sum("amount")]
    ordered_groups = SkewAwareGroups.of(rows, "key").ordered_by("seq")
    windowed = ordered_groups.with_windows(before=lag("label"), after=lead("label"))
    windowed = windowed.with_windows(position=position(), so_far=RunningTotal("amount"))
    assert_same_rows(
        windowed.rows(), rows.select("*", *(f.over(window) for f in functions))
    )


def test_duplicate_rows_are_split_across_partitions_with_unique_row_numbers(
    spark, split_early
):
    duplicates_df = make_df(spark, [("hot", 1)] * 2_000, "key string, seq bigint")
    ordered_groups = SkewAwareGroups.of(duplicates_df, "key").ordered_by("seq")
    numbered_df = ordered_groups.with_windows(position=position()).rows()
    numbered_rows = numbered_df.withColumn("task", F.spark_partition_id()).collect()
    assert max(Counter(row.task for row in numbered_rows).values()) < 100
    assert sorted(row.position for row in numbered_rows) == list(range(1, 2_001))


def test_slice_arrays_concatenate_to_full_sorted_group(rows, split_early):
    _, slices_df = (
        SkewAwareGroups.of(rows, "key").ordered_by("seq").to_arrays("seqs", "seq")
    )
    slice_rows = slices_df.where("key = 'hot'").orderBy(SLICE).collect()
    expected = sorted(row.seq for row in rows.where("key = 'hot'").collect())
    assert [seq for row in slice_rows for seq in row.seqs] == expected

"""Skew-aware window functions.

A window processes each group in a single task, which stalls a job when one key holds much of the
data, e.g. a placeholder order id, a shared fleet account or a device stuck resending. This module
detects such heavy keys by sampling. All other (light) groups, usually every group, use a regular
window. Heavy groups produce the same results without being shuffled into one task:

* whole-group aggregates are computed by partial aggregation and broadcast back;
* ordered functions run in range-partitioned slices, and one summary row per slice carries
  lag/lead values and running totals across slice boundaries.

Sampling only affects a group's execution path, never the result. Regardless of table size, no
light group or slice is much larger than `ALWAYS_HEAVY_ROWS`. Heavy keys and slice summaries are
broadcast only up to `MAX_BROADCAST_ROWS`; larger ones rely on Spark's skew join handling.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lastleg.functions.columns import ColumnOrName, as_column
from lastleg.operators.joins import join_null_safe
from lastleg.operators.lineage import checkpoint, written
from lastleg.operators.windows import WindowFunction

# A group is heavy if it would fill half of an average shuffle partition, or has more rows than
# `ALWAYS_HEAVY_ROWS`. The setting is the minimum group size that is worth splitting.
HEAVY_ROWS_SETTING = "spark.lastleg.heavyGroupRows"
DEFAULT_HEAVY_ROWS = 50_000
ALWAYS_HEAVY_ROWS = 500_000
MAX_BROADCAST_ROWS = 500_000

# Target sample size and slice count for a group right at the heavy threshold.
SAMPLED_ROWS_PER_HEAVY_GROUP = 100
SLICES_PER_HEAVY_GROUP = 4

SLICE = "_slice"


@dataclass(frozen=True)
class HeavyKeys:
    """Skewed keys whose groups are too large for one task; `values` is None if there are none.

    `total_rows` is the estimated row count across all groups, including light ones.
    """

    keys: tuple[str, ...]
    values: DataFrame | None = None
    slices: int = 0
    total_rows: float = 0

    @classmethod
    def find(cls, df: DataFrame, *keys: str) -> HeavyKeys:
        """Detect heavy keys with a small job over a sample of the key columns."""
        conf = df.sparkSession.conf
        num_partitions = int(conf.get("spark.sql.shuffle.partitions"))
        min_rows = int(conf.get(HEAVY_ROWS_SETTING, str(DEFAULT_HEAVY_ROWS)))
        fraction = min(1.0, SAMPLED_ROWS_PER_HEAVY_GROUP / min_rows)
        sample = df.select(*keys).sample(fraction=fraction, seed=0)
        sizes = (
            sample.groupBy(*keys)
            .agg((F.count("*") / fraction).alias("_size"))
            .persist()
        )
        try:
            total_rows, max_size = (
                sizes.agg(F.sum("_size"), F.max("_size")).fillna(0).first()
            )
            threshold = max(
                min_rows, min(total_rows / (2 * num_partitions), ALWAYS_HEAVY_ROWS)
            )
            if max_size <= threshold:
                return cls(keys, total_rows=total_rows)
            heavy = checkpoint(sizes.where(F.col("_size") > threshold))
        finally:
            sizes.unpersist()
        heavy_row_count = heavy.agg(F.sum("_size")).first()[0]
        num_slices = math.ceil(
            heavy_row_count / max(min_rows, threshold / SLICES_PER_HEAVY_GROUP)
        )
        return cls(keys, heavy.select(*keys), num_slices, total_rows)

    def split(self, df: DataFrame, costly: bool = False) -> SkewAwareGroups:
        """Split the DataFrame passed to `find`, or one derived from it, into light and heavy rows.

        If `costly` is set and heavy keys exist, `df` is materialized to avoid recomputing it.
        """
        if self.values is None:
            return SkewAwareGroups(self.keys, df, None, 0)
        df = written(df) if costly else df
        heavy_keys = _broadcast_if_small(self.values, self.slices)
        light = join_null_safe(df, heavy_keys, self.keys, "left_anti")
        heavy = join_null_safe(df, heavy_keys, self.keys, "left_semi")
        return SkewAwareGroups(self.keys, light, heavy, self.slices)


@dataclass(frozen=True)
class SkewAwareGroups:
    """Rows grouped by key, with any heavy groups in a separate DataFrame."""

    keys: tuple[str, ...]
    light: DataFrame
    heavy: DataFrame | None
    slices: int

    @staticmethod
    def of(df: DataFrame, *keys: str) -> SkewAwareGroups:
        """Detect heavy keys and split `df`; use `HeavyKeys` if it is expensive to compute."""
        return HeavyKeys.find(df, *keys).split(df)

    def rows(self) -> DataFrame:
        return self.light if self.heavy is None else self.light.unionByName(self.heavy)

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> SkewAwareGroups:
        """Apply a per-group transformation, such as a filter or a finer-grained aggregation."""
        heavy = None if self.heavy is None else func(self.heavy)
        return replace(self, light=func(self.light), heavy=heavy)

    def where(self, condition: Column) -> SkewAwareGroups:
        return self.transform(lambda df: df.where(condition))

    def with_aggregates(self, **aggregates: Column) -> SkewAwareGroups:
        """Add whole-group aggregates as columns on every row."""
        window = Window.partitionBy(*self.keys)
        light = self.light.withColumns(
            {name: a.over(window) for name, a in aggregates.items()}
        )
        if self.heavy is None:
            return replace(self, light=light)
        totals = checkpoint(
            self.heavy.groupBy(*self.keys).agg(*_alias_columns(aggregates))
        )
        heavy = join_null_safe(
            self.heavy.drop(*aggregates),
            _broadcast_if_small(totals, self.slices),
            self.keys,
            "inner",
        )
        return replace(self, light=light, heavy=heavy)

    def ordered_by(self, *sort_keys: ColumnOrName) -> OrderedGroups:
        """Sort each group ascending by plain expressions. Tie order is nondeterministic."""
        order = {f"_order_{i}": as_column(key) for i, key in enumerate(sort_keys)}
        groups = self.transform(lambda df: df.withColumns(order))
        if groups.heavy is not None:
            # The row id lets identical rows be split across slices. Row ids and range boundaries
            # could change on a task retry, so both are checkpointed.
            row_id = F.monotonically_increasing_id()
            numbered = checkpoint(groups.heavy.withColumn("_row", row_id))
            partitioned = numbered.repartitionByRange(
                self.slices, *self.keys, *order, "_row"
            )
            sliced = checkpoint(partitioned.withColumn(SLICE, F.spark_partition_id()))
            groups = replace(groups, heavy=sliced)
        return OrderedGroups(groups, tuple(order))


@dataclass(frozen=True)
class OrderedGroups:
    """Groups with a sort order. Chained calls share one shuffle and one sort."""

    groups: SkewAwareGroups
    order: tuple[str, ...]
    is_spread: bool = False

    def unordered(self) -> SkewAwareGroups:
        """Return the groups without the helper columns used for sorting."""
        return self.groups.transform(lambda df: df.drop(*self.order, "_row", SLICE))

    def rows(self) -> DataFrame:
        return self.unordered().rows()

    def where(self, condition: Column) -> OrderedGroups:
        """Filter rows, checkpointing heavy groups so later summaries don't recompute windows."""
        filtered = self.groups.where(condition)
        if filtered.heavy is not None:
            filtered = replace(filtered, heavy=checkpoint(filtered.heavy))
        return OrderedGroups(filtered, self.order)

    def with_columns(self, **columns: Column) -> OrderedGroups:
        return replace(
            self, groups=self.groups.transform(lambda df: df.withColumns(columns))
        )

    def with_windows(self, **functions: WindowFunction) -> OrderedGroups:
        """Add a column for each window function."""
        keys, heavy = self.groups.keys, self.groups.heavy
        window = Window.partitionBy(*keys).orderBy(*self.order)
        light = self.groups.light.withColumns(
            {n: f.in_group(window) for n, f in functions.items()}
        )
        if heavy is not None:
            carries = _broadcast_if_small(self._carries(functions), self.groups.slices)
            slice_window = Window.partitionBy(*keys, SLICE).orderBy(*self.order, "_row")
            columns = {
                n: f.in_slice(slice_window, F.col("_carry")[n])
                for n, f in functions.items()
            }
            with_carry = join_null_safe(
                self._spread(), carries, [*keys, SLICE], "inner"
            )
            heavy = with_carry.withColumns(columns).drop("_carry")
        return replace(
            self, groups=replace(self.groups, light=light, heavy=heavy), is_spread=True
        )

    def to_arrays(
        self, name: str, value: ColumnOrName, *aggregates: Column
    ) -> tuple[DataFrame, DataFrame | None]:
        """Collect `value` into ordered arrays, one per light group and one per heavy `SLICE`."""
        items = F.sort_array(
            F.collect_list(F.struct(*self.order, as_column(value).alias("value")))
        )
        keys = self.groups.keys
        columns = [items["value"].alias(name), *aggregates]
        light_arrays = self.groups.light.groupBy(*keys).agg(*columns)
        if self.groups.heavy is None:
            return light_arrays, None
        return light_arrays, self._spread().groupBy(*keys, SLICE).agg(*columns)

    def _carries(self, functions: dict[str, WindowFunction]) -> DataFrame:
        """Return one row per slice with each function's carry from the group's other slices."""
        keys = self.groups.keys
        order = F.struct(*self.order, "_row")
        summaries = {
            name: function.summary(order) for name, function in functions.items()
        }
        window = Window.partitionBy(*keys).orderBy(SLICE)
        carry = F.struct(
            *_alias_columns(
                {n: f.carry(F.col(n), window) for n, f in functions.items()}
            )
        )
        slices = self.groups.heavy.groupBy(*keys, SLICE).agg(*_alias_columns(summaries))
        return checkpoint(slices.select(*keys, SLICE, carry.alias("_carry")))

    def _spread(self) -> DataFrame:
        """Repartition the heavy rows into one partition per slice.

        Adaptive execution would otherwise coalesce slices whose duplicate rows compress well.
        """
        heavy = self.groups.heavy
        return (
            heavy
            if self.is_spread
            else heavy.repartitionById(self.groups.slices, SLICE)
        )


def _broadcast_if_small(summaries: DataFrame, num_slices: int) -> DataFrame:
    """Add a broadcast hint if the estimated row count is within `MAX_BROADCAST_ROWS`.

    Every heavy key fills a slice, so there are fewer than `2 * num_slices` (key, slice) pairs.
    """
    return F.broadcast(summaries) if 2 * num_slices <= MAX_BROADCAST_ROWS else summaries


def _alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]

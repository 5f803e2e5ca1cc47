"""Window functions that can also be computed in slices of a group; see `operators.groups`.

Each implements four methods: `in_group` evaluates it over a whole group, `summary` aggregates a
slice, `carry` derives the state a slice needs from the other slices' summaries, and `in_slice`
evaluates it within a slice using that carry.
"""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from lastleg.functions.columns import ColumnOrName, as_column


class OffsetValue:
    """A value from the previous (`step` -1) or next (`step` 1) row; null if there is none."""

    def __init__(self, value: ColumnOrName, step: int):
        self.value = as_column(value)
        self.step = step
        # Wrap in a struct to distinguish a null value from a missing row.
        self.boxed = F.struct(self.value.alias("value"))

    def in_group(self, window: WindowSpec) -> Column:
        return F.lead(self.value, self.step).over(window)

    def summary(self, sort_key: Column) -> Column:
        return (F.min_by if self.step > 0 else F.max_by)(self.boxed, sort_key)

    def carry(self, summary: Column, summary_window: WindowSpec) -> Column:
        return F.lead(summary, self.step).over(summary_window)

    def in_slice(self, window: WindowSpec, carry: Column) -> Column:
        return F.coalesce(F.lead(self.boxed, self.step).over(window), carry)["value"]


class RunningTotal:
    """The cumulative sum of a non-null integer or boolean column, including the current row."""

    def __init__(self, amount: ColumnOrName):
        self.total = F.sum(as_column(amount).cast("bigint"))

    def in_group(self, window: WindowSpec) -> Column:
        return self.total.over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )

    def summary(self, sort_key: Column) -> Column:
        return self.total

    def carry(self, summary: Column, summary_window: WindowSpec) -> Column:
        return F.sum(summary).over(summary_window) - summary

    def in_slice(self, window: WindowSpec, carry: Column) -> Column:
        return self.in_group(window) + carry


WindowFunction = OffsetValue | RunningTotal


def lag(value: ColumnOrName) -> OffsetValue:
    return OffsetValue(value, -1)


def lead(value: ColumnOrName) -> OffsetValue:
    return OffsetValue(value, 1)


def position() -> RunningTotal:
    """Return a window function for the 1-based row number within a group."""
    return RunningTotal(F.lit(1))

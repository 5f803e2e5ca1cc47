"""Detect runs of related consecutive rows within a group (gaps and islands), such as sessions.

Unlike `session_window`, these operators don't require all rows of a key to be in one task.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from lastleg.operators.groups import OrderedGroups
from lastleg.operators.windows import RunningTotal, lead, position, lag

# Takes a column's values in two consecutive rows and returns whether they are in the same run.
RunPredicate = Callable[[Column, Column], Column]


def within_gap(max_gap: timedelta) -> RunPredicate:
    """Return a predicate that checks whether consecutive timestamps are at most `max_gap` apart."""
    return lambda previous, current: current - previous <= F.lit(max_gap)


def number_runs(
    groups: OrderedGroups, column: str, is_same_run: RunPredicate
) -> OrderedGroups:
    """Add `run_no`, the 1-based run number within each group."""
    is_first = ~is_same_run(F.col("_previous"), F.col(column)).eqNullSafe(True)
    with_previous = groups.with_windows(_previous=lag(column))
    return with_previous.with_windows(run_no=RunningTotal(is_first))


def collapse_runs(
    groups: OrderedGroups, column: str, is_same_run: RunPredicate, **last_row_cols: str
) -> OrderedGroups:
    """Keep each run's first row, with `run_length` and the given columns of its last row.

    `next_value` is the column's value in the row after the run, or null for a group's last run.
    Using only the boundary rows of each run is much cheaper than aggregating when most are short.
    """
    value = F.col(column)
    is_first = ~is_same_run(F.col("_previous"), value).eqNullSafe(True)
    is_last = ~is_same_run(value, F.col("_next")).eqNullSafe(True)
    sources = {**last_row_cols, "next_value": "_next", "_last_place": "_place"}
    boundaries = (
        groups.with_windows(
            _previous=lag(column), _next=lead(column), _place=position()
        )
        .where(is_first | is_last)
        .with_windows(**{name: lead(src) for name, src in sources.items()})
    )
    last_values = {
        name: F.when(is_last, F.col(src)).otherwise(F.col(name))
        for name, src in sources.items()
    }
    length = F.col("_last_place") - F.col("_place") + 1
    return (
        boundaries.where(is_first)
        .with_columns(**last_values)
        .with_columns(run_length=length)
    )

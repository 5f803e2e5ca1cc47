"""Helpers for column aliases and sort keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def nulls_last(*names: str) -> list[Column]:
    """Return sort keys that order each column ascending with nulls last.

    Unlike `asc_nulls_last`, these are plain expressions, so they also work inside a struct. This
    lets `min(struct(...))` find a group's first row by partial aggregation, without a window.
    """
    keys = []
    for name in names:
        keys += [F.col(name).isNull().alias(f"{name}_is_null"), F.col(name)]
    return keys


def matching_labels(**conditions: Column) -> Column:
    """Return an array with the names of the conditions that are true."""
    labels = [F.when(condition, label) for label, condition in conditions.items()]
    return F.array_compact(F.array(*labels))


def sum_columns(*names: str) -> list[Column]:
    """Return a `sum` aggregate for each column, aliased to the original name."""
    return [F.expr(f"sum(`{name}`) AS `{name}`") for name in names]


def min_columns(*names: str) -> list[Column]:
    """Return a `min` aggregate for each column, aliased to the original name."""
    return [F.expr(f"min(`{name}`) AS `{name}`") for name in names]


def commonest(
    value_col: str, count_col: str, condition: Column | None = None
) -> Column:
    """Return the mode of pre-counted values, breaking ties by smallest value with nulls last."""
    sort_key = F.struct(-F.col(count_col), *nulls_last(value_col))
    return F.min(sort_key if condition is None else F.when(condition, sort_key))[
        value_col
    ]

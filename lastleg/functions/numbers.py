"""Ratios computed in decimal arithmetic for exact half-up rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lastleg.functions.columns import ColumnOrName, as_column


def _ratio(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Divide two integers and round to 4 decimal places. A zero divisor yields null."""
    dtype = "decimal(19,0)"
    return F.round(
        F.try_divide(as_column(dividend).cast(dtype), as_column(divisor).cast(dtype)), 4
    )


def percentage(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return `part` as a percentage of `total`, rounded to 2 decimal places.

    For example, 23 of 160 gives 14.38, whereas doubles would give 14.37.
    """
    return (_ratio(part, total) * 100).cast("decimal(5,2)")


def reported_mean(total: ColumnOrName, count: ColumnOrName) -> Column:
    """Compute a mean with report rounding: to 4 decimal places and then to 2, so 51/101 is 0.51.

    The result is null if there are no values or if it overflows the column's eight integer digits.
    In minutes that is 190 years, which only a faulty clock can produce. Stored reports use the
    count to distinguish the two cases and quarantine rows that overflow.
    """
    return _ratio(total, count).try_cast("decimal(10,2)")

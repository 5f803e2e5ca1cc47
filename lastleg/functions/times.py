"""Date and time arithmetic on timezone-naive timestamps.

Event times have no time zone. `timestamp_diff` and `date_trunc` are avoided because they would
interpret them in the session time zone and shift values near daylight saving time transitions.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from lastleg.functions.columns import ColumnOrName, as_column


def timestamp_literal(value: date | datetime) -> Column:
    """Return a `timestamp_ntz` literal. Dates are converted to midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return `end - start` in whole minutes, truncated toward zero, or null if either is null."""
    return (as_column(end) - as_column(start)).cast("interval minute").cast("bigint")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return `end - start` in seconds, as a decimal with microsecond precision."""
    return (as_column(end) - as_column(start)).cast("decimal(20,6)")


def period_number(time: ColumnOrName, duration: timedelta) -> Column:
    """Return the index of the tumbling window containing `time`. `duration` is in whole seconds."""
    return F.floor(
        seconds_between(timestamp_literal(date(1970, 1, 1)), time)
        / int(duration.total_seconds())
    )


def period_start(index: Column, duration: timedelta) -> Column:
    """Return the start time of the tumbling window with the given `period_number` index."""
    return timestamp_literal(date(1970, 1, 1)) + F.lit(duration) * index


def calendar_day(time: ColumnOrName) -> Column:
    return as_column(time).cast("date")


def month_start(time: ColumnOrName) -> Column:
    """Truncate `time` to the first day of its month, aliased as `month_start`."""
    return F.trunc(calendar_day(time), "month").alias("month_start")


def month_and_year(time: ColumnOrName) -> list[Column]:
    """Return the integer month and year columns that identify a month in the reports."""
    return [F.month(time).alias("month_of_order"), F.year(time).alias("year_of_order")]


def months_apart(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the calendar month boundaries between two dates."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)

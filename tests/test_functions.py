"""Edge cases for rounding and timestamp arithmetic."""

from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest

from lastleg.functions.numbers import percentage, reported_mean
from lastleg.functions.times import (
    minutes_between,
    timestamp_literal,
    month_start,
    period_number,
)
from tests.support import NOON, make_df, settings


def round_half_up(value: Decimal, places: str) -> Decimal:
    return value.quantize(Decimal(places), ROUND_HALF_UP)


def evaluate(spark, column):
    return spark.range(1).select(column).first()[0]


def test_ratios_match_decimal_arithmetic(spark):
    pairs = [
        (numerator, denominator)
        for denominator in range(1, 202)
        for numerator in range(-denominator, denominator + 1)
    ]
    ratios_df = make_df(spark, pairs, "part bigint, whole bigint").select(
        "*", percentage("part", "whole"), reported_mean("part", "whole")
    )
    for numerator, denominator, percent, mean in ratios_df.collect():
        exact_ratio = Decimal(numerator) / denominator
        assert percent == round_half_up(exact_ratio * 100, "0.01")
        assert mean == round_half_up(round_half_up(exact_ratio, "0.0001"), "0.01")


@pytest.mark.parametrize(
    "total, count, mean",
    [
        (51, 101, "0.51"),
        (201, 200, "1.01"),
        (-1, 8, "-0.13"),
        (1, 0, None),
        (10**9, 1, None),
    ],
)
def test_reported_mean(spark, total, count, mean):
    df = make_df(spark, [(total, count)], "total bigint, count bigint")
    assert df.select(reported_mean("total", "count")).first()[0] == (
        mean and Decimal(mean)
    )


@pytest.mark.parametrize(
    "seconds, minutes", [(20, 0), (59.999999, 0), (60, 1), (-59, 0), (-90, -1)]
)
def test_minutes_are_truncated_toward_zero(spark, seconds, minutes):
    end = timestamp_literal(NOON + timedelta(seconds=seconds))
    assert evaluate(spark, minutes_between(timestamp_literal(NOON), end)) == minutes


def test_time_functions_ignore_session_time_zone(spark):
    start = timestamp_literal(datetime(2024, 3, 31, 1, 30))
    end = timestamp_literal(datetime(2024, 3, 31, 2, 30))
    with settings(spark, {"spark.sql.session.timeZone": "Europe/Berlin"}):
        assert evaluate(spark, minutes_between(start, end)) == 60
        last_minute = timestamp_literal(datetime(2024, 3, 31, 23, 59))
        assert evaluate(spark, month_start(last_minute)) == date(2024, 3, 1)


def test_periods_have_equal_length_before_and_after_epoch(spark):
    def get_period(microseconds):
        timestamp = datetime(1970, 1, 1) + timedelta(microseconds=microseconds)
        return evaluate(
            spark, period_number(timestamp_literal(timestamp), timedelta(minutes=10))
        )

    assert [get_period(t) for t in (-1, 0, 599_999_999, 600_000_000)] == [-1, 0, 0, 1]

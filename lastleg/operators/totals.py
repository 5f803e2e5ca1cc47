"""Arithmetic on aggregate tables with one row per key and additive measures."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from lastleg.functions.columns import sum_columns


def sum_tables(
    dfs: Sequence[DataFrame], keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Union the DataFrames and sum `measures` by key."""
    combined = reduce(
        DataFrame.unionByName, (df.select(*keys, *measures) for df in dfs)
    )
    return combined.groupBy(*keys).agg(*sum_columns(*measures))

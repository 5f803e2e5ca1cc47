"""Top-N rows and exact percentiles per group."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lastleg.functions.columns import ColumnOrName


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the first `n` rows of each group, numbered in `rank_no`.

    Spark applies the limit both before and after the shuffle, so each map task emits at most
    `n` rows per group, regardless of group size.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank_no", rank).where(F.col("rank_no") <= n)


def compute_exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percents: Mapping[str, int]
) -> DataFrame:
    """Compute `value_count` and nearest-rank percentiles, at rank ceil(n * p / 100), per group.

    Intended for non-null, low-cardinality values such as whole minutes. Values are counted first,
    so the window runs over a histogram whose size is independent of the row count.
    """
    histogram = df.groupBy(*keys, value_col).agg(F.count("*").alias("_count"))
    window = Window.partitionBy(*keys).orderBy(value_col)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative = histogram.withColumns(
        {
            "_reached": F.sum("_count").over(window),
            "_total": F.sum("_count").over(full_window),
        }
    )
    percentiles = [
        F.min(
            F.when(F.col("_reached") * 100 >= F.col("_total") * p, F.col(value_col))
        ).alias(name)
        for name, p in percents.items()
    ]
    return cumulative.groupBy(*keys).agg(
        F.sum("_count").alias("value_count"), *percentiles
    )

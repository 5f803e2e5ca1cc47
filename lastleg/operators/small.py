"""Move small tables, such as lists of batches or months, between Spark and the Python driver."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

MAX_ROWS = 200_000


def collect_bounded(
    df: DataFrame, description: str, max_rows: int = MAX_ROWS
) -> list[Row]:
    """Collect all rows, raising `ValueError` instead of truncating if `max_rows` is exceeded."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"expected at most {max_rows} {description}")
    return rows


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from literal rows without starting Python workers."""
    structs = F.array(*(F.struct(*map(F.lit, row)) for row in rows))
    return spark.range(0, 1, 1, 1).select(
        F.inline(structs.cast(f"array<struct<{schema}>>"))
    )

"""Detect the first occurrence of a value in a stream."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_occurrences(
    stream: DataFrame,
    keys: Sequence[str] | None = None,
    aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Count each distinct row or key as `sightings`, setting `is_new` in its first micro-batch.

    `dropDuplicates` would shuffle every duplicate to one task; an aggregation shuffles one row per
    map task. In a stream, `current_timestamp` is the micro-batch time and is stable across retries.
    """
    grouped = stream.withColumn("_batch_time", F.current_timestamp()).groupBy(
        *keys or stream.columns
    )
    is_new = F.min("_batch_time") == F.max("_batch_time")
    return grouped.agg(
        F.count("*").alias("sightings"), is_new.alias("is_new"), *aggregates
    )

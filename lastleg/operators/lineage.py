"""Materialize DataFrames in shared storage to truncate lineage and survive executor loss."""

from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from lastleg.operators.memory import trim_native_memory
from lastleg.sources.files import new_scratch_path, get_shared_dir


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint `df` in the shared directory."""
    spark = df.sparkSession
    shared_dir = get_shared_dir(spark)
    if urlparse(shared_dir).path not in (spark.sparkContext.getCheckpointDir() or ""):
        spark.sparkContext.setCheckpointDir(shared_dir)
    return df.checkpoint()


def written(df: DataFrame, read_with: SparkSession | None = None) -> DataFrame:
    """Write `df` to the shared directory as Parquet and read it back.

    This costs slightly more than a checkpoint, but gives Spark accurate size statistics and allows
    column pruning. A checkpoint inherits its plan's size estimate, which iterative self-joins
    inflate.

    `read_with` reads the result in another session, e.g. to leave a micro-batch session, where
    adaptive execution is disabled.
    """
    path = new_scratch_path(df.sparkSession)
    df.write.parquet(path)
    trim_native_memory(df.sparkSession)
    return (read_with or df.sparkSession).read.schema(df.schema).parquet(path)

"""Helpers for reading corpus tables and building document row keys."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROW_KEY_SCHEMA = "row_key struct<doc_id: bigint, content: bigint>"


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the `documents`, `labels`, `benchmark` or `pages` table with all its columns."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def doc_id() -> Column:
    return F.col("doc_id").cast("bigint").alias("doc_id")


def row_key(*content_cols: str) -> Column:
    """Return a composite key that distinguishes rows with null or duplicate ids by `content_cols`."""
    return F.struct(doc_id(), F.xxhash64(*content_cols).alias("content"))


def filter_rows(
    docs: DataFrame, join_key: Column, keys_df: DataFrame, how: str
) -> DataFrame:
    """Return the documents whose `join_key` is (`semi`) or isn't (`anti`) in `keys_df.row_key`."""
    distinct_keys = keys_df.select(F.col("row_key").alias("listed_key")).distinct()
    # As in `lookup`, null-safe equality lets Spark split a heavily skewed key.
    return docs.join(
        distinct_keys, join_key.eqNullSafe(distinct_keys["listed_key"]), how
    )


def is_held_out(folds: int, fold: int) -> Column:
    """Return whether a document is in the holdout fold. Null ids are never held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False)
    )

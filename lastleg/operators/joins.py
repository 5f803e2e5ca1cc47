"""Joins on nullable or skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTER_WORDS = 2**22


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on `keys` using null-safe equality. Right and full joins are not supported."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def lookup(df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join `lookup_df`, which must have one row per key, using null-safe equality.

    Spark broadcasts `lookup_df` if it is small at runtime. Otherwise adaptive execution splits
    skewed partitions of `df`, but only if both sides come directly from a shuffle, which an
    aggregate already partitioned by the keys does not. Null-safe keys are partitioned differently,
    so the small side is reshuffled and the skew join optimization always applies.
    """
    return join_null_safe(df, lookup_df, keys, "left")


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prefilter a large table, without shuffling it, using a Bloom filter built from `keys_df`.

    Callers must tolerate false positives: some other keys also pass, each with all its rows. The
    filter is stored as a table of at most `FILTER_WORDS` 64-bit words, which bounds the broadcast
    size regardless of the number of keys. The false positive rate is about 0.2% for ten million
    keys and about 9% for fifty million.
    """
    return split_by_keys(df, keys_df, keys)[0]


def split_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into possible matches (see `prefilter_by_keys`) and definite non-matches."""
    key_hash = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
    word_index = F.expr(f"pmod({key_hash}, {FILTER_WORDS})")
    bits = [
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (40, 46, 52, 58)
    ]
    mask = F.expr(" | ".join(bits))
    words = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_match = (word_index == F.col("_word")) & (
        mask.bitwiseAND(F.col("_bits")) == mask
    )
    bloom = F.broadcast(words)
    return df.join(bloom, might_match, "left_semi"), df.join(
        bloom, might_match, "left_anti"
    )

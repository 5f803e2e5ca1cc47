"""Downweight exact and near duplicates so that each group counts as roughly one text.

Each distinct text gets a MinHash signature over its word shingles. The median number of texts
sharing each MinHash value estimates the size of its near-duplicate group, and its weight is the
inverse of that size. The median is robust to common lines and quotations. Only hashes are counted,
so no pairwise comparison is needed.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastleg.llm.arrays import (
    mix64,
    offsets_to_text_indices,
    normalize_words,
    find_run_starts,
    split_words,
)
from lastleg.llm.tasks import Columns, map_slices
from lastleg.operators.joins import join_null_safe, lookup, prefilter_by_keys
from lastleg.operators.lineage import written

# The weight of a text with no duplicates. Integer weights keep sums independent of row order.
FULL_WEIGHT = 2**20

_SHINGLE_WORDS = 5
_NUM_MINHASHES = 9


def text_key() -> Column:
    """Return a hash key shared by rows with the same text and language."""
    return F.xxhash64("row_key.content", "language").alias("text_key")


def compute_duplicate_weights(texts: DataFrame) -> DataFrame:
    """Return `text_key`, `n_rows` and the rows' combined `weight` for each text with duplicates.

    `texts` has `row_key`, `language` and `text`. Texts absent from the result have `FULL_WEIGHT`.
    """
    schema = "text_key bigint, picks array<bigint>"
    signatures = written(
        map_slices(
            texts.select(text_key(), "language", "text"), _compute_minhashes, schema
        )
        .groupBy("text_key")
        .agg(F.first("picks").alias("picks"), F.count("*").alias("n_rows"))
    )
    minhashes = signatures.select("text_key", F.explode("picks").alias("pick"))
    shared_hashes = minhashes.groupBy("pick").count().where("count > 1")
    median = F.get(
        F.sort_array(F.collect_list("count"), asc=False), _NUM_MINHASHES // 2
    )
    counts_by_text = join_null_safe(
        minhashes, shared_hashes, ["pick"], "inner"
    ).groupBy("text_key")
    weight = F.ceil(FULL_WEIGHT / F.coalesce("n_similar", F.lit(1))).alias("weight")
    return (
        lookup(signatures, counts_by_text.agg(median.alias("n_similar")), ["text_key"])
        .where("n_rows > 1 OR n_similar > 1")
        .select("text_key", "n_rows", weight)
    )


def apply_duplicate_weights(texts: DataFrame, weights: DataFrame) -> DataFrame:
    """Return `language`, `text` and `weight` rows that sum to `compute_duplicate_weights` per text.

    Every row gets `FULL_WEIGHT`, and one correction row per duplicated text subtracts the excess.
    This avoids shuffling texts that have no duplicates.
    """
    keyed = texts.select(text_key(), "language", "text")
    duplicates = (
        prefilter_by_keys(keyed, weights, ["text_key"])
        .distinct()
        .join(weights, "text_key")
    )
    excess = FULL_WEIGHT * F.col("n_rows") - F.col("weight")
    base_rows = texts.select(
        "language", "text", F.lit(FULL_WEIGHT).cast("bigint").alias("weight")
    )
    return base_rows.union(duplicates.select("language", "text", -excess))


def _compute_minhashes(batch: pa.RecordBatch) -> Columns:
    """Compute `_NUM_MINHASHES` MinHash values per text, or null if it is shorter than a shingle."""
    words = normalize_words(split_words(batch["text"]))
    hashes = words.hashes()
    text_indices = offsets_to_text_indices(words.offsets)
    starts = np.flatnonzero(
        np.arange(len(text_indices)) + _SHINGLE_WORDS <= words.offsets[text_indices + 1]
    )
    shingles = batch["language"].to_numpy()[text_indices[starts]]
    for pos in range(_SHINGLE_WORDS):
        shingles = mix64(shingles + hashes[starts + pos])
    text_starts = find_run_starts(text_indices[starts])
    signatures = [None] * len(batch)
    minhashes = [
        np.minimum.reduceat(mix64(shingles + seed), text_starts)
        for seed in range(_NUM_MINHASHES)
    ]
    for text_idx, signature in zip(
        text_indices[starts[text_starts]], np.column_stack(minhashes)
    ):
        signatures[text_idx] = signature
    return {"text_key": batch["text_key"], "picks": signatures}

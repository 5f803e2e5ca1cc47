"""Per-language byte n-gram models with interpolated modified Kneser-Ney smoothing, fit in Spark.

See Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language Modeling" (1998).
The model is not pruned. Unlike words, bytes need no vocabulary or whitespace tokenisation, and one
text affects their counts so little that the model can score its own training data. Heavily
duplicated texts would be memorised, so texts can be weighted.

The model is a table of hashed keys and values: the discounted probability of each n-gram and the
back-off weight of each context. The most frequent entries are broadcast as two sorted arrays, up to
a size limit. Only the remaining n-grams are looked up with a join, and since they are rare, there
are no hot keys. The texts themselves are never shuffled.
"""

from collections.abc import Callable, Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lastleg.llm.arrays import (
    encode_byte_ngrams,
    factorize,
    mix64,
    sum_by_text,
    to_byte_arrays,
)
from lastleg.llm.copies import FULL_WEIGHT
from lastleg.llm.corpus import ROW_KEY_SCHEMA
from lastleg.llm.tasks import Columns, arrow_schema, map_slices
from lastleg.operators.joins import lookup
from lastleg.operators.lineage import written

# Each entry takes 12 bytes in memory, which caps the broadcast at 48 MB.
MAX_BROADCAST_ENTRIES = 2**22
BLOCK_BYTES = 2**23

_DISCOUNTED_COUNTS = (1, 2, 3)


class KneserNeyModel(NamedTuple):
    """A fitted model whose `entries` have `key`, `value` and `frequency` (log2 of occurrences)."""

    entries: DataFrame
    order: int


def _iter_ngrams_by_language(batch: pa.RecordBatch, order: int) -> Iterator[tuple]:
    """Yield the language code, row indices, n-grams and text offsets for each language."""
    codes = batch["language"].to_numpy()
    for language in np.unique(codes):
        rows = np.flatnonzero(codes == language)
        data, offsets = to_byte_arrays(batch["text"].take(rows))
        yield language, rows, encode_byte_ngrams(data, offsets, order), offsets


def _ngram_keys(
    language: np.ndarray, order: np.ndarray | int, ngrams: np.ndarray
) -> np.ndarray:
    """Hash n-grams to lookup keys. Pass a negated `order` to hash contexts."""
    return mix64(mix64(ngrams + (order << 56)) + language)


def fit_ngram_model(
    texts: DataFrame, order: int = 5, weight_col: str | None = None
) -> KneserNeyModel:
    """Fit a model on `text` for each `language`, which must be a non-null bigint.

    `weight_col` names a bigint column in which `FULL_WEIGHT` counts a text once. Weighted counts
    are rounded, with a minimum of 1, so every observed n-gram stays in the model.
    """
    if not 1 <= order <= 7:
        raise ValueError("the order must be from 1 to 7")
    weighted = texts.withColumn(
        "weight", F.col(weight_col) if weight_col else F.lit(FULL_WEIGHT)
    )
    counts = written(
        _compute_adjusted_counts(written(_count_ngrams(weighted, order)), order)
    )
    group_cols = ["language", "order"]
    count = F.col("count")
    discounts = counts.groupBy(*group_cols).agg(_discounts(count).alias("discounts"))
    discount = F.element_at("discounts", F.least(count, F.lit(3)).cast("int"))
    # At most 256 n-grams share a context, so window partitions stay small.
    context_window = Window.partitionBy(*group_cols, F.shiftright("gram", 8))
    context_total = F.sum(count).over(context_window)
    is_first = F.col("gram") == F.min("gram").over(context_window)
    weights = lookup(counts, discounts, group_cols).withColumns(
        {
            "mass": (count - discount) / context_total,
            "backoff": F.when(
                is_first, F.sum(discount).over(context_window) / context_total
            ),
            "context_uses": F.sum("uses").over(context_window),
        }
    )
    unpivot = "stack(2, order, gram, mass, uses, -order, shiftright(gram, 8), backoff, context_uses)"
    values = weights.selectExpr(
        "language", f"{unpivot} AS (order, gram, value, uses)"
    ).dropna()

    def hash_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = _ngram_keys(
                *(batch[name].to_numpy() for name in (*group_cols, "gram"))
            )
            yield batch.select(["value", "frequency"]).add_column(
                0, "key", pa.array(keys)
            )

    entries = values.selectExpr(
        *group_cols, "gram", "float(value) AS value", "int(log2(uses)) AS frequency"
    ).mapInArrow(hash_keys, "key bigint, value float, frequency int")
    return KneserNeyModel(written(entries.sortWithinPartitions("key")), order)


def _count_ngrams(texts: DataFrame, order: int) -> DataFrame:
    def count_batch(batch: pa.RecordBatch) -> Columns:
        chunks = []
        weights = batch["weight"].to_numpy().astype(np.int64)
        for language, rows, ngrams, offsets in _iter_ngrams_by_language(batch, order):
            ids, distinct = factorize(ngrams)
            counts = np.zeros(len(distinct), np.int64)
            np.add.at(counts, ids, np.repeat(weights[rows], np.diff(offsets)))
            chunks.append((np.full(len(distinct), language), distinct, counts))
        return dict(
            zip(("language", "gram", "count"), map(np.concatenate, zip(*chunks)))
        )

    schema = "language bigint, gram bigint, count bigint"
    partial_counts = map_slices(
        texts.select("language", "text", "weight"), count_batch, schema
    )
    total = F.greatest(F.floor(F.sum("count") / FULL_WEIGHT + 0.5), F.lit(1))
    return partial_counts.groupBy("language", "gram").agg(total.alias("count"))


def _compute_adjusted_counts(raw_counts: DataFrame, order: int) -> DataFrame:
    """Return n-gram occurrences (`uses`) and `count`, a continuation count at lower orders."""
    lower_orders = F.explode(F.lit(list(range(1, order))).cast("array<bigint>"))
    suffix_template = "gram & (shiftleft(1L, int(8 * ({}))) - 1) AS gram"
    continuations = (
        raw_counts.withColumn("order", lower_orders)
        .groupBy("language", "order", F.expr(suffix_template.format("order + 1")))
        .agg(F.sum("count").alias("uses"))
        .groupBy("language", "order", F.expr(suffix_template.format("order")))
        .agg(F.count("*").alias("count"), F.sum("uses").alias("uses"))
    )
    highest_order = raw_counts.withColumns(
        {"order": F.lit(order), "uses": F.col("count")}
    )
    return continuations.unionByName(highest_order)


def _discounts(count: Column) -> Column:
    """Estimate discounts for counts of 1, 2 and 3+, or half the count if rare n-grams are few."""
    count_of_counts = {k: F.count_if(count == k) for k in (1, 2, 3, 4)}
    scale = F.try_divide(
        count_of_counts[1], count_of_counts[1] + 2 * count_of_counts[2]
    )

    def estimate_discount(k: int) -> Column:
        estimate = k - (k + 1) * scale * F.try_divide(
            count_of_counts[k + 1], count_of_counts[k]
        )
        return F.when((estimate > 0) & (estimate < k), estimate).otherwise(k / 2)

    return F.array(*map(estimate_discount, _DISCOUNTED_COUNTS))


class SortedArrays(NamedTuple):
    """An in-memory lookup table for a full or partial model."""

    keys: np.ndarray
    values: np.ndarray
    is_whole: bool

    @classmethod
    def of(cls, entries: DataFrame, is_whole: bool) -> "SortedArrays":
        keys, values = (
            column.to_numpy()
            for column in entries.select("key", "value").toArrow().columns
        )
        sort_idx = np.argsort(keys)
        # Append a maximum-value sentinel to keep binary search results in bounds.
        return cls(
            np.append(keys[sort_idx], 2**63 - 1),
            np.pad(values[sort_idx], (0, 1)),
            is_whole,
        )

    def get(self, query_keys: np.ndarray, default: float) -> np.ndarray:
        """Look up values. Missing keys give `default`, or NaN (unknown) if the model is partial."""
        # Search in sorted order for cache locality.
        sort_idx = np.argsort(query_keys)
        positions = np.empty_like(sort_idx)
        positions[sort_idx] = np.searchsorted(self.keys, query_keys[sort_idx])
        fill_value = np.float64(default if self.is_whole else np.nan)
        return np.where(
            self.keys[positions] == query_keys, self.values[positions], fill_value
        )

    def probabilities(
        self, language: int, ngrams: np.ndarray, order: int
    ) -> np.ndarray:
        """Return the conditional probability of each n-gram's last byte given its context."""
        if order == 0:
            return np.full(len(ngrams), 1 / 256)
        ids, distinct = factorize(ngrams)
        lower_order_probs = self.probabilities(
            language, distinct % 256 ** (order - 1), order - 1
        )
        mass = self.get(_ngram_keys(language, order, distinct), 0)
        backoff = self.get(_ngram_keys(language, -order, distinct >> 8), 1)
        return (mass + backoff * lower_order_probs)[ids]


def with_surprisal(
    texts: DataFrame,
    model: KneserNeyModel,
    compute_metrics: Callable[[pa.Array], Columns],
    metrics_schema: str,
    max_broadcast_entries: int = MAX_BROADCAST_ENTRIES,
) -> DataFrame:
    """Return `row_key`, `language` and `surprise`, the negative log-likelihood of each `text`.

    `compute_metrics` derives the extra columns in `metrics_schema` from the texts in the same pass.
    `max_broadcast_entries` affects performance only, not the result.
    """
    frequent_entries = _select_frequent_entries(model, max_broadcast_entries)
    order = model.order
    broadcast_model = texts.sparkSession.sparkContext.broadcast(frequent_entries)

    def score_batch(batch: pa.RecordBatch) -> Columns:
        totals = np.zeros(len(batch))
        rare_ngrams = [None] * len(batch)
        for language, rows, ngrams, offsets in _iter_ngrams_by_language(batch, order):
            probs = broadcast_model.value.probabilities(language, ngrams, order)
            missing = np.flatnonzero(np.isnan(probs))
            probs[missing] = 1
            totals[rows] = sum_by_text(-np.log(probs), offsets, float)
            missing_offsets = np.searchsorted(missing, offsets)
            for i in np.flatnonzero(np.diff(missing_offsets)):
                rare_ngrams[rows[i]] = ngrams[
                    missing[missing_offsets[i] : missing_offsets[i + 1]]
                ]
        keys = {name: batch[name] for name in ("row_key", "language")}
        return (
            keys
            | {"surprise": totals, "rare": rare_ngrams}
            | compute_metrics(batch["text"])
        )

    schema = f"{ROW_KEY_SCHEMA}, language bigint, surprise double, rare array<bigint>, {metrics_schema}"
    scored = written(map_slices(texts, score_batch, schema))
    if frequent_entries.is_whole:
        return scored.drop("rare")
    join_keys = ["language", "gram"]
    rare_df = scored.dropna(subset="rare").dropDuplicates(["row_key"])
    rare_df = rare_df.select("row_key", "language", F.explode("rare").alias("gram"))
    probs = _join_probabilities(
        rare_df.select(*join_keys).distinct(), model, broadcast_model
    )
    rare_scores = (
        lookup(rare_df, probs, join_keys)
        .groupBy("row_key")
        .agg(F.sum(-F.log("chance")).alias("rest"))
    )
    total = F.col("surprise") + F.coalesce("rest", F.lit(0))
    result = lookup(scored, written(rare_scores), ["row_key"]).withColumn(
        "surprise", total
    )
    return result.drop("rare", "rest")


def _select_frequent_entries(model: KneserNeyModel, max_entries: int) -> SortedArrays:
    """Collect whole frequency buckets, most frequent first, up to `max_entries` entries."""
    histogram = sorted(
        model.entries.groupBy("frequency").count().collect(), reverse=True
    )
    running_totals = accumulate(size for _, size in histogram)
    selected = [
        freq
        for (freq, _), total in zip(histogram, running_totals)
        if total <= max_entries
    ]
    entries = model.entries.where(F.col("frequency").isin(selected))
    return SortedArrays.of(entries, is_whole=len(selected) == len(histogram))


def _join_probabilities(
    ngrams: DataFrame, model: KneserNeyModel, broadcast_model: Broadcast
) -> DataFrame:
    """Compute the probability (`chance`) of each `language` and `gram`.

    Only entries missing from `broadcast_model` are joined. Each order, starting at 1, has two
    terms: the n-gram's probability mass and its context's back-off weight.
    """
    schema = (
        "language bigint, gram bigint, terms array<double>, place bigint, key bigint"
    )
    batch_schema = arrow_schema(schema)
    order = model.order

    def find_missing_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            language = batch["language"].to_numpy()
            ngram = batch["gram"].to_numpy()
            keys = np.empty((len(batch), 2 * order), np.int64)
            for length in range(1, order + 1):
                keys[:, 2 * length - 2] = _ngram_keys(
                    language, length, ngram % 256**length
                )
                keys[:, 2 * length - 1] = _ngram_keys(
                    language, -length, ngram % 256**length >> 8
                )
            terms = broadcast_model.value.get(keys.ravel(), np.nan).reshape(keys.shape)
            rows, cols = np.nonzero(np.isnan(terms))
            arrays = [
                language[rows],
                ngram[rows],
                list(terms[rows]),
                cols,
                keys[rows, cols],
            ]
            yield pa.record_batch(arrays, schema=batch_schema)

    probability = F.lit(1 / 256)
    for mass_idx in range(0, 2 * order, 2):
        mass, backoff = (
            F.nanvl(
                F.max(F.col("terms")[idx]),
                F.max(F.when(F.col("place") == idx, F.col("value"))),
            )
            for idx in (mass_idx, mass_idx + 1)
        )
        probability = (
            F.coalesce(mass, F.lit(0)) + F.coalesce(backoff, F.lit(1)) * probability
        )
    joined = lookup(
        ngrams.mapInArrow(find_missing_terms, schema), model.entries, ["key"]
    )
    return joined.groupBy("language", "gram").agg(probability.alias("chance"))

"""Filter documents using count-based heuristics and perplexity.

Text with unusually high perplexity for its language is garbled or mislabelled, while text with
unusually low perplexity is a list, a template or spam. Each language therefore has an accepted band
with both a lower and an upper bound.

Perplexity is normalized by the number of alphanumeric words. Decorative symbols add surprisal but
no words, so they raise perplexity even if they are common enough for the model to learn them.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastleg.llm.arrays import (
    TokenizedTexts,
    factorize,
    offsets_to_text_indices,
    normalize_words,
    split_words,
    sum_by_text,
    to_byte_arrays,
)
from lastleg.llm.copies import (
    FULL_WEIGHT,
    compute_duplicate_weights,
    text_key,
    apply_duplicate_weights,
)
from lastleg.llm.corpus import filter_rows, row_key
from lastleg.llm.kneser_ney import (
    MAX_BROADCAST_ENTRIES,
    fit_ngram_model,
    with_surprisal,
)
from lastleg.llm.tasks import Columns
from lastleg.operators.joins import lookup
from lastleg.operators.lineage import written

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_REPEAT_WINDOW_WORDS = 3


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds that a document must meet.

    A language's typical log perplexity range is the median plus or minus the distance to the
    nearer quartile. The other quartile is ignored because a quarter of the texts can skew it
    arbitrarily. The band extends this range on each side by `band_width` times its width, and by at
    least `min_margin` times its upper bound, so that nothing is dropped from a uniform corpus.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    order: int = 5
    band_width: float = 3.0
    min_margin: float = 0.2
    max_broadcast_entries: int = MAX_BROADCAST_ENTRIES


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute quality metrics and evaluate the rules for each row.

    Returns `doc_id`, the `COUNT_COLUMNS`, `base_failed`, `kept`, `log_perplexity` and its band.

    Words are split on ASCII whitespace. The counts cover words, code points in words, the symbols
    `#*$%&|<>`, non-blank lines that duplicate an earlier line, and words in repeated trigrams.
    `base_failed` flags documents with too few words or too many repeated ones. A document is `kept`
    if it passes these checks and its log perplexity is between `band_low` and `band_high`,
    inclusive. The model is fitted on all documents, and the bands on those that pass the count
    checks. In both, exact duplicates are weighted as one text, and a cluster of near-duplicates as
    approximately one.

    Null or empty texts have zero counts and null perplexity, and fail. Texts without letters or
    digits also have null perplexity and are rejected. Texts are never truncated. A null `lang` is
    treated as a separate language. Null and duplicate IDs are passed through, and duplicate rows
    get the same result. Extra columns are ignored regardless of name, and empty input returns no
    rows.
    """
    results = _evaluate_rules(docs, rules)
    return results.select("row_key.doc_id", *results.columns[1:])


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, preserving all columns."""
    rejected_keys = written(
        _evaluate_rules(docs, rules).where("NOT kept").select("row_key")
    )
    return filter_rows(docs, _document_key(), rejected_keys, "anti")


def _document_key() -> Column:
    return row_key("text", "lang")


def _evaluate_rules(docs: DataFrame, rules: QualityRules) -> DataFrame:
    texts = docs.select(
        _document_key().alias("row_key"), F.xxhash64("lang").alias("language"), "text"
    )

    def compute_counts(text_batch: pa.Array) -> Columns:
        words = split_words(text_batch)
        return compute_text_counts(text_batch, words) | {
            "n_plain": np.diff(normalize_words(words).offsets)
        }

    schema = ", ".join(f"{name} bigint" for name in (*COUNT_COLUMNS, "n_plain"))
    weights = written(compute_duplicate_weights(texts))
    model = fit_ngram_model(
        apply_duplicate_weights(texts, weights), rules.order, "weight"
    )
    is_too_short = F.col("n_words") < max(rules.min_words, 1)
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    scored = with_surprisal(
        texts, model, compute_counts, schema, rules.max_broadcast_entries
    )
    metrics = scored.withColumns(
        {
            "base_failed": is_too_short | is_repetitive,
            "log_perplexity": F.try_divide("surprise", "n_plain"),
        }
    )
    band_columns = ["band_low", "band_high"]
    base_passed = metrics.where(~F.col("base_failed"))
    bands = written(
        _compute_perplexity_bands(base_passed, weights, rules).toDF(
            "language", *band_columns
        )
    )
    is_in_band = (
        F.col("log_perplexity").between(*map(F.col, band_columns)).eqNullSafe(True)
    )
    is_kept = (~F.col("base_failed") & is_in_band).alias("kept")
    metrics_with_bands = lookup(metrics, bands, ["language"])
    return metrics_with_bands.select(
        "row_key",
        *COUNT_COLUMNS,
        "base_failed",
        is_kept,
        "log_perplexity",
        *band_columns,
    )


def _compute_perplexity_bands(
    metrics: DataFrame, weights: DataFrame, rules: QualityRules
) -> DataFrame:
    texts = metrics.select(text_key(), "language", "log_perplexity").dropDuplicates(
        ["text_key"]
    )
    # Round to 0.1% relative precision to reduce cardinality, which makes exact quartiles cheap.
    rounded = F.exp(F.round(F.log("log_perplexity"), 3))
    quartiles = F.percentile(
        rounded, [0.25, 0.5, 0.75], F.coalesce("weight", F.lit(FULL_WEIGHT))
    )
    median = quartiles[1]
    half_width = F.least(median - quartiles[0], quartiles[2] - median)
    low = median - half_width
    high = median + half_width
    margin = F.greatest(rules.band_width * (high - low), rules.min_margin * high)
    return (
        lookup(texts, weights, ["text_key"])
        .groupBy("language")
        .agg(low - margin, high + margin)
    )


def compute_text_counts(texts: pa.Array, words: TokenizedTexts) -> Columns:
    data, offsets = to_byte_arrays(texts)
    lengths = pc.utf8_length(words.vocabulary).to_numpy()
    return {
        "n_words": np.diff(words.offsets),
        "word_chars": sum_by_text(lengths[words.ids], words.offsets),
        "n_symbols": sum_by_text(_IS_SYMBOL[data], offsets),
        "n_dup_lines": [
            _count_duplicate_lines(text or "") for text in texts.to_pylist()
        ],
        "n_repeat_words": sum_by_text(_in_repeated_window(words), words.offsets),
    }


def _count_duplicate_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    return len(lines) - len(set(lines))


def _in_repeated_window(words: TokenizedTexts) -> np.ndarray:
    text_indices = offsets_to_text_indices(words.offsets)
    starts = np.flatnonzero(
        np.arange(len(text_indices)) + _REPEAT_WINDOW_WORDS
        <= words.offsets[text_indices + 1]
    )
    # Factorize the window prefixes one word at a time, starting from the text index, to get
    # collision-free IDs.
    window_ids = text_indices[starts]
    for offset in range(_REPEAT_WINDOW_WORDS):
        window_ids, _ = factorize(
            window_ids * len(words.vocabulary) + words.ids[starts + offset]
        )
    repeated_starts = starts[np.bincount(window_ids)[window_ids] > 1]
    is_covered = np.zeros(len(text_indices), bool)
    is_covered[repeated_starts[:, None] + np.arange(_REPEAT_WINDOW_WORDS)] = True
    return is_covered

"""Identify a document's languages and their proportions using a mixture model.

Spark counts byte n-grams per language over all labelled texts. Each document is modelled as a
mixture of short monolingual segments, and expectation-maximisation (EM) estimates the language
proportions from the segments' n-gram likelihoods. Languages are selected greedily, largest share
first, if they improve the document's log-likelihood by more than a penalty. See Lui, Lau and
Baldwin, "Automatic Detection and Language Identification of Multilingual Documents" (2014).
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastleg.llm.arrays import (
    encode_byte_ngrams,
    lengths_to_offsets,
    offsets_to_text_indices,
    concat_ranges,
    sum_by_text,
    to_byte_arrays,
)
from lastleg.llm.corpus import doc_id
from lastleg.llm.tasks import Columns, map_slices
from lastleg.operators.small import collect_bounded

UNDETERMINED = "und"
# N-grams are hashed into a fixed number of buckets, so a model takes 1 MB per language.
BUCKET_BITS = 18
MAX_LANGUAGES = 200

_ORDERS = (1, 3, 5)
_SEGMENT_BYTES = 32
_SMOOTHING = 0.02
_ITERATIONS = 15
_SPACE = ord(" ")
_LETTER_OR_SPACE = np.array(
    [b if b > 127 or chr(b).isalpha() else _SPACE for b in range(256)], "u1"
)


class LanguageModel(NamedTuple):
    languages: list[str]
    log_likelihoods: np.ndarray


def _hash_ngrams(texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Hash the byte n-grams of the lowercased words. Return buckets per order and text offsets."""
    data, offsets = to_byte_arrays(pc.utf8_lower(texts))
    data = _LETTER_OR_SPACE[data]
    follows_letter = np.append(False, data != _SPACE)
    follows_letter[offsets] = False
    keep_indices = np.flatnonzero((data != _SPACE) | follows_letter[:-1])
    offsets = np.searchsorted(keep_indices, offsets)
    ngrams = encode_byte_ngrams(data[keep_indices], offsets, max(_ORDERS)).view(
        np.uint64
    )
    hashes = (
        (ngrams & (256**order - 1)) * np.uint64(0x9E3779B97F4A7C15) for order in _ORDERS
    )
    return [(hashed >> (64 - BUCKET_BITS)).view(np.int64) for hashed in hashes], offsets


def fit_language_model(
    docs: DataFrame, max_languages: int = MAX_LANGUAGES
) -> LanguageModel:
    """Fit a model from the n-gram counts of `text` per `lang`, ignoring rows where either is null.

    To bound the model size, raise an error if there are more than `max_languages` languages.
    """
    labelled = docs.select("lang", "text").dropna()
    language_rows = collect_bounded(
        labelled.select("lang").distinct(), "languages", max_languages
    )
    languages = sorted(row.lang for row in language_rows)

    def count_batch(batch: pa.RecordBatch) -> Columns:
        buckets, offsets = _hash_ngrams(batch["text"])
        language_ids = (
            pc.index_in(batch["lang"], pa.array(languages)).to_numpy().astype(np.int64)
        )
        base_indices = np.repeat(language_ids << BUCKET_BITS, np.diff(offsets))
        flat_indices = np.concatenate(
            [base_indices + ids for ids in buckets], dtype=np.int32
        )
        return dict(zip(("cell", "count"), np.unique(flat_indices, return_counts=True)))

    partial_counts = map_slices(labelled, count_batch, "cell int, count bigint")
    totals = partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros((len(languages), 2**BUCKET_BITS), np.float32)
    counts.flat[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    probs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return LanguageModel(
        languages, np.log((1 - _SMOOTHING) * probs + _SMOOTHING / 2**BUCKET_BITS)
    )


def _segment_likelihoods(
    texts: pa.Array, model: LanguageModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return segment-by-language likelihoods, scaled to a row maximum of 1, and text offsets."""
    buckets, byte_offsets = _hash_ngrams(texts)
    offsets = lengths_to_offsets(-(-np.diff(byte_offsets) // _SEGMENT_BYTES))
    text_idx = offsets_to_text_indices(offsets)
    starts = (
        byte_offsets[text_idx]
        + (np.arange(len(text_idx)) - offsets[text_idx]) * _SEGMENT_BYTES
    )
    log_probs = np.empty((len(starts), len(model.languages)))
    for language_id, table in enumerate(model.log_likelihoods):
        log_probs[:, language_id] = np.add.reduceat(
            sum(table.take(ids) for ids in buckets), starts
        )
    # Each byte appears in `sum(_ORDERS)` n-grams, so rescale to count it as one observation.
    return (
        np.exp((log_probs - log_probs.max(axis=1, keepdims=True)) / sum(_ORDERS)),
        offsets,
    )


def fit_mixture(
    likelihoods: np.ndarray, offsets: np.ndarray, allowed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM and return each text's proportions of `allowed` languages and its log-likelihood."""
    lengths = np.diff(offsets)
    proportions = allowed / allowed.sum(axis=1, keepdims=True)
    for _ in range(_ITERATIONS if allowed.sum() > len(allowed) else 1):
        joint = likelihoods * np.repeat(proportions, lengths, axis=0)
        marginals = np.einsum("sl->s", joint)
        proportions = (
            sum_by_text(joint / marginals[:, None], offsets, float) / lengths[:, None]
        )
    return proportions, sum_by_text(np.log(marginals), offsets, float)


def select_mixture(
    likelihoods: np.ndarray, offsets: np.ndarray, penalty: float
) -> np.ndarray:
    """Return each text's proportions, with 0 for languages whose gain doesn't beat the penalty."""
    lengths = np.diff(offsets)
    min_gain = penalty * np.log(lengths * _SEGMENT_BYTES)
    one_hot = np.eye(likelihoods.shape[1], dtype=bool)
    full_mixture, max_loglik = fit_mixture(
        likelihoods, offsets, np.ones((len(lengths), len(one_hot)))
    )
    primary, *remaining = np.argsort(-full_mixture, axis=1, kind="stable").T
    proportions, loglik = fit_mixture(likelihoods, offsets, one_hot[primary])
    for candidates in remaining:
        active = np.flatnonzero(max_loglik - loglik > min_gain)
        if len(active) == 0:
            break
        segments = likelihoods[concat_ranges(offsets[active], lengths[active])]
        allowed = (proportions[active] > 0) | one_hot[candidates[active]]
        trial, trial_loglik = fit_mixture(
            segments, lengths_to_offsets(lengths[active]), allowed
        )
        accepted = trial_loglik - loglik[active] > min_gain[active]
        proportions[active[accepted]], loglik[active[accepted]] = (
            trial[accepted],
            trial_loglik[accepted],
        )
    return proportions


def _confidence(
    likelihoods: np.ndarray, offsets: np.ndarray, proportions: np.ndarray
) -> np.ndarray:
    """Return the primary language's expected share, smoothed by a one-segment uniform prior."""
    lengths = np.diff(offsets)
    text_idx = offsets_to_text_indices(offsets)
    joint = (
        likelihoods
        * (proportions * lengths[:, None] + 1 / proportions.shape[1])[text_idx]
    )
    primary_joint = joint[np.arange(len(joint)), proportions.argmax(axis=1)[text_idx]]
    return sum_by_text(primary_joint / joint.sum(axis=1), offsets, float) / lengths


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = 2.0
) -> DataFrame:
    """Return each row's `doc_id`, primary language (`lang_pred`), `score` and `mixture`.

    `mixture` lists each detected `lang` with its `share`, largest first. An extra language must
    improve the log-likelihood by more than `penalty` times the log of the text length. `score`
    (0 to 1) is the primary language's expected share, so it is low for mixed texts and for short,
    ambiguous ones.

    Texts that are null or have no letters get `und`, a score of 0 and an empty mixture, as do all
    texts if the model has no languages. Texts are never truncated. Ties are broken by language sort
    order. Null and duplicate ids are passed through. Other columns are ignored regardless of name,
    and empty input returns no rows.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict_batch(batch: pa.RecordBatch) -> Columns:
        languages = broadcast_model.value.languages
        scores = np.zeros(len(batch))
        mixtures = [[] for _ in range(len(batch))]
        rows = pc.indices_nonzero(
            pc.match_substring_regex(batch["text"], r"\pL")
        ).to_numpy()
        if languages and len(rows):
            likelihoods, offsets = _segment_likelihoods(
                batch["text"].take(rows), broadcast_model.value
            )
            proportions = select_mixture(likelihoods, offsets, penalty)
            scores[rows] = _confidence(likelihoods, offsets, proportions)
            for row, shares in zip(rows, proportions.tolist()):
                components = [
                    (lang, share) for lang, share in zip(languages, shares) if share > 0
                ]
                mixtures[row] = sorted(components, key=lambda component: -component[1])
        return {"doc_id": batch["doc_id"], "score": scores, "mixture": mixtures}

    schema = "doc_id bigint, score double, mixture array<struct<lang: string, share: double>>"
    primary_language = F.coalesce(F.get("mixture", 0)["lang"], F.lit(UNDETERMINED))
    predictions = map_slices(docs.select(doc_id(), "text"), predict_batch, schema)
    return predictions.select(
        "doc_id", primary_language.alias("lang_pred"), "score", "mixture"
    )

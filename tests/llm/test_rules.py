"""Tests for quality rules, using pure Python reference counts and a reference Kneser-Ney model."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lastleg.llm.arrays import split_words
from lastleg.llm.kneser_ney import MAX_BROADCAST_ENTRIES, SortedArrays, fit_ngram_model
from lastleg.llm.rules import (
    COUNT_COLUMNS,
    QualityRules,
    evaluate_quality,
    compute_text_counts,
)
from tests.llm.support import (
    DOCUMENTS,
    collect_sorted_by_id,
    documents,
    apply_random_edits,
    generate_text,
    split,
    words,
)
from tests.support import make_df


def counts_by_hand(text):
    tokens = split(text)
    lines = (text or "").split("\n")
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigrams.count(trigram) > 1
        for k in range(3)
    }
    return (
        len(tokens),
        sum(map(len, tokens)),
        sum(character in "#*$%&|<>" for character in text or ""),
        sum(bool(split(line)) and line in lines[:i] for i, line in enumerate(lines)),
        len(repeated_positions),
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.none()
        | st.lists(st.sampled_from(["a ", "b ", "a\n", *"\r\v\x1c\xa0#🛵"])).map(
            "".join
        ),
        min_size=1,
    )
)
def test_text_counts_match_reference(texts):
    array = pa.array(["cut off", *texts]).slice(1)
    counts = compute_text_counts(array, split_words(array))
    assert list(zip(*(counts[name] for name in COUNT_COLUMNS))) == list(
        map(counts_by_hand, texts)
    )


def reference_log_perplexities(texts, order):
    def extract_ngrams(text):
        padded = b"\xff" * (order - 1) + text.encode()
        return [padded[i : i + order] for i in range(len(padded) - order + 1)]

    counts = {order: Counter(ngram for text in texts for ngram in extract_ngrams(text))}
    for length in range(order - 1, 0, -1):
        counts[length] = Counter(ngram[1:] for ngram in counts[length + 1])
    discounts = {}
    counts_by_context = defaultdict(list)
    for length, ngram_counts in counts.items():
        count_of_counts = Counter(ngram_counts.values())
        discounts[length] = [0]
        for n in (1, 2, 3):
            scale = count_of_counts[1] / max(
                count_of_counts[1] + 2 * count_of_counts[2], 1
            )
            estimate = (
                n - (n + 1) * scale * count_of_counts[n + 1] / count_of_counts[n]
                if count_of_counts[n]
                else 0
            )
            discounts[length].append(estimate if 0 < estimate < n else n / 2)
        for ngram, count in ngram_counts.items():
            counts_by_context[ngram[:-1]].append(count)

    def compute_probability(ngram):
        if not ngram:
            return 1 / 256
        discount = discounts[len(ngram)]
        count = counts[len(ngram)][ngram]
        context_counts = counts_by_context[ngram[:-1]]
        backoff_mass = sum(discount[min(c, 3)] for c in context_counts)
        return (
            count
            - discount[min(count, 3)]
            + backoff_mass * compute_probability(ngram[1:])
        ) / sum(context_counts)

    return [
        -sum(math.log(compute_probability(ngram)) for ngram in extract_ngrams(t))
        / len(split(t))
        for t in texts
    ]


@pytest.mark.parametrize(
    "limit", [MAX_BROADCAST_ENTRIES, 1500], ids=["broadcast", "joined"]
)
def test_perplexities_match_reference_model(spark, limit):
    rng = random.Random(1)
    texts_by_lang = {
        lang: ["a", *(generate_text(rng, 60, lang or "fi") for _ in range(12))]
        for lang in ("de", None)
    }
    rows = [(text, lang) for lang, texts in texts_by_lang.items() for text in texts] + [
        (None, "de"),
        ("", "xx"),
    ]
    docs_df = make_df(
        spark, [(i, *row, None, None) for i, row in enumerate(rows)], DOCUMENTS
    )
    results = collect_sorted_by_id(
        evaluate_quality(docs_df, QualityRules(max_broadcast_entries=limit))
    )
    expected = [
        value
        for texts in texts_by_lang.values()
        for value in reference_log_perplexities(texts, 5)
    ]
    assert [row.log_perplexity for row in results[:-2]] == pytest.approx(
        expected, rel=1e-5
    )
    assert [
        (row.log_perplexity, row.base_failed, row.kept) for row in results[-2:]
    ] == [(None, True, False)] * 2


def test_probabilities_sum_to_one_for_seen_and_unseen_contexts(spark):
    docs_df = documents(spark, [generate_text(random.Random(2), 500)]).withColumn(
        "language", F.lit(1).cast("long")
    )
    arrays = SortedArrays.of(fit_ngram_model(docs_df, 3).entries, is_whole=True)
    for language, context in [(1, b"th"), (1, b"qh"), (1, b"qq"), (2, b"th")]:
        ngrams = int.from_bytes(context, "big") * 256 + np.arange(256)
        assert arrays.probabilities(language, ngrams, 3).sum() == pytest.approx(
            1, rel=1e-5
        )


def test_rejects_documents_above_and_below_language_perplexity_band(spark):
    rng = random.Random(3)
    clean = [
        (generate_text(rng, 200, lang), lang)
        for lang in ("en", "fi")
        for _ in range(100)
    ]
    gibberish = " ".join(
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(100)
    )
    template = " ".join(
        f"{word} click here" for word in dict.fromkeys(words(rng, 2000))
    )
    outliers = [
        (text, "en")
        for text in (gibberish, template, generate_text(rng, 49), "one two three " * 30)
    ]
    docs_df = make_df(
        spark,
        [(i, *row, None, None) for i, row in enumerate(clean + outliers)],
        DOCUMENTS,
    )
    *clean_results, high_ppl, low_ppl, short, repetitive = collect_sorted_by_id(
        evaluate_quality(docs_df, QualityRules(order=4))
    )
    assert all(row.kept for row in clean_results)
    assert clean_results[0].band_high != clean_results[-1].band_high
    assert (
        not (high_ppl.base_failed or high_ppl.kept)
        and high_ppl.log_perplexity > high_ppl.band_high
    )
    assert (
        not (low_ppl.base_failed or low_ppl.kept)
        and low_ppl.log_perplexity < low_ppl.band_low
    )
    assert (
        short.base_failed
        and repetitive.base_failed
        and not (short.kept or repetitive.kept)
    )


def test_rejects_junk_when_one_cluster_makes_up_a_third_of_a_language(spark):
    rng = random.Random(4)

    # The gibberish and spam are synthetic test data.
    def generate_gibberish(num_words):
        return [
            "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6))
            for _ in range(num_words)
        ]

    clean = [generate_text(rng, 200) for _ in range(200)]
    original = words(rng, 200)
    noise = generate_gibberish(200)
    junk = [" ".join(generate_gibberish(100)) for _ in range(4)]
    clusters = {
        "exact": [original] * 102,
        "near": [apply_random_edits(rng, original, 2) for _ in range(102)],
        "near junk": [apply_random_edits(rng, noise, 2) for _ in range(102)],
        "spam": [
            [f"{w} click here" for w in sorted({*words(rng, 90)})] for _ in range(102)
        ],
    }
    rows = [
        (i, text, lang, None, None)
        for n, (lang, cluster) in enumerate(clusters.items())
        for i, text in enumerate([*clean, *junk, *map(" ".join, cluster)], 1000 * n)
    ]
    results = collect_sorted_by_id(evaluate_quality(make_df(spark, rows, DOCUMENTS)))
    assert len(results) == len(rows) and not any(row.base_failed for row in results)
    kept_flags = [row.kept for row in results if row.doc_id % 1000 < len(clean + junk)]
    assert kept_flags == ([True] * len(clean) + [False] * len(junk)) * len(clusters)


def test_exact_duplicates_do_not_affect_metrics_and_near_duplicates_are_kept(spark):
    rng = random.Random(5)
    clean = [generate_text(rng, 200) for _ in range(300)]
    near_duplicates = [
        " ".join(apply_random_edits(rng, clean[0].split(), 2)) for _ in range(90)
    ]
    clusters = {"none": [], "exact": [clean[0]] * 90, "near": near_duplicates}
    rows = [
        (text, lang) for lang, cluster in clusters.items() for text in clean + cluster
    ]
    docs_df = make_df(
        spark, [(i, *row, None, None) for i, row in enumerate(rows)], DOCUMENTS
    )
    results = collect_sorted_by_id(evaluate_quality(docs_df))
    assert [row[1:] for row in results[:300]] == [row[1:] for row in results[300:600]]
    assert [row.kept for row in results] == [True] * len(rows)

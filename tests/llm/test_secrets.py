"""Tests for secret scanning. All keys and passwords here are synthetic."""

import hashlib
import random
import re
import string

import pytest
from pyspark.sql import functions as F

from lastleg.llm.identifiers import build_labelled_samples
from lastleg.llm.secrets import SECRET_DETECTORS, fit_randomness_model, scan_secrets
from lastleg.llm.spans import span_summary
from tests.llm.support import collect_sorted_by_id, documents, generate_text, words
from tests.support import make_df, get_query_plan

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    corpus_df = documents(spark, [generate_text(rng, 200) for _ in range(60)])
    return fit_randomness_model(build_labelled_samples(corpus_df, max_phrases=4000))


def reference_secret_spans(text):
    detectors = [
        ("assign", ASSIGNMENT_PATTERN, 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    return sorted(
        (match.start(), rank, match.end(), kind)
        for rank, (kind, pattern, group, min_length) in enumerate(detectors)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )


def test_pattern_spans_match_reference_regexes(spark, model):
    rng = random.Random(2)
    fragments = [
        "token",
        "PassWd",
        "api_key",
        "ſecret",
        "=",
        " : ",
        '"',
        "AKIA",
        "Z9Z9Z9",
        "0123abcd",
    ]
    fragments += ["0123456789abcdef", "short", " ", "\n", "🛵", "é"]
    texts = [
        None,
        "",
        *("".join(rng.choices(fragments, k=rng.randint(1, 200))) for _ in range(300)),
    ]
    scanned_df = scan_secrets(documents(spark, texts), model)
    summary_df = scanned_df.select(
        "doc_id", *span_summary(F.col("spans"), SECRET_DETECTORS)
    )
    for text, row in zip(texts, collect_sorted_by_id(summary_df), strict=True):
        spans = reference_secret_spans(text)
        expected = [f"{kind}:{start}:{end}" for start, _, end, kind in spans]
        assert [
            span for span in row.spans.split(",") if span[:3] in ("ass", "acc", "hex")
        ] == expected
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        kinds = [span[3] for span in spans]
        assert row[1:4] == tuple(map(kinds.count, ("assign", "access", "hex")))
    assert not re.search("Python|Pandas|MapInArrow", get_query_plan(summary_df))


def test_model_distinguishes_unseen_keys_from_identifiers(spark, model):
    rng = random.Random(3)
    alphabets = [
        string.ascii_letters + string.digits + "+/",
        string.ascii_lowercase + string.digits,
    ]
    keys = [
        "".join(rng.choices(rng.choice(alphabets), k=rng.randint(20, 40)))
        for _ in range(300)
    ]
    identifiers = [rng.choice(["", "_", "-"]).join(words(rng, 6)) for _ in range(300)]
    identifiers += [
        "getUserAccountBalance",
        "internationalization",
        "MAX_RETRY_COUNT_2024",
        "=" * 70,
    ]
    identifiers += ["xqxqxqxqxqxqxqxqxqxq", "31415926535897932384"]
    flagged = [
        bool(row.spans)
        for row in collect_sorted_by_id(
            scan_secrets(documents(spark, keys + identifiers), model)
        )
    ]
    assert sum(flagged[: len(keys)]) >= 0.99 * len(keys)
    assert not any(flagged[len(keys) :])


def test_masking_merges_overlapping_spans_and_preserves_other_text(spark, model):
    digest = "0123456789abcdef" * 2
    key = "x7Kq9ZpL2mWv8RtY4bNc"
    expected_by_text = {
        f'🛵 token = "{digest}"\ufeff and {key}': '🛵 [secret]"\ufeff and [secret]',
        f"\ufeff{digest}": "\ufeff[secret]",
        f"{digest} é " * 20_000: "[secret] é " * 20_000,
        "nothing here": "nothing here",
        None: None,
    }
    results = collect_sorted_by_id(
        scan_secrets(documents(spark, expected_by_text), model)
    )
    assert [row.text for row in results] == list(expected_by_text.values())
    assert [span.kind for span in results[0].spans] == ["assign", "hex", "random"]


def test_single_class_training_data_yields_zero_weights(spark):
    samples_df = make_df(
        spark,
        [("abc", False), (None, True), ("q9", None)],
        "sample string, is_random boolean",
    )
    assert not any(fit_randomness_model(samples_df).weights)

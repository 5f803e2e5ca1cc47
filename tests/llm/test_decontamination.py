"""Tests for benchmark decontamination against a brute-force edit distance reference."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lastleg.llm.corpus import read_corpus
from lastleg.llm.decontamination import (
    ItemIndex,
    MatchConfig,
    min_edit_distance,
    find_contamination,
)
from lastleg.llm.jobs import decontamination
from tests.llm.support import (
    BENCHMARK,
    collect_sorted_by_id,
    documents,
    apply_random_edits,
    generate_text,
    words,
)
from tests.support import make_df, to_sorted_rows, get_sample_data_dir


def reference_edit_distance(item, text):
    row = [0] * (len(text) + 1)
    for i, item_word in enumerate(item, start=1):
        prev_row, row = row, [i]
        for j, text_word in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (text_word != item_word),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=80), st.lists(st.integers(0, 4))
)
def test_bit_vector_edit_distance_matches_reference(item, text):
    assert min_edit_distance(item, text) == reference_edit_distance(item, text)


def test_search_returns_exact_distances_without_false_positives():
    rng = random.Random(1)
    items = [words(rng, length) for length in (5, 8, 13, 21, 34, 70)]
    texts = [
        words(rng, rng.choice([0, 20]))
        + apply_random_edits(rng, item, rng.randrange(len(item) // 2))
        + words(rng, 5)
        for item in items * 15
    ]
    distances = [
        (i, j, len(item), reference_edit_distance(item, text))
        for i, text in enumerate(texts)
        for j, item in enumerate(items)
    ]
    expected = {match for match in distances if 5 * match[3] <= match[2]}
    index = ItemIndex(pa.array(map(" ".join, items)), MatchConfig())
    actual = set(index.search(pa.array(map(" ".join, texts))))
    assert actual <= expected and len(actual) >= 0.98 * len(expected) > 30


@pytest.mark.parametrize("percent", [0, 10, 20, 30])
def test_search_meets_target_recall_at_edit_limit(percent):
    rng = random.Random(percent)
    config = MatchConfig(max_edit_percent=percent)
    items = [
        words(rng, rng.choice([rng.randint(5, 64), rng.randint(5, 300)]))
        for _ in range(100)
    ]
    texts = [
        [
            *words(rng, rng.choice([0, 30])),
            *apply_random_edits(rng, item, config.edits(len(item))),
        ]
        for item in items * 4
    ]
    index = ItemIndex(pa.array(map(" ".join, items)), config)
    true_positives = {
        text_idx
        for text_idx, item_idx, *_ in index.search(pa.array(map(" ".join, texts)))
        if item_idx == text_idx % 100
    }
    assert len(true_positives) >= (config.recall if percent else 1) * len(texts)


def test_matching_ignores_case_punctuation_and_position(spark):
    rng = random.Random(2)
    item = "Which größe has the café's second floor, in square metres?"
    texts = [
        "WHICH GRÖSSE HAS THE CAFÉ’S\nSECOND  FLOOR — IN SQUARE METRES",
        f"{generate_text(rng, 200_000)} {item}",
        "前文今天的天气非常好后文",
        "has the café's second floor, in square metres",
        "Which größe has the café's",
        "second floor, in square metres? Yes or no",
        None,
    ]
    items = [
        (1, item),
        (1, item),
        (None, "今天的天气非常好"),
        (3, "yes or no"),
        (4, None),
        (5, ""),
    ]
    benchmark_df = make_df(spark, items, BENCHMARK)
    for config in (MatchConfig(), MatchConfig(block_bytes=60)):
        matches_df = find_contamination(
            documents(spark, texts).coalesce(1), benchmark_df, config
        )
        assert to_sorted_rows(matches_df) == [
            (0, 1, 11, 0),
            (1, 1, 11, 0),
            (2, None, 8, 0),
            (3, 1, 11, 2),
        ]


def test_flags_exactly_the_sample_documents_containing_benchmark_items(spark):
    data_dir = get_sample_data_dir("sf0.01")
    items = collect_sorted_by_id(read_corpus(spark, data_dir, "benchmark"))
    docs = collect_sorted_by_id(read_corpus(spark, data_dir, "documents"))
    for doc, row in zip(
        docs, collect_sorted_by_id(decontamination(spark, data_dir)), strict=True
    ):
        expected_ids = [
            item.item_id
            for item in items
            if item.text.casefold() in doc.text.casefold()
        ]
        assert (row.contaminated, row.item_ids) == (bool(expected_ids), expected_ids)

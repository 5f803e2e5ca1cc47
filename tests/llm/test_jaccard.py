"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lastleg.llm import jaccard, shingles
from lastleg.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    find_duplicate_groups,
    find_similar_pairs,
)
from lastleg.llm.occurrences import InvertedIndex, merge_skip
from tests.llm.support import (
    DOCUMENTS,
    collect_sorted_by_id,
    documents,
    apply_random_edits,
    split,
    words,
)
from tests.support import assert_same_rows, make_df

SETS = st.lists(st.sets(st.integers(0, 25), min_size=1), min_size=1, max_size=12)


@settings(deadline=None, database=None)
@given(SETS, st.integers(1, 6))
def test_merge_skip_finds_values_meeting_min_count(postings, min_count):
    counts = Counter(value for values in postings for value in values)
    expected = sorted(pair for pair in counts.items() if pair[1] >= min_count)
    assert list(merge_skip(list(map(sorted, postings)), min_count)) == expected


@settings(deadline=None, database=None)
@given(SETS, st.integers(1, 100))
def test_inverted_index_search_matches_brute_force(sets, min_percent):
    index = InvertedIndex([np.array(sorted(values)) for values in sets])
    for query in (sets[0], sets[-1] | {26}):
        expected = [
            i
            for i, s in enumerate(sets)
            if 100 * len(s & query) >= min_percent * len(s | query)
        ]
        assert (
            index.similar(np.array(sorted(query)), min_percent)[0].tolist() == expected
        )


def reference_shingles(text, width):
    tokens = [word.encode().lower() for word in split(text)]
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def reference_similar_pairs(shingle_sets, min_percent):
    pairs = combinations(enumerate(shingle_sets), 2)
    return {
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 100 * len(a & b) >= min_percent * len(a | b)
    }


def generate_near_duplicate_texts(seed):
    """Generate near-duplicate groups, transitive chains, shared passages and very short texts."""
    rng = random.Random(seed)
    shared_prefix, texts = words(rng, 60), []
    for group_size in (2, 3, 8, 40):
        original = words(rng, rng.randint(30, 150))
        texts += [
            apply_random_edits(rng, original, rng.randint(0, 4))
            for _ in range(group_size)
        ]
    chain_words = words(rng, 300)
    texts += [chain_words[start : start + 80] for start in range(0, 200, 5)]
    texts += [shared_prefix + words(rng, rng.randint(0, 20)) for _ in range(40)]
    texts += [rng.choices("ab", k=rng.randint(1, 40)) for _ in range(60)]
    texts = [
        *map(" ".join, texts),
        None,
        None,
        "",
        " \n",
        "A\tB",
        "a b",
        "É",
        "é",
        "a\xa0b",
    ]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(4, 85),
        SimilarityConfig(block_sets=3),
        SimilarityConfig(2, 50, block_sets=5),
    ],
)
def test_duplicate_groups_match_brute_force(spark, monkeypatch, similarity):
    monkeypatch.setattr(shingles, "BUCKET_POSTINGS", 3000)
    texts = generate_near_duplicate_texts(similarity.min_percent)
    shingle_sets = [
        reference_shingles(text, similarity.shingle_words) for text in texts
    ]
    labels = list(range(len(texts)))
    for i, j in reference_similar_pairs(shingle_sets, similarity.min_percent):
        low, high = sorted((labels[i], labels[j]))
        labels = [low if label == high else label for label in labels]
    actual = collect_sorted_by_id(
        find_duplicate_groups(documents(spark, texts), similarity)
    )
    assert actual == [
        (i, len(shingle_sets[i]), label) for i, label in enumerate(labels)
    ]


def test_join_returns_each_similar_pair_of_distinct_sets_once(spark):
    texts = generate_near_duplicate_texts(1)
    sets = [reference_shingles(text, 5) for text in texts]
    members_df, pairs_df = find_similar_pairs(
        documents(spark, texts), SimilarityConfig(block_sets=4)
    )
    set_ids = [bytes(row.set_id) for row in collect_sorted_by_id(members_df)]
    expected = {
        (
            *sorted((set_ids[i], set_ids[j])),
            len(sets[i] & sets[j]) / len(sets[i] | sets[j]),
        )
        for i, j in reference_similar_pairs(sets, 80)
        if sets[i] != sets[j]
    }
    assert_same_rows(
        [(*sorted(map(bytes, row[:2])), row.jaccard) for row in pairs_df.collect()],
        expected,
    )


def test_large_near_duplicate_group_needs_few_probes_per_document(spark, monkeypatch):
    rng = random.Random(2)
    probe_counts = []
    original_links = jaccard._Search.links

    def spy_links(search, probes_df, spanning):
        probe_counts.append(probes_df.count())
        return original_links(search, probes_df, spanning)

    monkeypatch.setattr(jaccard._Search, "links", spy_links)
    original = words(rng, 200)
    docs_df = documents(
        spark, [" ".join(apply_random_edits(rng, original, 1)) for _ in range(1000)]
    )
    groups_df = find_duplicate_groups(docs_df, SimilarityConfig(block_sets=16))
    assert {row.component_id for row in groups_df.collect()} == {0}
    assert sum(probe_counts) < 5 * 1000


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    rows = [
        (None, "a b"),
        (5, "A b"),
        (5, "A b"),
        (9, "a  b"),
        (5, "other"),
        (None, "alone"),
    ]
    rows += [(1, None), (2, None), (3, ""), (3, "")]
    docs_df = make_df(spark, [(*row, "en", None, 0) for row in rows], DOCUMENTS)
    deduplicated_df = drop_near_duplicates(docs_df).select("doc_id", "text")
    assert_same_rows(
        deduplicated_df,
        [(5, "A b"), (5, "other"), (None, "alone"), (1, None), (2, None), (3, "")],
    )

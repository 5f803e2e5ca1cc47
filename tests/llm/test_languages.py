"""Tests for language mixture estimation on synthetic languages and held-out sample documents."""

import random

import numpy as np
import pytest

from lastleg.llm.corpus import read_corpus
from lastleg.llm.jobs import language_id
from lastleg.llm.languages import fit_language_model, fit_mixture, identify_languages
from tests.llm.support import SYLLABLES, collect_sorted_by_id, documents, generate_text
from tests.support import make_df, get_sample_data_dir


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(1)
    rows = [
        (lang, generate_text(rng, 300, lang)) for lang in SYLLABLES for _ in range(20)
    ]
    return make_df(
        spark, [*rows, (None, "no label"), ("xx", None)], "lang string, text string"
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled)


def test_expectation_maximisation_matches_grid_search():
    likelihoods = np.array([[1, 0.02]] * 7 + [[0.05, 1]] * 2 + [[1, 0.8]])
    grid = np.linspace(0, 1, 1001)
    grid_log_likelihoods = np.log(likelihoods @ np.array([grid, 1 - grid])).sum(axis=0)
    proportions, log_likelihoods = fit_mixture(
        likelihoods, np.array([0, 10]), np.ones((1, 2))
    )
    assert proportions[0, 0] == pytest.approx(
        grid[grid_log_likelihoods.argmax()], abs=1e-3
    )
    assert log_likelihoods[0] == pytest.approx(grid_log_likelihoods.max(), abs=1e-4)


def test_identifies_languages_and_proportions(spark, model):
    rng = random.Random(2)
    word_counts = [
        {"de": 5},
        {"fi": 2000},
        {"en": 300, "de": 100},
        {"de": 60, "en": 200, "fi": 5000},
    ]
    doc_segments = [
        {lang: generate_text(rng, count, lang) for lang, count in counts.items()}
        for counts in word_counts
    ]
    docs_df = documents(
        spark, [" ".join(segments.values()).upper() for segments in doc_segments]
    )
    for segments, row in zip(
        doc_segments,
        collect_sorted_by_id(identify_languages(docs_df, model)),
        strict=True,
    ):
        total_bytes = sum(len(text.encode()) for text in segments.values())
        proportions = {
            lang: len(text.encode()) / total_bytes for lang, text in segments.items()
        }
        assert dict(map(tuple, row.mixture)) == pytest.approx(proportions, abs=0.02)
        assert row.lang_pred == max(proportions, key=proportions.get)
        assert row.score == pytest.approx(max(proportions.values()), abs=0.02)
    assert all(
        len(row.mixture) == 1
        for row in identify_languages(docs_df, model, 1e6).collect()
    )


def test_text_without_letters_is_undetermined(spark, model):
    actual = collect_sorted_by_id(
        identify_languages(documents(spark, [None, "", " 12 ?! 🛵", "中", "7a"]), model)
    )
    assert [tuple(row[1:]) for row in actual[:3]] == [("und", 0, [])] * 3
    assert all(row.lang_pred in SYLLABLES and 0 < row.score < 1 for row in actual[3:])


def test_rejects_too_many_languages(labelled):
    with pytest.raises(ValueError, match="at most 2 languages"):
        fit_language_model(labelled, max_languages=2)


def test_accuracy_on_held_out_sample_documents(spark):
    data_dir = get_sample_data_dir("sf0.01")
    predictions_df = language_id(spark, data_dir).where("held_out")
    eval_pdf = predictions_df.join(
        read_corpus(spark, data_dir, "documents"), "doc_id"
    ).toPandas()
    assert len(eval_pdf) > 200 and (eval_pdf.lang_pred == eval_pdf.lang).mean() >= 0.99

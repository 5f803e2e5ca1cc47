"""Tests for the quality classifier: chunking, gradients, sampling and held-out accuracy."""

import random

import numpy as np
import pyarrow as pa
import pytest

from lastleg.llm import convnet
from lastleg.llm.convnet import (
    CHUNK_BYTES,
    Network,
    TrainingConfig,
    split_into_chunks,
    fit_quality_model,
    train,
)
from lastleg.llm.corpus import read_corpus
from lastleg.llm.jobs import quality_classifier
from tests.llm.support import documents, generate_text
from tests.support import make_df, get_sample_data_dir


@pytest.mark.parametrize("length", [9, CHUNK_BYTES, CHUNK_BYTES + 1, 248, 249, 5000])
def test_chunks_cover_every_short_byte_window(length):
    text = random.Random(length).randbytes(length)
    chunks, _ = split_into_chunks(pa.array([text]))
    unpadded_chunks = [bytes(chunk[chunk < 256].tolist()) for chunk in chunks]
    assert all(
        any(text[i : i + 9] in chunk for chunk in unpadded_chunks)
        for i in range(length)
    )


def test_gradient_matches_finite_differences():
    rng = random.Random(1)
    np_rng = np.random.default_rng(1)
    texts = pa.array([generate_text(rng, 90), "", generate_text(rng, 5), "ab" * 300])
    labels = np.array([1, 0, 1, 0])
    network = Network(*(np_rng.normal(0, 0.3, shape) for shape in [(3, 257, 5), 10, 1]))
    direction = [np_rng.normal(size=param.shape) for param in network]

    def compute_loss(step):
        perturbed = Network(
            *(param + step * delta for param, delta in zip(network, direction))
        )
        return -np.log(np.abs(1 - labels - perturbed.scores(texts))).mean()

    slope = sum(
        (grad * delta).sum()
        for grad, delta in zip(network.gradient(texts, labels), direction)
    )
    assert slope == pytest.approx(
        (compute_loss(1e-7) - compute_loss(-1e-7)) / 2e-7, rel=1e-4
    )


def test_detects_spam_at_end_of_long_text():
    rng = random.Random(2)
    texts = [
        generate_text(rng, 150) + ("" if i % 2 else " BUY NOW!!! $$$")
        for i in range(80)
    ]
    network = train(pa.array(texts), np.arange(80) % 2, TrainingConfig(steps=150))
    long_text = generate_text(rng, 20_000)
    clean_score, spam_score = network.scores(
        pa.array([long_text, long_text + " BUY NOW!!! $$$"])
    )
    assert spam_score < 0.5 < clean_score


def test_empty_training_set_gives_neutral_scores():
    network = train(pa.array([], pa.string()), np.zeros(0), TrainingConfig())
    assert network.scores(pa.array([None, "", "text"])).tolist() == [0.5] * 3


def test_training_sample_respects_limits_and_excludes_invalid_labels(
    spark, monkeypatch
):
    monkeypatch.setattr(convnet, "train", lambda texts, labels, _: texts.to_pylist())
    docs_df = documents(
        spark,
        ["no label", "two labels", "x" * 500, *(f"text {n:05d}" for n in range(50))],
    )
    rows = [(0, None), (1, 0), (None, 1), *((n, 1) for n in range(1, 53))]
    labels_df = make_df(spark, rows, "doc_id bigint, label int")
    assert (
        len(fit_quality_model(docs_df, labels_df, TrainingConfig(max_documents=7))) == 7
    )
    sample = fit_quality_model(docs_df, labels_df, TrainingConfig(max_bytes=205))
    assert len(sample) == 20 and all(text.startswith("text") for text in sample)


def test_per_class_recall_on_held_out_sample_documents(spark):
    data_dir = get_sample_data_dir("sf0.01")
    predictions_df = quality_classifier(spark, data_dir).where("held_out")
    eval_pdf = predictions_df.join(
        read_corpus(spark, data_dir, "labels"), "doc_id"
    ).toPandas()
    assert (eval_pdf.predicted == eval_pdf.quality).groupby(
        eval_pdf.quality
    ).mean().min() >= 0.9

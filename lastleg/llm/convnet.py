"""Score document quality with a small byte-level convolutional network.

Each text is split into overlapping chunks, which are convolved with learned filters and max-pooled.
The mean and maximum activations across all chunks feed a single logistic unit, so the score
reflects both uniformly low quality and a single low-quality passage in a long text.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastleg.llm.arrays import (
    lengths_to_offsets,
    offsets_to_text_indices,
    to_byte_arrays,
)
from lastleg.llm.corpus import doc_id
from lastleg.llm.tasks import Columns, map_slices

CHUNK_BYTES = 128
CHUNK_STRIDE = 120

_PADDING = 256
_CHUNKS_PER_BATCH = 64


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. The sample is capped at `max_documents` whole texts and `max_bytes` total."""

    max_documents: int = 10_000
    max_bytes: int = 2**25
    filters: int = 24
    width: int = 4
    steps: int = 500
    batch_size: int = 24
    learning_rate: float = 0.03
    seed: int = 0


class Network(NamedTuple):
    """`kernels[position, byte, filter]` stores a convolution over one-hot bytes as lookup tables."""

    kernels: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        chunks, offsets = split_into_chunks(texts)
        pooled = np.concatenate(
            [batch.max(axis=0) for batch in self._responses(chunks)]
        )
        return self._probabilities(_pool_features(pooled, offsets))

    def gradient(self, texts: pa.Array, labels: np.ndarray) -> "Network":
        """Return the gradient of the mean log loss with respect to each parameter."""
        chunks, offsets = split_into_chunks(texts)
        maxima = [
            (batch.max(axis=0), batch.argmax(axis=0))
            for batch in self._responses(chunks)
        ]
        pooled, max_positions = map(np.concatenate, zip(*maxima))
        features = _pool_features(pooled, offsets)
        errors = (self._probabilities(features) - labels) / len(labels)

        text_indices = offsets_to_text_indices(offsets)
        mean_weights, max_weights = np.split(self.weights, 2)
        is_max = pooled == np.maximum.reduceat(pooled, offsets[:-1])[text_indices]
        n_ties = np.add.reduceat(is_max, offsets[:-1], dtype=np.int64)[text_indices]
        pooled_grads = (
            mean_weights / np.diff(offsets)[text_indices, None]
            + max_weights * is_max / n_ties
        )
        pooled_grads *= errors[text_indices, None] * (pooled > 0)
        kernel_grads = np.zeros(self.kernels.shape)
        for pos, table in enumerate(kernel_grads):
            symbols = np.take_along_axis(chunks, max_positions + pos, axis=1)
            np.add.at(table, (symbols, np.arange(table.shape[1])), pooled_grads)
        return Network(kernel_grads, errors @ features, errors.sum(keepdims=True))

    def _responses(self, chunks: np.ndarray):
        """Yield feature maps of shape (position, chunk, filter) in batches that fit the CPU cache."""
        n_positions = CHUNK_BYTES - len(self.kernels) + 1
        for start in range(0, len(chunks), _CHUNKS_PER_BATCH):
            symbols = chunks[start : start + _CHUNKS_PER_BATCH].T.astype(
                np.intp, order="C"
            )
            feature_maps = self.kernels[0].take(symbols[:n_positions], axis=0)
            for pos in range(1, len(self.kernels)):
                feature_maps += self.kernels[pos].take(
                    symbols[pos : pos + n_positions], axis=0
                )
            yield feature_maps

    def _probabilities(self, features: np.ndarray) -> np.ndarray:
        return 0.5 + 0.5 * np.tanh(
            ((features * self.weights).sum(axis=1) + self.bias) / 2
        )


def split_into_chunks(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the chunks as rows of `CHUNK_BYTES` symbols, and each text's row offsets.

    The last chunk is aligned with the end of its text. Only texts shorter than a chunk are padded.
    """
    data, byte_offsets = to_byte_arrays(texts)
    last_starts = np.maximum(np.diff(byte_offsets) - CHUNK_BYTES, 0)
    offsets = lengths_to_offsets(-(-last_starts // CHUNK_STRIDE) + 1)
    text_indices = offsets_to_text_indices(offsets)
    starts = np.minimum(
        (np.arange(len(text_indices)) - offsets[text_indices]) * CHUNK_STRIDE,
        last_starts[text_indices],
    )
    windows = np.lib.stride_tricks.sliding_window_view(
        np.pad(data, (0, CHUNK_BYTES)), CHUNK_BYTES
    )
    chunks = windows[byte_offsets[text_indices] + starts].astype(np.int16)
    chunks[np.arange(CHUNK_BYTES) >= np.diff(byte_offsets)[text_indices, None]] = (
        _PADDING
    )
    return chunks, offsets


def _pool_features(pooled: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    activations = np.maximum(pooled, 0, dtype=np.float64)
    means = np.add.reduceat(activations, offsets[:-1]) / np.diff(offsets)[:, None]
    return np.hstack([means, np.maximum.reduceat(activations, offsets[:-1])])


def train(texts: pa.Array, labels: np.ndarray, config: TrainingConfig) -> Network:
    """Minimise the log loss with Adam. Without examples, every score is 0.5."""
    if config.width > CHUNK_BYTES - CHUNK_STRIDE + 1:
        raise ValueError(
            "a filter wider than the chunks' overlap would miss parts of a text"
        )
    rng = np.random.default_rng(config.seed)
    kernels = rng.normal(0, 0.1, (config.width, _PADDING + 1, config.filters))
    network = Network(
        kernels.astype(np.float32), np.zeros(2 * config.filters), np.zeros(1)
    )
    moments = [np.zeros((2, *param.shape)) for param in network]
    for step in range(1, config.steps + 1 if len(labels) else 0):
        batch_indices = rng.integers(len(labels), size=config.batch_size)
        grads = network.gradient(texts.take(batch_indices), labels[batch_indices])
        lr = config.learning_rate * min(1, 2 * (1 - step / (config.steps + 1)))
        for param, grad, (mean, mean_sq) in zip(network, grads, moments):
            mean += 0.1 * (grad - mean)
            mean_sq += 0.001 * (grad**2 - mean_sq)
            param -= (
                lr
                * mean
                / (1 - 0.9**step)
                / (np.sqrt(mean_sq / (1 - 0.999**step)) + 1e-6)
            )
    return network


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> Network:
    """Fit a network on a hash-based sample of the documents with a `label` of 0 or 1.

    `labels` has `doc_id` and `label`. Null ids, other labels and ids with both labels are ignored.
    """
    valid_labels = (
        labels.where(F.col("label").isin(0, 1))
        .groupBy(doc_id())
        .agg(F.avg("label").alias("label"))
        .where(F.col("label").isin(0, 1))
    )
    # Downsample first so that each partition doesn't send `max_documents` rows to the sort.
    sample_key = F.pmod(F.xxhash64("doc_id"), F.lit(max(valid_labels.count(), 1)))
    valid_labels = valid_labels.where(sample_key < 4 * config.max_documents)
    texts = docs.select(doc_id(), F.coalesce("text", F.lit("")).alias("text"))
    sizes = texts.groupBy("doc_id").agg(F.count("*"), F.sum(F.octet_length("text")))
    candidates = (
        sizes.join(valid_labels, "doc_id")
        .sort(sample_key, "doc_id")
        .limit(config.max_documents)
    )
    labels_by_id = {}
    remaining_rows = config.max_documents
    remaining_bytes = config.max_bytes
    for key, n_rows, n_bytes, label in candidates.collect():
        if n_rows <= remaining_rows and n_bytes <= remaining_bytes:
            labels_by_id[key] = label
            remaining_rows = remaining_rows - n_rows
            remaining_bytes = remaining_bytes - n_bytes
    id_table = pa.table({"doc_id": pa.array(list(labels_by_id), pa.int64())})
    sampled_ids = F.broadcast(docs.sparkSession.createDataFrame(id_table))
    sample = texts.join(sampled_ids, "doc_id").toArrow()
    sample = sample.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    targets = np.array([labels_by_id[key] for key in sample["doc_id"].to_pylist()])
    return train(sample["text"].combine_chunks(), targets, config)


def score_quality(docs: DataFrame, network: Network) -> DataFrame:
    """Return `doc_id` and `score`, the probability of label 1, for each row.

    The score depends only on the text, which is never truncated. Null text is scored as empty text,
    which is one chunk of padding. Null and duplicate ids are passed through. Other columns are
    ignored regardless of name, and empty input returns no rows.
    """

    def score_batch(batch: pa.RecordBatch) -> Columns:
        return {"doc_id": batch["doc_id"], "score": network.scores(batch["text"])}

    return map_slices(
        docs.select(doc_id(), "text"), score_batch, "doc_id bigint, score double"
    )

"""Pack documents into training sequences of several allowed lengths using best-fit decreasing.

Documents are split only if they exceed the maximum sequence length. The pieces are hash-partitioned
into bounded-size shards, and each shard is packed in descending order of piece size. Each piece is
assigned to the open sequence with the tightest fit, regardless of its length. If none has capacity,
a new sequence is opened using the length with the lowest cost per token. Finally, each sequence is
resized to the cheapest length that fits its contents.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastleg.llm.corpus import ROW_KEY_SCHEMA, row_key
from lastleg.llm.tasks import Columns, map_groups, map_slices
from lastleg.llm.tokens import count_tokens, encoding_of, read_vocabulary
from lastleg.operators.joins import join_null_safe
from lastleg.operators.lineage import written

SHARD_PIECES = 20_000


def compute_training_costs(
    lengths: Sequence[int] = (512, 1024, 2048, 4096, 8192),
    overhead: float = 128,
    attention_parity: float = 32_768,
) -> dict[int, float]:
    """Return the training cost of each sequence length, in token equivalents.

    The cost is the sum of a fixed `overhead`, a linear term and a quadratic attention term.
    `attention_parity` is the length at which the attention term equals the linear term.
    """
    return {
        length: overhead + length + length**2 / attention_parity for length in lengths
    }


def pack_best_fit(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int], list[int]]:
    """Return the sequence ID and offset of each piece, and the length of each sequence."""
    sequence_ids, offsets, loads = [], [], []
    open_sequences: list[tuple[int, int]] = []
    remaining_tokens = sum(sizes)
    for size in sizes:
        best_fit_index = bisect_left(open_sequences, (size, 0))
        if best_fit_index < len(open_sequences):
            capacity, sequence_id = open_sequences.pop(best_fit_index)
        else:
            unit_costs = (
                (cost / min(n, remaining_tokens), n)
                for n, cost in costs.items()
                if n >= size
            )
            capacity = min(unit_costs)[1]
            sequence_id = len(loads)
            loads.append(0)
        sequence_ids.append(sequence_id)
        offsets.append(loads[sequence_id])
        loads[sequence_id] += size
        remaining_tokens -= size
        if capacity > size:
            insort(open_sequences, (capacity - size, sequence_id))
    lengths = [
        min((cost, n) for n, cost in costs.items() if n >= load)[1] for load in loads
    ]
    return sequence_ids, offsets, lengths


def pack_documents(
    docs: DataFrame,
    costs: Mapping[int, float] | None = None,
    vocabulary_path: str | None = None,
    shard_pieces: int = SHARD_PIECES,
) -> DataFrame:
    """Assign each document piece to a sequence. `costs` maps the allowed lengths to their cost.

    Returns `doc_id`, `piece_no`, `token_start` (the offset within the document), `n_tokens`,
    `sequence_id`, `sequence_offset` and `sequence_length`. Every token is in exactly one piece.

    Null or empty texts produce no rows. Oversized texts produce full sequences plus a remainder.
    IDs may be null or duplicated, and duplicate rows are packed once per occurrence. Ties in piece
    size are broken by ID, so the result is independent of partitioning. Extra columns are ignored
    regardless of name, and empty input returns no rows.
    """
    layout = _compute_layout(
        docs, costs or compute_training_costs(), vocabulary_path, shard_pieces
    )
    return layout.select("row_key.doc_id", *layout.columns[1:])


def build_packed_sequences(
    docs: DataFrame,
    costs: Mapping[int, float] | None = None,
    vocabulary_path: str | None = None,
    shard_pieces: int = SHARD_PIECES,
) -> DataFrame:
    """Build the token sequences for the layout returned by `pack_documents`.

    Each row has `sequence_id` and `tokens`, plus the pieces' `doc_ids` and `offsets` for building
    an attention mask. Padding to `sequence_length` is left to the trainer.
    """
    costs = costs or compute_training_costs()
    max_length = max(costs)
    vocabulary = docs.sparkSession.sparkContext.broadcast(
        read_vocabulary(vocabulary_path)
    )

    def tokenize_batch(batch: pa.RecordBatch) -> Columns:
        row_indices, piece_numbers, pieces = [], [], []
        for row_index, text in enumerate(batch["text"].to_pylist()):
            tokens = encoding_of(vocabulary.value).encode_ordinary(text or "")
            for piece_no, start in enumerate(range(0, len(tokens), max_length)):
                row_indices.append(row_index)
                piece_numbers.append(piece_no)
                pieces.append(tokens[start : start + max_length])
        keys = batch["row_key"].take(pa.array(row_indices, pa.int64()))
        return {"row_key": keys, "piece_no": piece_numbers, "tokens": pieces}

    texts = docs.select(row_key("text").alias("row_key"), "text").dropDuplicates(
        ["row_key"]
    )
    tokens = map_slices(
        texts, tokenize_batch, f"{ROW_KEY_SCHEMA}, piece_no bigint, tokens array<int>"
    )
    layout = _compute_layout(docs, costs, vocabulary_path, shard_pieces)
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("sequence_offset", "row_key.doc_id", "tokens"))
    )
    return (
        join_null_safe(layout, tokens, ["row_key", "piece_no"], "inner")
        .groupBy("sequence_id", "sequence_length")
        .agg(
            F.flatten(sorted_pieces["tokens"]).alias("tokens"),
            sorted_pieces["doc_id"].alias("doc_ids"),
            sorted_pieces["sequence_offset"].alias("offsets"),
        )
    )


def _compute_layout(
    docs: DataFrame,
    costs: Mapping[int, float],
    vocabulary_path: str | None,
    shard_pieces: int,
) -> DataFrame:
    if min(costs) < 1:
        raise ValueError("sequence lengths must be positive")
    max_length = max(costs)
    vocabulary = docs.sparkSession.sparkContext.broadcast(
        read_vocabulary(vocabulary_path)
    )

    def count_batch_tokens(batch: pa.RecordBatch) -> Columns:
        return {
            "row_key": batch["row_key"],
            "total": count_tokens(batch["text"], vocabulary.value),
        }

    texts = docs.select(row_key("text").alias("row_key"), "text")
    token_counts = map_slices(
        texts, count_batch_tokens, f"{ROW_KEY_SCHEMA}, total bigint"
    ).where(F.col("total") > 0)
    token_counts = written(
        token_counts.groupBy("row_key", "total").agg(F.count("*").alias("copies"))
    )
    n_pieces = F.ceil(F.col("total") / max_length)
    total_pieces = token_counts.agg(F.sum(n_pieces * F.col("copies"))).first()[0] or 1
    n_shards = math.ceil(total_pieces / shard_pieces)

    # Number duplicate rows to spread them across shards. Explode in two stages to bound array size.
    pieces = (
        token_counts.withColumn(
            "first", F.explode(F.sequence(F.lit(1), "copies", F.lit(2**16)))
        )
        .withColumn("last", F.least("copies", F.col("first") + 2**16 - 1))
        .withColumn("copy", F.explode(F.sequence("first", "last")))
        .withColumn("piece_no", F.explode(F.sequence(F.lit(0), n_pieces - 1)))
        .select(
            F.pmod(F.xxhash64("row_key", "piece_no", "copy"), F.lit(n_shards)).alias(
                "shard"
            ),
            "row_key",
            "piece_no",
            F.least(
                F.col("total") - F.col("piece_no") * max_length, F.lit(max_length)
            ).alias("n_tokens"),
        )
    )

    def pack_shard(shard: pa.Table) -> Columns:
        tie_breakers = [(name, "ascending") for name in ("row_key", "piece_no")]
        shard = shard.sort_by([("n_tokens", "descending"), *tie_breakers])
        sequence_ids, offsets, lengths = pack_best_fit(
            shard["n_tokens"].to_pylist(), costs
        )
        return {
            **{name: shard[name] for name in ("row_key", "piece_no", "n_tokens")},
            "token_start": shard["piece_no"].to_numpy() * max_length,
            "sequence_id": np.array(sequence_ids) * n_shards
            + shard["shard"][0].as_py(),
            "sequence_offset": offsets,
            "sequence_length": np.array(lengths)[sequence_ids],
        }

    numeric_columns = "piece_no token_start n_tokens sequence_id sequence_offset sequence_length".split()
    schema = ", ".join(
        [ROW_KEY_SCHEMA, *(f"{name} bigint" for name in numeric_columns)]
    )
    return map_groups(pieces, "shard", pack_shard, schema)

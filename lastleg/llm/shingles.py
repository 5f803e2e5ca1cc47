"""Convert documents to word shingle sets and prune the sets that cannot have a near-duplicate.

Each shingle is identified by a 64-bit hash, and each set by `set_id`, a 128-bit hash of its shingles.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from lastleg.llm.arrays import (
    factorize,
    mix64,
    lengths_to_offsets,
    find_run_starts,
    split_words,
    to_byte_arrays,
)
from lastleg.llm.corpus import ROW_KEY_SCHEMA
from lastleg.llm.tasks import Columns, map_groups, map_slices
from lastleg.operators.joins import prefilter_by_keys
from lastleg.operators.lineage import written

BUCKET_POSTINGS = 2**21

_MULTIPLE_OWNERS = 0


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct `width`-word shingle hashes, after ASCII lowercasing.

    A text with fewer than `width` words produces a single shingle of all its words.
    """
    words = split_words(pc.ascii_lower(texts))
    lengths = np.diff(words.offsets)
    remaining = np.repeat(words.offsets[1:], lengths) - np.arange(words.offsets[-1])
    hashes = np.pad(words.hashes(), (0, width))
    shingles = np.zeros(len(remaining), np.int64)
    for offset in range(width):
        shingles = mix64(
            shingles + hashes[offset : offset + len(shingles)] * (remaining > offset)
        )
    counts = np.maximum(lengths - width + 1, lengths > 0)
    sorted_shingles = (
        np.sort(shingles[start : start + n]) for start, n in zip(words.offsets, counts)
    )
    return [
        text_shingles[find_run_starts(text_shingles)]
        for text_shingles in sorted_shingles
    ]


def _to_owner_id(set_id: bytes) -> int:
    """Return a compact, nonzero 64-bit set ID to shuffle with each of the set's shingles."""
    return int.from_bytes(set_id[:8], "big", signed=True) or 1


def describe_sets(texts: DataFrame, width: int) -> DataFrame:
    """Return `row_key`, `set_id`, `owner` (the compact set ID) and `n_shingles` for each `text`."""

    def describe_batch(batch: pa.RecordBatch) -> Columns:
        sets = build_shingle_sets(batch["text"], width)
        set_ids = [xxh3_128_digest(shingles.tobytes()) for shingles in sets]
        return {
            "row_key": batch["row_key"],
            "set_id": set_ids,
            "owner": list(map(_to_owner_id, set_ids)),
            "n_shingles": list(map(len, sets)),
        }

    return map_slices(
        texts,
        describe_batch,
        f"{ROW_KEY_SCHEMA}, set_id binary, owner bigint, n_shingles bigint",
    )


def find_candidate_sets(
    texts: DataFrame, set_metadata: DataFrame, width: int, min_percent: int
) -> DataFrame:
    """Return `set_id` and `shingles` for distinct sets with at least `min_percent` shared shingles.

    Only these sets can reach that similarity with a different set. In most corpora, this prunes
    most documents before their shingles are exploded into rows.
    """
    grouped_sets = set_metadata.where(F.col("n_shingles") > 0).groupBy(
        "set_id", "owner", "n_shingles"
    )
    n_postings = set_metadata.agg(F.sum("n_shingles")).first()[0] or 1
    exclusive_counts = _count_exclusive_shingles(
        texts, width, math.ceil(n_postings / BUCKET_POSTINGS)
    )
    n_shared = F.col("n_shingles") - F.coalesce("n_exclusive", F.lit(0))
    candidate_keys = written(
        grouped_sets.agg(F.min("row_key").alias("row_key"))
        .join(exclusive_counts, "owner", "left")
        .where(100 * n_shared >= min_percent * F.col("n_shingles"))
        .select("row_key", "set_id")
    )

    def shingle_batch(batch: pa.RecordBatch) -> Columns:
        sets = build_shingle_sets(batch["text"], width)
        shingles = pa.ListArray.from_arrays(
            lengths_to_offsets(list(map(len, sets))), np.concatenate(sets)
        )
        return {"set_id": batch["set_id"], "shingles": shingles}

    candidate_texts = prefilter_by_keys(
        texts, candidate_keys, ["row_key"]
    ).dropDuplicates(["row_key"])
    candidate_texts = candidate_texts.join(candidate_keys, "row_key")
    return map_slices(
        candidate_texts, shingle_batch, "set_id binary, shingles array<bigint>"
    )


def _count_exclusive_shingles(
    texts: DataFrame, width: int, n_buckets: int
) -> DataFrame:
    """Return `n_exclusive` per `owner`: a lower bound on the number of shingles unique to the set.

    Postings are shuffled in packed arrays, with each shingle reduced to a bucket and 32 more hash
    bits. Collisions only make a shingle appear shared, which is safe. Shingles shared by several
    sets in a slice are emitted once, so frequent shingles don't cause bucket skew.
    """

    def build_postings(batch: pa.RecordBatch) -> Columns:
        sets = {
            xxh3_128_digest(hashes.tobytes()): hashes
            for hashes in build_shingle_sets(batch["text"], width)
        }
        ids, shingles = factorize(np.concatenate(list(sets.values())))
        owners = np.empty(len(shingles), np.int64)
        owners[ids] = np.repeat(
            list(map(_to_owner_id, sets)), list(map(len, sets.values()))
        )
        owners[np.bincount(ids) > 1] = _MULTIPLE_OWNERS
        return _pack_postings((shingles >> 32) % n_buckets, owners, shingles)

    def count_in_bucket(bucket: pa.Table) -> Columns:
        owners, hashes = _unpack_postings(bucket)
        sort_order = np.argsort(hashes)
        owners = owners[sort_order]
        starts = find_run_starts(hashes[sort_order])
        min_owner = np.minimum.reduceat(owners, starts)
        max_owner = np.maximum.reduceat(owners, starts)
        exclusive_owners, counts = np.unique(
            min_owner[(min_owner == max_owner) & (min_owner != _MULTIPLE_OWNERS)],
            return_counts=True,
        )
        return _pack_postings(exclusive_owners % n_buckets, exclusive_owners, counts)

    def sum_by_owner(bucket: pa.Table) -> Columns:
        owners, counts = _unpack_postings(bucket)
        ids, distinct_owners = factorize(owners)
        return {
            "owner": distinct_owners,
            "n_exclusive": np.bincount(ids, counts).astype(np.int64),
        }

    packed_schema = "bucket int, owners binary, numbers binary"
    postings = map_slices(texts.select("text"), build_postings, packed_schema)
    counts = map_groups(
        _repartition_by_bucket(postings, n_buckets),
        "bucket",
        count_in_bucket,
        packed_schema,
    )
    output_schema = "owner bigint, n_exclusive bigint"
    return map_groups(
        _repartition_by_bucket(counts, n_buckets), "bucket", sum_by_owner, output_schema
    )


def _repartition_by_bucket(df: DataFrame, n_buckets: int) -> DataFrame:
    """Assign one partition per bucket, since hash partitioning so few keys would cause skew."""
    return df.repartitionById(n_buckets, "bucket")


def _pack_postings(
    buckets: np.ndarray, owners: np.ndarray, numbers: np.ndarray
) -> Columns:
    """Serialize `owners` and the low 32 bits of `numbers` to bytes, with one row per bucket."""
    sort_order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    starts = find_run_starts(buckets[sort_order])

    def to_binary_array(values: np.ndarray) -> pa.Array:
        offsets = np.append(starts, len(values)).astype(np.int32) * values.itemsize
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
        return pa.Array.from_buffers(pa.binary(), len(starts), buffers)

    return {
        "bucket": buckets[sort_order[starts]],
        "owners": to_binary_array(owners[sort_order]),
        "numbers": to_binary_array(numbers.astype(np.int32)[sort_order]),
    }


def _unpack_postings(bucket: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    owners, numbers = (
        to_byte_arrays(bucket[name].combine_chunks())[0]
        for name in ("owners", "numbers")
    )
    return owners.view(np.int64), numbers.view(np.int32)

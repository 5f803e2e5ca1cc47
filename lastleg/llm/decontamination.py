"""Find documents that contain an exact or approximate match of a benchmark item.

Items are indexed by their random-walk embeddings (see `cgk`), and the index is broadcast so the
corpus is never shuffled. A sliding window of each item size starts at every word. Windows that
share too few bigrams with the items provably cannot match and are pruned. The rest are embedded
and looked up, and each collision is verified with the exact edit distance.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastleg.llm.arrays import mix64, normalize_words, concat_ranges, split_words
from lastleg.llm.cgk import SAMPLED_COORDINATES, WindowIndex
from lastleg.llm.corpus import ROW_KEY_SCHEMA, filter_rows, row_key
from lastleg.llm.tasks import Columns, map_slices
from lastleg.operators.lineage import written

# The embedding's distortion is quadratic in the number of edits, so longer items are indexed in
# segments. By the pigeonhole principle, one segment has at most its proportional share of edits.
_MAX_WINDOW_WORDS = 64
_SIZE_RATIO = 1.25
_PAIR_BITS = 22
_WINDOWS_PER_BATCH = 2**12
_TEXT_SPACING = 2**32


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching passages against benchmark items.

    A passage may differ by up to `max_edit_percent` of the item's words through insertions,
    deletions or substitutions. Passages at that limit are found with probability at least `recall`,
    and exact matches are always found. Items shorter than `min_words` match by chance and are
    ignored. Items are indexed in blocks of about `block_bytes`. Each block's index is roughly ten
    times that size and is broadcast for one pass over the corpus.
    """

    max_edit_percent: int = 20
    recall: float = 0.98
    min_words: int = 5
    block_bytes: int = 2**22

    def __post_init__(self):
        if not 0 <= self.max_edit_percent <= 30 or self.min_words < SAMPLED_COORDINATES:
            raise ValueError(
                f"allow 0 to 30% of edits, and no fewer than {SAMPLED_COORDINATES} words"
            )

    def edits(self, n_words: int) -> int:
        return n_words * self.max_edit_percent // 100


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return `doc_id`, `item_id`, the item's `n_words` and the minimum `edits` for each match.

    `benchmark` has `item_id` and `text`. Texts are compared word by word, ignoring case,
    punctuation and whitespace; in Chinese and Japanese every character is a word.

    Null and empty texts on either side never match, and long texts are not truncated. A document
    yields one row per item it contains, regardless of how often the item occurs. Ids may be null or
    duplicated: duplicate items count once, and duplicate documents are each reported. Other columns
    are ignored regardless of name, and empty input returns no rows.
    """
    matches = _find_matches(docs, benchmark, config)
    return matches.select("row_key.doc_id", *matches.columns[1:])


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows flagged by `find_contamination`, preserving all columns."""
    return filter_rows(
        docs, row_key("text"), _find_matches(docs, benchmark, config), "anti"
    )


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    texts = docs.select(row_key("text").alias("row_key"), "text")
    items = benchmark.select(F.col("item_id").cast("bigint"), "text")
    items = items.dropna(subset="text").distinct()
    total_bytes = items.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 1
    n_blocks = math.ceil(total_bytes / config.block_bytes)
    block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
    matches = (
        _match_block(texts, items.where(block_id == i), config) for i in range(n_blocks)
    )
    return reduce(DataFrame.union, matches)


def _match_block(texts: DataFrame, items: DataFrame, config: MatchConfig) -> DataFrame:
    block = items.toArrow().sort_by([("text", "ascending"), ("item_id", "ascending")])
    item_ids = block["item_id"].to_pylist()
    index = texts.sparkSession.sparkContext.broadcast(
        ItemIndex(block["text"].combine_chunks(), config)
    )

    def search_batch(batch: pa.RecordBatch) -> Columns:
        hits = np.array(list(index.value.search(batch["text"])), np.int64).reshape(
            -1, 4
        )
        return {
            "row_key": batch["row_key"].take(hits[:, 0]),
            "item_id": [item_ids[item_idx] for item_idx in hits[:, 1]],
            "n_words": hits[:, 2],
            "edits": hits[:, 3],
        }

    schema = f"{ROW_KEY_SCHEMA}, item_id bigint, n_words bigint, edits bigint"
    matches = written(map_slices(texts, search_batch, schema))
    index.unpersist()
    return matches


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = normalize_words(split_words(texts))
    return words.hashes(), words.offsets


def min_edit_distance(pattern: Sequence[int], words: Sequence[int]) -> int:
    """Return the minimum edit distance from `pattern` to any passage of `words` (Myers, 1999)."""
    word_masks: dict[int, int] = {}
    for pos, word in enumerate(pattern):
        word_masks[word] = word_masks.get(word, 0) | 1 << pos
    full_mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    vert_pos, vert_neg = full_mask, 0
    distance = min_distance = len(pattern)
    for word in words:
        match_mask = word_masks.get(word, 0) | vert_neg
        diag_zero = ((match_mask & vert_pos) + vert_pos ^ vert_pos) | match_mask
        horiz_pos = vert_neg | full_mask & ~(diag_zero | vert_pos)
        horiz_neg = diag_zero & vert_pos
        distance += (horiz_pos >> last_bit) - (horiz_neg >> last_bit)
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
        vert_pos = (horiz_neg << 1 | ~(horiz_pos << 1 | diag_zero)) & full_mask
        min_distance = min(min_distance, distance)
    return min_distance


def _hash_bigrams(words: np.ndarray) -> np.ndarray:
    return (mix64(words[:-1]) + words[1:]) & (2**_PAIR_BITS - 1)


def _union_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the distinct integers in the ranges [start, end). Both inputs must be sorted."""
    starts = np.maximum(starts, np.append(starts[:1], ends[:-1]))
    return concat_ranges(starts, np.maximum(ends - starts, 0))


class _WindowGroup(NamedTuple):
    """The item segments of one window size, with each segment's item index and start offset.

    An edit breaks at most two bigrams, so a match has at least `min_pairs` within `reach` words.
    """

    windows: WindowIndex
    items: np.ndarray
    starts: np.ndarray
    min_pairs: int
    reach: int


class ItemIndex:
    """A search index over one block of benchmark items."""

    def __init__(self, texts: pa.Array, config: MatchConfig):
        words, offsets = _hash_words(texts)
        self._matching = config
        self._items = np.split(words, offsets[1:-1])
        self._sizes: list[_WindowGroup] = []
        self._sizes_with_pair = np.zeros(2**_PAIR_BITS, np.uint16)
        segments = [
            (item_idx, positions[0], item[positions])
            for item_idx, item in enumerate(self._items)
            if len(item) >= config.min_words
            for positions in np.array_split(
                np.arange(len(item)), -(-len(item) // _MAX_WINDOW_WORDS)
            )
        ]
        segments.sort(key=lambda segment: len(segment[2]))
        for _, group in groupby(
            segments, lambda segment: int(math.log(len(segment[2]), _SIZE_RATIO))
        ):
            item_indices, starts, sequences = zip(*group)
            max_edits = [config.edits(len(seq)) for seq in sequences]
            for seq in sequences:
                self._sizes_with_pair[_hash_bigrams(seq)] |= 1 << len(self._sizes)
            index = WindowIndex.build(sequences, max_edits, config.recall)
            min_bigrams = min(
                len(seq) - 1 - 2 * edits for seq, edits in zip(sequences, max_edits)
            )
            max_span = index.width + max(max_edits)
            self._sizes.append(
                _WindowGroup(
                    index,
                    np.array(item_indices),
                    np.array(starts),
                    min_bigrams,
                    max_span,
                )
            )

    def search(self, texts: pa.Array) -> Iterator[tuple[int, int, int, int]]:
        """Yield (text index, item index, item length, edit distance) for each match."""
        words, offsets = _hash_words(texts)
        candidates = sorted(set(self._candidates(words, offsets)))
        for (text_idx, item_idx), group in groupby(
            candidates, lambda candidate: candidate[:2]
        ):
            item = self._items[item_idx].tolist()
            text_words = words[offsets[text_idx] : offsets[text_idx + 1]]
            starts = np.array([start for _, _, start in group])
            positions = _union_ranges(
                *np.clip(
                    [starts - len(item), starts + 3 * len(item)], 0, len(text_words)
                )
            )
            passages = np.split(
                text_words[positions], np.flatnonzero(np.diff(positions) > 1) + 1
            )
            edits = min(
                min_edit_distance(item, passage.tolist()) for passage in passages
            )
            if edits <= self._matching.edits(len(item)):
                yield text_idx, item_idx, len(item), edits

    def _candidates(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, item index, implied start of the item) for each hash collision."""
        group_masks = self._sizes_with_pair[_hash_bigrams(words)]
        hits = np.flatnonzero(group_masks)
        hit_rows = np.searchsorted(offsets, hits, "right") - 1
        # Space texts far apart so that a window can start before its text but never spans two.
        spaced_hits = (
            hits - offsets[hit_rows] + hit_rows * _TEXT_SPACING + _TEXT_SPACING // 2
        )
        group_masks = group_masks[hits] * (hits + 1 < offsets[hit_rows + 1])
        for bit, group in enumerate(self._sizes):
            group_hits = spaced_hits[group_masks >> bit & 1 == 1]
            last_hits = group_hits[group.min_pairs - 1 :]
            candidate_starts = _union_ranges(
                last_hits + 2 - group.reach, group_hits[: len(last_hits)] + 1
            )
            for i in range(0, len(candidate_starts), _WINDOWS_PER_BATCH):
                text_indices, starts = np.divmod(
                    candidate_starts[i : i + _WINDOWS_PER_BATCH], _TEXT_SPACING
                )
                starts -= _TEXT_SPACING // 2
                positions = (offsets[text_indices] + starts)[:, None] + np.arange(
                    group.windows.width
                )
                in_bounds = (positions >= offsets[text_indices, None]) & (
                    positions < offsets[text_indices + 1, None]
                )
                windows = np.where(in_bounds, words.take(positions, mode="clip"), -1)
                rows, segments = group.windows.collisions(windows)
                columns = (
                    text_indices[rows],
                    group.items[segments],
                    starts[rows] - group.starts[segments],
                )
                yield from zip(*(column.tolist() for column in columns))

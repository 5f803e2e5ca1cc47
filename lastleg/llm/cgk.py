"""Find text windows within a small edit distance of an indexed word sequence.

The embedding of Chakraborty, Goldenberg and Koucký (2016) is a random walk over a window: each
step emits the current word and advances depending on a random bit determined by the step and word.
After an edit, two walks diverge until they resynchronize, so a small edit distance becomes a small
Hamming distance. Sampling a few coordinates gives a locality-sensitive hash (LSH) for Hamming
distance, repeated over enough walks to reach the target recall. Words are 64-bit hashes throughout.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from lastleg.llm.arrays import factorize, find_sorted, mix64

SAMPLED_COORDINATES = 3

_SAMPLES_PER_WALK = 8
_MAX_WALKS = 1024
_TRIALS = 1000
_END_SYMBOL = 0
_CELLS_PER_BATCH = 2**20


class Hashing(NamedTuple):
    """LSH parameters: multipliers `coins[step, walk]` and sampled steps `samples[walk, sample]`."""

    coins: np.ndarray
    samples: np.ndarray

    @classmethod
    def draw(cls, width: int, n_walks: int, rng: np.random.Generator) -> "Hashing":
        # A walk takes two steps per word on average.
        n_steps = 2 * width
        multipliers = rng.integers(2**63, size=(n_steps, n_walks)) * 2 + 1
        shuffled_steps = rng.random((n_walks, _SAMPLES_PER_WALK, n_steps)).argsort(
            axis=2
        )
        return cls(multipliers, np.sort(shuffled_steps[:, :, :SAMPLED_COORDINATES]))

    def walk(self, windows: np.ndarray) -> np.ndarray:
        """Return the walk positions in the flattened windows, with shape (step, walk, window).

        The words at those positions form the embedding. Each window must end with `_END_SYMBOL`,
        which stops its walks.
        """
        words = windows.ravel()
        positions = np.empty((*self.coins.shape, len(windows)), np.int64)
        positions[0] = np.arange(len(windows)) * windows.shape[1]
        for step, multipliers in enumerate(self.coins[:-1]):
            positions[step + 1] = positions[step] + (
                words[positions[step]] * multipliers[:, None] < 0
            )
        return positions

    def keys(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of window indices and hash keys.

        Samples that repeat a position or read the end symbol collide too often and are skipped.
        """
        walk_ids = np.arange(self.coins.shape[1])[:, None, None]
        table_ids = np.arange(self.samples[..., 0].size).reshape(len(walk_ids), -1, 1)
        batch_size = max(_CELLS_PER_BATCH // self.coins.size, 1)
        window_indices = [np.zeros(0, np.int64)]
        hash_keys = [np.zeros(0, np.int64)]
        for start in range(0, len(windows), batch_size):
            padded = np.pad(
                windows[start : start + batch_size],
                ((0, 0), (0, 1)),
                constant_values=_END_SYMBOL,
            )
            positions = self.walk(padded)[self.samples, walk_ids]
            words = padded.ravel()[positions]
            keys = table_ids
            for coordinate in range(SAMPLED_COORDINATES):
                keys = mix64(keys + words[:, :, coordinate])
            is_valid = (np.diff(positions, axis=2) > 0).all(axis=2) & (
                words[:, :, -1] != _END_SYMBOL
            )
            window_indices.append(start + np.nonzero(is_valid)[2])
            hash_keys.append(keys[is_valid])
        return np.concatenate(window_indices), np.concatenate(hash_keys)


class WindowIndex(NamedTuple):
    """An LSH index of similar-length word sequences: sorted `keys` and their sequences, `runs`."""

    width: int
    hashing: Hashing
    keys: np.ndarray
    runs: np.ndarray

    @classmethod
    def build(
        cls,
        sequences: Sequence[np.ndarray],
        max_edits: Sequence[int],
        recall: float,
        seed: int = 0,
    ) -> "WindowIndex":
        """Build an index with enough walks to reach `recall` on sequences with `max_edits` edits.

        Recall is estimated on randomly edited sequences, using only the window aligned with their
        start. Adjacent windows can also collide, so recall in a search is higher. An unedited
        sequence is always found.
        """
        rng = np.random.default_rng(seed)
        width = max(map(len, sequences))
        originals = np.full((len(sequences), width), _END_SYMBOL)
        for row, sequence in zip(originals, sequences):
            row[: len(sequence)] = sequence
        source_indices = rng.integers(len(sequences), size=_TRIALS)
        trials = np.stack(
            [
                _apply_random_edits(sequences[i], max_edits[i], width, rng)
                for i in source_indices
            ]
        )
        n_walks = 2
        while n_walks <= _MAX_WALKS:
            hashing = Hashing.draw(width, n_walks, rng)
            if _collision_rate(hashing, originals[source_indices], trials) >= recall:
                sequence_indices, keys = hashing.keys(originals)
                if np.bincount(sequence_indices, minlength=len(sequences)).all():
                    order = np.argsort(keys)
                    return cls(
                        width,
                        hashing,
                        keys[order],
                        sequence_indices[order].astype(np.int32),
                    )
            n_walks += (n_walks + 1) // 2
        raise ValueError(
            f"no number of walks reaches a recall of {recall}; allow fewer edits"
        )

    def collisions(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (window, sequence) index pairs that share a hash key."""
        # Deduplicate windows so that repetitive text is embedded only once.
        codes, uniques = factorize(mix64(windows + np.arange(self.width)).sum(axis=1))
        unique_indices = np.empty(len(uniques), np.int64)
        unique_indices[codes] = np.arange(len(windows))
        window_indices, keys = self.hashing.keys(windows[unique_indices])
        query_indices, key_indices = find_sorted(self.keys, keys)
        pairs = np.unique(window_indices[query_indices] << 32 | self.runs[key_indices])
        rows, pair_indices = find_sorted(pairs >> 32, codes)
        return rows, pairs[pair_indices] & (2**32 - 1)


def _apply_random_edits(
    sequence: np.ndarray, n_edits: int, width: int, rng: np.random.Generator
) -> np.ndarray:
    """Randomly edit a sequence and return its first `width` words, padded with random words."""
    words = sequence.tolist()
    random_words = rng.integers(1, 2**63, size=n_edits + width).tolist()
    for relative_pos, edit_type in rng.random((n_edits, 2)):
        pos = int(relative_pos * len(words))
        n_removed, n_added = ((1, 1), (1, 0), (0, 1))[int(3 * edit_type)]
        words[pos : pos + n_removed] = [random_words.pop()] * n_added
    return np.array((words + random_words)[:width])


def _collision_rate(hashing: Hashing, left: np.ndarray, right: np.ndarray) -> float:
    (left_rows, left_keys), (right_rows, right_keys) = hashing.keys(left), hashing.keys(
        right
    )
    match_indices, _ = find_sorted(
        np.sort(right_keys + right_rows), left_keys + left_rows
    )
    return len(np.unique(left_rows[match_indices])) / len(left)

"""Utilities for batches of texts stored as flat arrays.

The values of all texts are concatenated. `offsets` has one more entry than there are texts, and
text `i` maps to `values[offsets[i]:offsets[i + 1]]`. Null texts are treated as empty.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_text_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the text that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length pair."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def sum_by_text(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum each text's values, returning 0 for texts with no values."""
    is_nonempty = np.diff(offsets) > 0
    sums = np.zeros((len(is_nonempty), *values.shape[1:]), dtype)
    sums[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], axis=0, dtype=dtype
    )
    return sums


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode `values` as `(ids, uniques)` such that `uniques[ids]` equals `values`."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary.to_numpy()


def find_sorted(keys: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Binary-search sorted `keys` for all index pairs `(i, j)` where `queries[i] == keys[j]`."""
    starts = np.searchsorted(keys, queries, "left")
    in_bounds = np.flatnonzero(starts < len(keys))
    matched = in_bounds[keys[starts[in_bounds]] == queries[in_bounds]]
    counts = np.searchsorted(keys, queries[matched], "right") - starts[matched]
    return np.repeat(matched, counts), concat_ranges(starts[matched], counts)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to 64-bit integers."""
    bits = values.view(np.uint64)
    bits = (bits ^ (bits >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> 27)) * np.uint64(0x94D049BB133111EB)
    return (bits ^ (bits >> 31)).view(np.int64)


def to_byte_arrays(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and offsets of a string (UTF-8) or binary array."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def encode_byte_ngrams(data: np.ndarray, offsets: np.ndarray, n: int) -> np.ndarray:
    """Encode the n-gram ending at each byte as a big-endian integer; `n` must be at most 7.

    Positions before the start of a text are padded with 255, which never occurs in UTF-8.
    """
    padded = np.concatenate([np.zeros(8, np.uint8), data])
    ngrams = np.ndarray(len(data) + 1, ">i8", padded, strides=1)[1:] & (256**n - 1)
    for pos in range(n - 1):
        ngrams[offsets[:-1][np.diff(offsets) > pos] + pos] |= 256**n - 256 ** (pos + 1)
    return ngrams


class TokenizedTexts(NamedTuple):
    """A batch of texts with words encoded as indices into a shared vocabulary."""

    ids: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word. Unlike ids, hashes are stable across batches."""
        vocab_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        hashes = np.fromiter(
            map(xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )
        return hashes.view(np.int64)[self.ids]


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace (space, and tab through carriage return)."""
    token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.filter(is_word).dictionary_encode()
    offsets = lengths_to_offsets(is_word)[token_lists.offsets.to_numpy()]
    return TokenizedTexts(
        encoded.indices.to_numpy().astype(np.int64), offsets, encoded.dictionary
    )


def normalize_words(words: TokenizedTexts) -> TokenizedTexts:
    """NFKC-normalize and lowercase words, then split them into alphanumeric tokens.

    Each Han, Hiragana or Katakana character becomes a separate token.
    """
    normalized = pc.utf8_lower(pc.utf8_normalize(words.vocabulary, "NFKC"))
    normalized = pc.replace_substring(normalized, "ß", "ss")
    boundary = r"([\p{Han}\p{Hiragana}\p{Katakana}])|[^\pL\pM\pN]+"
    subtokens = split_words(pc.replace_substring_regex(normalized, boundary, r" \1 "))
    counts = np.diff(subtokens.offsets)[words.ids]
    ids = subtokens.ids[concat_ranges(subtokens.offsets[words.ids], counts)]
    return TokenizedTexts(
        ids, lengths_to_offsets(counts)[words.offsets], subtokens.vocabulary
    )

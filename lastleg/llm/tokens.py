"""Tokenization and token counting with a byte-level BPE vocabulary."""

import base64
import os
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken

from lastleg.llm.arrays import sum_by_text, to_byte_arrays

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# Splits text before the BPE merges are applied. Whitespace is matched 1,024 characters at a time,
# since a run of a million would overflow the regex engine's stack.
_PRETOKENIZE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s{1,1024}(?!\S)|\s+"""
# Lookup table of the bytes that can start a whitespace character in UTF-8.
_IS_SPACE_LEAD_BYTE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_MAX_CACHED_WORDS = 2**18
_MAX_CACHED_WORD_LENGTH = 32


def read_vocabulary(path: str | None = None) -> bytes:
    """Read a tiktoken rank file, defaulting to `DEFAULT_VOCABULARY` in `$TOKENIZER_DIR`."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("give the path of a vocabulary, or set TOKENIZER_DIR")
    return Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    ).read_bytes()


@lru_cache(maxsize=1)
def encoding_of(vocabulary: bytes) -> tiktoken.Encoding:
    lines = map(bytes.split, vocabulary.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "own", pat_str=_PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


class _TokenCountCache(dict):
    """Bounded cache of token counts per word. Only short words are cached."""

    def __init__(self, vocabulary: bytes):
        self._encode = encoding_of(vocabulary).encode_ordinary

    def __missing__(self, word: str) -> int:
        count = len(self._encode(word))
        if len(self) < _MAX_CACHED_WORDS and len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = count
        return count


_get_token_count_cache = lru_cache(maxsize=1)(_TokenCountCache)


def count_tokens(texts: pa.Array, vocabulary: bytes) -> np.ndarray:
    """Return the exact number of tokens in each text.

    The space before a word always starts a new token, so texts are split there and each distinct
    word is encoded only once.
    """
    data, offsets = to_byte_arrays(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[: len(data[1:])] = (data[:-1] == ord(" ")) & ~_IS_SPACE_LEAD_BYTE[
        data[1:]
    ]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
    words = pa.Array.from_buffers(
        pa.large_string(), len(boundaries) - 1, buffers
    ).dictionary_encode()
    unique_words = words.dictionary.to_numpy(zero_copy_only=False)
    counts = np.fromiter(
        map(_get_token_count_cache(vocabulary).__getitem__, unique_words), np.int64
    )
    return sum_by_text(
        counts[words.indices.to_numpy()], np.searchsorted(boundaries, offsets)
    )

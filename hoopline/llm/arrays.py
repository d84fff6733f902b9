"""Executor-side helpers for processing text as flat NumPy arrays.

A ragged array is a flat array plus *offsets*: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 4 << 20

# Odd constants from the SplitMix64 generator.
_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


def iter_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices of roughly ``target_bytes`` each, to bound a task's memory usage."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy())
    boundaries = np.flatnonzero(
        np.diff(end_offsets // target_bytes, prepend=-1)
    ).tolist()
    return (slice(start, stop) for start, stop in pairwise([*boundaries, len(texts)]))


def release_memory() -> None:
    """Release memory freed by Arrow and NumPy back to the operating system."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to ragged array offsets."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element of a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start.nonzero()[0]


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    return sorted_values[run_starts(sorted_values)]


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(list_array: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Convert an Arrow list array without nulls to a ragged array."""
    return list_array.flatten().to_numpy(), lengths_to_offsets(
        list_array.value_lengths().to_numpy()
    )


def to_utf8_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Convert texts to a ragged array of UTF-8 bytes."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        bytes(memoryview(data or b"")[offsets[0] : offsets[-1]]),
        offsets - offsets[0],
    )


def from_utf8_bytes(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array of UTF-8 bytes to an Arrow string array."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.string(), len(offsets) - 1, buffers)


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert texts to a ragged array of Unicode code points."""
    data, _ = to_utf8_bytes(texts)
    code_points = np.frombuffer(data.decode().encode("utf-32-le"), np.uint32)
    return code_points, lengths_to_offsets(pc.utf8_length(texts).to_numpy())


def letter_lookup_table() -> np.ndarray:
    """Return a boolean array, indexed by code point, that is true for letters."""
    return np.char.isalpha(np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1"))


def split_on_whitespace(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace into a ragged array of non-empty tokens."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    offsets = lengths_to_offsets(token_lists.value_lengths().to_numpy())
    # Leading or trailing whitespace produces an empty token.
    is_word = pc.binary_length(tokens).to_numpy() > 0
    if is_word.all():
        return tokens, offsets
    return tokens.filter(is_word), offsets - np.searchsorted(
        np.flatnonzero(~is_word), offsets
    )


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded tokens, stored as a ragged array of indices into ``vocabulary``."""

    codes: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        tokens, offsets = split_on_whitespace(texts)
        encoded = pc.dictionary_encode(tokens)
        return cls(encoded.indices.to_numpy(), offsets, encoded.dictionary)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token."""
        vocab_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64)[
            self.codes
        ]


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Return an order-sensitive hash of every ``n`` consecutive hashes along the last axis."""
    num_ngrams = max(hashes.shape[-1] - n + 1, 0)
    ngrams = np.full((*hashes.shape[:-1], num_ngrams), _GAMMA)
    for shift in range(n):
        ngrams ^= hashes[..., shift : shift + num_ngrams]
        ngrams *= _MULTIPLIER
        ngrams ^= ngrams >> np.uint64(29)
    return ngrams

"""Winnowing (Schleimer, Wilkerson and Aiken, 2003) for matching word windows of items in texts.

The minimum of every ``w`` consecutive k-gram hashes is a *fingerprint*. A window of ``w + k - 1``
words contains exactly ``w`` k-grams, so it has the same fingerprint wherever it occurs. Matching
on fingerprints and then verifying the full windows therefore produces no false negatives.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from hoopline.llm.arrays import (
    TokenizedTexts,
    distinct,
    from_utf8_bytes,
    ngram_hashes,
    concat_ranges,
    offsets_to_row_indices,
    run_starts,
    to_utf8_bytes,
)

# Non-alphanumeric ASCII characters are word separators, and A-Z are lowercased.
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(
    _SEPARATORS + string.ascii_uppercase.encode(),
    b" " * len(_SEPARATORS) + string.ascii_lowercase.encode(),
)
_FILTER_BITS = 22


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Normalise and tokenize the texts, returning a ragged array of word hashes."""
    data, offsets = to_utf8_bytes(texts)
    words = TokenizedTexts.of(
        from_utf8_bytes(data.translate(_NORMALIZATION_TABLE), offsets)
    )
    return words.hashes(), words.offsets


@dataclass(frozen=True, order=True)
class Winnower:
    """Computes ``gram``-word fingerprints that detect every shared span of ``guarantee`` words."""

    gram: int
    guarantee: int

    @classmethod
    def for_length(cls, length: int, window: int) -> Winnower:
        """Return the winnower for windows of ``length`` words.

        Lengths below ``window`` round down to a power of two, so they share winnowers and need
        fewer passes.
        """
        guarantee = window if length >= window else 1 << length.bit_length() - 1
        return cls(min(guarantee, guarantee // 2 + 2), guarantee)

    def fingerprints(self, hashes: np.ndarray) -> np.ndarray:
        """Return the fingerprint of the ``guarantee``-word span starting at each position."""
        gram_hashes = ngram_hashes(hashes, self.gram)
        num_spans = max(len(hashes) - self.guarantee + 1, 0)
        min_hashes = gram_hashes[:num_spans].copy()
        for shift in range(1, self.guarantee - self.gram + 1):
            np.minimum(
                min_hashes, gram_hashes[shift : shift + num_spans], out=min_hashes
            )
        return min_hashes

    def per_text(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (text index, fingerprint) pairs with consecutive duplicates removed."""
        fingerprints = self.fingerprints(hashes)
        rows = offsets_to_row_indices(offsets)
        is_within_text = rows[: len(fingerprints)] == rows[self.guarantee - 1 :]
        rows = rows[: len(fingerprints)][is_within_text]
        fingerprints = fingerprints[is_within_text]
        first_indices = run_starts(fingerprints + rows.view(np.uint64))
        return rows[first_indices], fingerprints[first_indices]


def window_lengths(offsets: np.ndarray, window: int) -> np.ndarray:
    """Return each item's window length: its word count, capped at ``window``."""
    return np.minimum(np.diff(offsets), window)


def _span_hashes(hashes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    if len(starts) * length > len(hashes):
        return ngram_hashes(hashes, length)[starts]
    return ngram_hashes(hashes[starts[:, None] + np.arange(length)], length)[:, 0]


def _filter_indices(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.int64) & (1 << _FILTER_BITS) - 1


def _search_sorted(
    sorted_array: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the ``values`` present in ``sorted_array``, and their indices in it."""
    indices = np.searchsorted(sorted_array, values).clip(max=len(sorted_array) - 1)
    is_found = sorted_array[indices] == values
    return is_found, indices[is_found]


class _Windows:
    """Lookup table of the distinct item windows of one length, with their fingerprints and items."""

    def __init__(
        self,
        hashes: np.ndarray,
        offsets: np.ndarray,
        items: np.ndarray,
        length: int,
        window: int,
    ) -> None:
        self.length = length
        self.winnower = Winnower.for_length(length, window)
        counts = np.diff(offsets)[items] - length + 1
        starts = concat_ranges(offsets[items], counts)
        self.fingerprints = distinct(self.winnower.fingerprints(hashes)[starts])
        window_hashes = _span_hashes(hashes, starts, length)
        order = np.argsort(window_hashes, kind="stable")
        window_hashes = window_hashes[order]
        items = np.repeat(items, counts)[order]
        unique_indices = run_starts(window_hashes + items.view(np.uint64))
        window_hashes = window_hashes[unique_indices]
        self.items = items[unique_indices].astype(np.int32)
        self.item_offsets = np.append(run_starts(window_hashes), len(window_hashes))
        self.hashes = window_hashes[self.item_offsets[:-1]]

    def items_of(self, rows: np.ndarray, windows: np.ndarray) -> np.ndarray:
        """Expand (text, window) pairs into (text, item) pairs, each packed into one integer."""
        pairs = distinct(rows << 32 | windows)
        rows, windows = pairs >> 32, pairs & 0xFFFFFFFF
        counts = self.item_offsets[windows + 1] - self.item_offsets[windows]
        items = self.items[concat_ranges(self.item_offsets[windows], counts)]
        return np.repeat(rows, counts) << 32 | items


@dataclass(frozen=True)
class Matches:
    """Search result: a per-word match mask over the texts, and the distinct (text, item) pairs."""

    is_hit: np.ndarray
    offsets: np.ndarray
    rows: np.ndarray
    items: np.ndarray


class WindowIndex:
    """Index of every ``window``-word span in the items. Shorter items are indexed whole."""

    def __init__(self, items: pa.Array, window: int) -> None:
        hashes, offsets = word_hashes(items)
        lengths = window_lengths(offsets, window)
        self._tables = [
            _Windows(hashes, offsets, np.flatnonzero(lengths == length), length, window)
            for length in distinct(lengths[lengths > 0]).tolist()
        ]
        self._may_match = np.zeros(1 << _FILTER_BITS, bool)
        for table in self._tables:
            self._may_match[_filter_indices(table.fingerprints)] = True

    def search(self, texts: pa.Array) -> Matches:
        """Find all occurrences of the indexed windows in ``texts``."""
        hashes, offsets = word_hashes(texts)
        is_hit = np.zeros(len(hashes), bool)
        pairs = [np.empty(0, np.int64)]
        for table, starts in self._fingerprint_hits(hashes):
            rows = np.searchsorted(offsets, starts, side="right") - 1
            is_within_text = starts + table.length <= offsets[rows + 1]
            starts = starts[is_within_text]
            rows = rows[is_within_text]
            is_match, windows = _search_sorted(
                table.hashes, _span_hashes(hashes, starts, table.length)
            )
            for shift in range(table.length):
                is_hit[starts[is_match] + shift] = True
            pairs.append(table.items_of(rows[is_match], windows))
        unique_pairs = distinct(np.concatenate(pairs))
        return Matches(is_hit, offsets, unique_pairs >> 32, unique_pairs & 0xFFFFFFFF)

    def _fingerprint_hits(
        self, hashes: np.ndarray
    ) -> Iterator[tuple[_Windows, np.ndarray]]:
        """Yield each window table with the candidate positions whose fingerprint it contains."""
        for winnower in {table.winnower for table in self._tables}:
            fingerprints = winnower.fingerprints(hashes)
            starts = np.flatnonzero(self._may_match[_filter_indices(fingerprints)])
            for table in self._tables:
                if table.winnower == winnower:
                    yield table, starts[
                        _search_sorted(table.fingerprints, fingerprints[starts])[0]
                    ]

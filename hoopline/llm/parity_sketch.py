"""Shingle sets and their parity sketches.

Each shingle's hash selects one bit of the sketch and flips it. Shingles common to two sets flip the
same bits in both, so the Hamming distance between two sketches is at most the size of the sets'
symmetric difference (Mitzenmacher, Pagh and Pham, 2014).

The sketch is divided into one-byte segments. If two sets differ in at most ``slack`` shingles, then
by the pigeonhole principle at least one of any ``slack + 1`` segments has the same shingles in both.
Single bytes would often collide, so a segment's *join key* is the XOR of the full hashes assigned
to it.

The slack grows with set size, so each *size band* has its own sketch width. Band ``b`` covers the
pairs whose larger set has more than ``2 ** (b - 1)`` and at most ``2 ** b`` shingles.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hoopline.llm.arrays import TokenizedTexts, distinct, ngram_hashes, run_starts

# All small sets share one band, which has enough segments to distinguish them.
_FIRST_BAND = 7


@dataclass(frozen=True)
class ParitySketcher:
    """Builds sketches to match ``width``-word shingle sets at ``percent`` Jaccard similarity."""

    width: int = 5
    percent: int = 75

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError("width must be positive, and percent from 1 to 100")

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's distinct shingle hashes in sorted order.

        A non-empty text with fewer than ``width`` words forms a single shingle.
        """
        words = TokenizedTexts.of(pc.ascii_lower(texts))
        hashes = words.hashes()
        shingles = ngram_hashes(hashes, self.width)
        for start, stop in pairwise(words.offsets.tolist()):
            if stop - start >= self.width:
                yield distinct(shingles[start : stop - self.width + 1])
            else:
                yield ngram_hashes(hashes[start:stop], max(stop - start, 1))

    @property
    def most_bands(self) -> int:
        """The maximum number of bands, and therefore sketches, per set."""
        return 1 + (99 // self.percent).bit_length()

    def bands(self, size: int) -> range:
        """Return the bands in which a set can match: its own and those of larger similar sets."""
        if size == 0:
            return range(0)
        max_match_size = size * 100 // self.percent
        first_band, last_band = (
            max((count - 1).bit_length(), _FIRST_BAND)
            for count in (size, max_match_size)
        )
        return range(first_band, last_band + 1)

    def slack(self, size: int, band: int) -> int:
        """Return the maximum symmetric difference between a set and a similar set in ``band``."""
        max_match_size = min(size * 100 // self.percent, 1 << band)
        return (size + max_match_size) * (100 - self.percent) // (100 + self.percent)

    def segments(self, band: int) -> int:
        """Return the segment count: a power of two well above any slack, to allow key selection."""
        return max(1 << (self.slack(1 << band, band) * 3 // 2).bit_length(), 64)

    def bits(self, shingles: np.ndarray, band: int) -> np.ndarray:
        """Return the parity sketch packed into 64-bit words."""
        num_bits = 8 * self.segments(band)
        flip_counts = np.bincount(
            _hash_partition(shingles, num_bits), minlength=num_bits
        )
        return np.packbits(flip_counts & 1).view(np.int64)

    def keys(self, shingles: np.ndarray, band: int) -> np.ndarray:
        """Return join keys in segment order, padded with empty segments to at least ``slack + 1``."""
        num_segments = self.segments(band)
        segment_ids = _hash_partition(shingles, num_segments)
        keys = np.bitwise_xor.reduceat(shingles, run_starts(segment_ids)).view(np.int64)
        num_missing = self.slack(len(shingles), band) + 1 - len(keys)
        if num_missing > 0:
            keys = np.append(
                keys, np.setdiff1d(np.arange(num_segments), segment_ids)[:num_missing]
            )
        return keys ^ (band << 48)

    def leading_keys(self, shingles: np.ndarray, band: int) -> np.ndarray:
        """Return the prefix keys. At most ``slack`` are missing from a similar set's prefix."""
        num_extra_keys = self.segments(band) // 16
        return self.keys(shingles, band)[
            : self.slack(len(shingles), band) + num_extra_keys
        ]


def _hash_partition(hashes: np.ndarray, num_partitions: int) -> np.ndarray:
    """Map each hash to one of ``num_partitions`` equal ranges, which must be a power of two."""
    return (hashes >> np.uint64(65 - num_partitions.bit_length())).view(np.int64)

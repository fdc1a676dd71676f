"""Word shingling and the set partitioning scheme used by the similarity join index.

See Deng et al., "An Efficient Partition Based Method for Exact Set Similarity Joins" (2015). Shingles are hashed
into segments. If two sets have unequal subsets in a segment, they differ there by at least one shingle, and by at
least two if deleting one shingle does not make the subsets equal. Each such check is one step; a pair that fails more
steps than the maximum distance allowed by the threshold cannot be similar.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from contactlake.llm.arrays import (
    find_run_boundaries,
    splitmix64,
    iter_text_slices,
    iter_utf8_texts,
)
from contactlake.llm.words import WordBatch

_ODD_MULTIPLIER = 0x9E3779B97F4A7C15
# Small enough for a slice's arrays to fit in the CPU cache.
_SLICE_BYTES = 1 << 17


class SetPartition(NamedTuple):
    """A set's partitioning in one size `band`: the number of `segments`, and the `steps` needed for full recall."""

    band: int
    segments: int
    steps: int


class Similarity(NamedTuple):
    """A Jaccard similarity threshold of `numerator / denominator` over sets of `width`-word shingles."""

    width: int
    numerator: int
    denominator: int

    @classmethod
    def at_least(cls, threshold: float, width: int = 5) -> "Similarity":
        """Create an instance from a decimal threshold, stored as a ratio so that comparisons use integer arithmetic."""
        if not 0 < threshold <= 1 or width < 1:
            raise ValueError(
                "threshold must be above 0 and at most 1, and width at least 1"
            )
        return cls(width, *Fraction(str(threshold)).as_integer_ratio())

    def shingles(self, text: bytes) -> set[bytes]:
        """Return a text's distinct word shingles, ASCII-lowercased. Fewer than `width` words form a single shingle."""
        words = text.lower().split()
        return set(
            map(
                b" ".join,
                zip(
                    *(words[shift:] for shift in range(min(self.width, len(words)))),
                    strict=False
                ),
            )
        )

    def shingle_hashes(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the shingle set of each text as an array of unsigned 64-bit hashes."""
        for text_slice in iter_text_slices(texts, _SLICE_BYTES):
            words = WordBatch(
                [text.lower() for text in iter_utf8_texts(texts[text_slice])]
            )
            word_hashes = words.hashes()
            window_hashes = _rolling_hash(word_hashes, self.width)
            for start, end in pairwise(words.bounds.tolist()):
                if end - start < self.width:
                    yield _rolling_hash(word_hashes[start:end], end - start)
                else:
                    hashes = np.sort(window_hashes[start : end - self.width + 1])
                    yield hashes[find_run_boundaries(hashes)[:-1]]

    def max_distance(self, size: int, other_size: int) -> int:
        """Return the maximum size of the symmetric difference between two similar sets of the given sizes."""
        return (
            (size + other_size)
            * (self.denominator - self.numerator)
            // (self.denominator + self.numerator)
        )

    def partitions(self, size: int) -> Iterator[SetPartition]:
        """Yield the partitioning for each band in which a non-empty set of this size can have a match.

        A band covers all sizes with the same bit length, and a pair is compared in the band of its larger set. Each
        band has about a sixth more segments than its largest sets require, so every set can select the cheapest ones.
        """
        max_match_size = size * self.denominator // self.numerator
        for band in range(size.bit_length(), max_match_size.bit_length() + 1):
            band_max_size = (1 << band) - 1
            segments = self.max_distance(band_max_size, band_max_size) * 7 // 6 + 3
            yield SetPartition(
                band,
                segments,
                self.max_distance(size, min(band_max_size, max_match_size)) + 1,
            )


def _rolling_hash(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` words."""
    hashes = word_hashes
    for shift in range(1, width):
        hashes = hashes[:-1] * _ODD_MULTIPLIER + word_hashes[shift:]
    return splitmix64(hashes)

"""Build word shingle sets and compare them within a tile. This code runs on executors."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import xxhash

# An odd constant with well-mixed bits: 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BITS_PER_SHINGLE, _LEAST_BITS = 4, 1024


@dataclass(frozen=True)
class Similarity:
    """Two texts match if the Jaccard similarity of their shingle sets is at least ``min_percent``."""

    shingle_words: int = 5
    min_percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "shingle_words must be positive, and min_percent within 1 to 100"
            )

    def shingles(self, text: bytes | None) -> np.ndarray:
        """Return the distinct shingles of UTF-8 text as sorted 64-bit hashes.

        Words are split on ASCII whitespace, and only A-Z is lowercased. A text with fewer than
        ``shingle_words`` words yields one shingle, and a text with no words yields none.
        """
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, (text or b"").lower().split()), np.uint64
        )
        if not word_hashes.size:
            return word_hashes
        hashes = np.sort(
            rolling_hashes(word_hashes, min(self.shingle_words, word_hashes.size))
        )
        return hashes[np.append(True, hashes[1:] != hashes[:-1])]

    def least_overlap(self, size: int) -> int:
        """Return the minimum overlap between a set of ``size`` shingles and any matching set."""
        return -(-size * self.min_percent // 100)

    def needed_overlap(self, total_size: int) -> int:
        """Return the minimum overlap for a match between two sets whose sizes sum to ``total_size``."""
        return -(-total_size * self.min_percent // (100 + self.min_percent))

    def links(self, overlap: np.ndarray, total_size: np.ndarray) -> np.ndarray:
        return 100 * overlap >= self.min_percent * (total_size - overlap)

    def band_limits(self) -> list[int]:
        """Return each band's maximum set size. Matching sets fall in the same or adjacent bands."""
        limits = [1]
        while limits[-1] < 1 << 31:
            limits.append(
                max(limits[-1] + 1, limits[-1] * 100 // min(self.min_percent, 95))
            )
        return limits


def rolling_hashes(word_hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return one hash per sliding window of ``window_size`` word hashes."""
    num_windows = max(word_hashes.size - window_size + 1, 0)
    hashes = word_hashes[:num_windows]
    for offset in range(1, window_size):
        hashes = (hashes ^ (hashes >> np.uint64(29))) * _HASH_MULTIPLIER + word_hashes[
            offset : offset + num_windows
        ]
    return hashes


def bitmap(shingles: np.ndarray) -> np.ndarray:
    """Build a set's bitmap signature by flipping one bit per shingle. Its width is a power of two.

    Shared shingles flip the same bits, so the symmetric difference of two sets is at least the
    Hamming distance of their bitmaps. This gives an upper bound on their overlap (Sandes et al.,
    "Bitmap Filter: Speeding up Exact Set Similarity Joins", 2020).
    """
    num_bits = max(_LEAST_BITS, 1 << (_BITS_PER_SHINGLE * shingles.size).bit_length())
    flip_counts = np.bincount(
        shingles.view(np.int64) >> 24 & num_bits - 1, minlength=num_bits
    )
    return np.packbits(flip_counts & 1).view(np.uint64)


class ShingleSetBlock:
    """Shingle sets of similar size. Only :meth:`overlaps` and :meth:`links` need the sorted arrays.

    ``max_overlaps`` gives an additional upper bound on each set's overlap with any matching set.
    """

    def __init__(
        self,
        similarity: Similarity,
        sizes: np.ndarray,
        max_overlaps: np.ndarray,
        bitmaps: Sequence[np.ndarray],
        sets: Sequence[np.ndarray] = (),
    ):
        self._similarity = similarity
        self.sizes = sizes
        self._rooms = max_overlaps
        self._sets = sets
        # XOR-folding a bitmap is equivalent to building it at the smaller width.
        width = min(signature.size for signature in bitmaps)
        folded = [
            np.bitwise_xor.reduce(signature.reshape(-1, width)) for signature in bitmaps
        ]
        self._bitmaps = np.stack(folded)

    def overlap_bounds(self, index: int, others: np.ndarray) -> np.ndarray:
        hamming_distances = np.bitwise_count(
            self._bitmaps[others] ^ self._bitmaps[index]
        ).sum(1, np.int64)
        max_overlaps = self._rooms[others].clip(max=self._rooms[index])
        return np.minimum(
            (self.sizes[index] + self.sizes[others] - hamming_distances) // 2,
            max_overlaps,
        )

    def overlaps(self, index: int, others: np.ndarray) -> np.ndarray:
        """Compute the exact size of each intersection by binary search on the sorted arrays."""
        shingles = self._sets[index]
        other_shingles = np.concatenate([self._sets[other] for other in others])
        is_shared = (
            shingles.take(np.searchsorted(shingles, other_shingles), mode="clip")
            == other_shingles
        )
        return np.add.reduceat(
            is_shared, np.cumsum(self.sizes[others]) - self.sizes[others]
        )

    def candidates(self, index: int, others: np.ndarray) -> np.ndarray:
        """Return the indices in ``others`` that pass the bitmap filter, likeliest match first."""
        bounds = self.overlap_bounds(index, others)
        total_sizes = self.sizes[index] + self.sizes[others]
        is_candidate = self._similarity.links(bounds, total_sizes)
        return others[is_candidate][
            np.argsort(total_sizes[is_candidate] - 2 * bounds[is_candidate])
        ]

    def links(self, index: int, candidates: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield each candidate that matches the set at ``index``, with the intersection size."""
        if candidates.size:
            overlaps = self.overlaps(index, candidates)
            is_match = self._similarity.links(
                overlaps, self.sizes[index] + self.sizes[candidates]
            )
            yield from zip(candidates[is_match].tolist(), overlaps[is_match].tolist())

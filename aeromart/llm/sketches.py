"""Shingle sets, MinHash bands and odd sketches of single texts, for use inside tasks."""

import math
from dataclasses import dataclass

import numpy as np
import xxhash

SHINGLES_PER_STEP = 512
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SimilarityConfig:
    """When two texts are near duplicates, and how candidates for that are found.

    Texts are linked if their sets of `shingle_words`-word shingles have a Jaccard similarity of
    `percent` or more. With the defaults, a pair right at the threshold is overlooked about once in
    150,000 times, and a pair at 80% once in 20 million.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 32
    band_samples: int = 4
    samples: int = 256
    sketch_bits: int = 1024
    seed: int = 0

    def __post_init__(self) -> None:
        if self.bands * self.band_samples > self.samples or self.sketch_bits % 64:
            raise ValueError(
                "bands must fit in the samples, and sketches fill 64-bit words"
            )

    def shingles(self, text: bytes) -> np.ndarray:
        """The sorted, distinct 64-bit hashes of all shingles; a shorter text is one shingle."""
        words = np.fromiter(
            map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        width = min(self.shingle_words, len(words))
        hashes = words[: len(words) - width + 1]
        for offset in range(1, width):
            hashes = hashes * _HASH_MULTIPLIER + words[offset : offset + len(hashes)]
        hashes.sort()
        return np.delete(hashes, np.flatnonzero(hashes[1:] == hashes[:-1]))

    def permutations(self) -> np.ndarray:
        """An odd factor per sample; multiplying by it permutes the 64-bit hashes."""
        factors = np.random.default_rng(self.seed).integers(
            1 << 64, size=self.samples, dtype="u8"
        )
        return factors | np.uint64(1)

    def signature(
        self, shingles: np.ndarray, factors: np.ndarray
    ) -> tuple[np.ndarray, bytes]:
        """The bucket of each band, and the odd sketch (Mitzenmacher, Pagh and Pham, 2014).

        Every MinHash sample flips one bit of the sketch. Samples that two texts share cancel in
        the XOR of their sketches, so the closer the texts are, the less noise is left.
        """
        minima = np.full(self.samples, np.iinfo(np.uint64).max)
        for start in range(0, len(shingles), SHINGLES_PER_STEP):
            permuted = shingles[start : start + SHINGLES_PER_STEP, None] * factors
            np.minimum(minima, permuted.min(axis=0), out=minima)
        mixed = (minima ^ (minima >> np.uint64(29))) * _HASH_MULTIPLIER
        banded = mixed[: self.bands * self.band_samples].reshape(self.bands, -1)
        bits = (mixed >> np.uint64(32)).astype(np.int64) % self.sketch_bits
        parities = np.bincount(bits, minlength=self.sketch_bits) & 1
        return banded.sum(axis=1).view(np.int64), np.packbits(parities).tobytes()

    def estimate(self, differing_bits: np.ndarray) -> np.ndarray:
        """The similarity that the population count of two sketches' XOR stands for."""
        even = np.maximum(1 - 2 * differing_bits / self.sketch_bits, 1e-9)
        return 1 + self.sketch_bits / (4 * self.samples) * np.log(even)

    def max_differing_bits(self) -> int:
        """The count that a pair at the threshold exceeds only by five standard deviations."""
        share, bits = self.percent / 100, self.sketch_bits
        load = 2 * self.samples * (1 - share) / bits
        sampling = share * (1 - share) / self.samples
        folding = bits * (math.exp(4 * load) - 1 - 4 * load) / (4 * self.samples) ** 2
        floor = share - 5 * math.sqrt(sampling + folding)
        return int(np.flatnonzero(self.estimate(np.arange(bits + 1)) >= floor)[-1])

    def links(self, own: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
        """For each of `others`, whether its full set is similar enough to `own`."""
        sizes = np.array([len(other) for other in others])
        theirs = np.concatenate(others)
        shared = own.take(own.searchsorted(theirs), mode="clip") == theirs
        common = np.add.reduceat(shared, sizes.cumsum() - sizes, dtype=np.int64)
        return 100 * common >= self.percent * (len(own) + sizes - common)


def compute_hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The XOR population counts of two stacks of sketches, given as rows of 64-bit words."""
    counts = np.zeros((len(left), len(right)), np.int32)
    step = max(1, (1 << 16) // max(right.size, 1))
    for start in range(0, len(left), step):
        words = left[start : start + step, None] ^ right
        counts[start : start + step] = np.bitwise_count(words).sum(
            axis=2, dtype=np.int32
        )
    return counts

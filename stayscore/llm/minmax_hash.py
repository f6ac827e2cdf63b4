"""Word shingle sets and their min-max hash signatures (Ji et al., 2013).

Under a random permutation, two sets have the same minimum with a probability equal to their Jaccard
similarity, and the same holds for the maximum. Keeping both gives two unbiased estimates per hash
evaluation. They are negatively correlated, so their mean has less variance than that of two minima.
"""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from stayscore.errors import ConfigurationError

# Fibonacci hashing multipliers: odd numbers near 2^64 and 2^32 divided by the golden ratio.
MIX_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_32 = np.uint32(0x9E3779B1)
SHINGLES_PER_STEP = 1_024
PARITY_BITS = 2_048
SKETCH_TYPE = (
    "struct<n_shingles: bigint, set_key: binary, signature: binary, parities: binary>"
)


@dataclass(frozen=True)
class JaccardSimilarity:
    """Match texts whose shingle sets have a Jaccard similarity of at least ``percent``.

    Words are split on ASCII whitespace, with ASCII letters lowercased. A shingle is
    ``shingle_words`` consecutive words, or all words of a shorter text. Signatures have enough LSH
    bands of ``band_values`` values that a pair exactly at the threshold shares no band with a
    probability below ``miss_rate``. Signature filtering adds at most a tenth of that rate in false
    negatives.
    """

    shingle_words: int = 5
    percent: int = 80
    band_values: int = 6
    miss_rate: float = 5e-6

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.band_values) < 1 or not 0 < self.percent <= 100:
            raise ConfigurationError(f"{self} needs positive sizes and a percentage")

    @cached_property
    def bands(self) -> int:
        """The number of LSH bands. Always even: half hold the minima and half the maxima."""
        band_miss_rate = max(
            1 - (self.percent / 100) ** self.band_values, self.miss_rate
        )
        return 2 * math.ceil(math.log(self.miss_rate) / math.log(band_miss_rate) / 2)

    @cached_property
    def least_agreement(self) -> int:
        """The minimum number of signature values that similar texts share with high probability."""
        signature_length = self.bands * self.band_values
        threshold = self.percent / 100
        binomial_pmf = np.ones(1)
        for _ in range(signature_length):
            binomial_pmf = np.convolve(binomial_pmf, [1 - threshold, threshold])
        return int(np.searchsorted(np.cumsum(binomial_pmf), self.miss_rate / 10))

    @cached_property
    def _permutations(self) -> tuple[np.ndarray, np.ndarray]:
        """Odd multipliers and offsets; each pair defines a permutation of the 32-bit integers."""
        shape = 2, self.bands * self.band_values // 2, 1
        multipliers, offsets = np.random.RandomState(0).randint(
            0, 2**32, shape, np.uint32
        )
        return multipliers | 1, offsets

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted 64-bit hashes of a text's distinct shingles."""
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        width = min(self.shingle_words, len(word_hashes))
        hashes = word_hashes[: len(word_hashes) - width + 1]
        for step in range(1, width):
            hashes = hashes * MIX_64
            hashes = (hashes ^ (hashes >> 29)) + word_hashes[step : step + len(hashes)]
        hashes = np.sort(hashes)
        return np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])

    def sketch(self, text: bytes) -> tuple:
        """Compute the ``SKETCH_TYPE`` fields for a text's shingle set.

        For an empty set, all fields except the size are None. Equal sets have the same key. The
        signature has one byte per minimum or maximum. The parity bitmap records, for each of
        ``PARITY_BITS`` hash buckets, whether it contains an odd number of shingles.
        """
        shingles = self.shingles(text)
        if not len(shingles):
            return 0, None, None, None
        multipliers, offsets = self._permutations
        hashes_32 = (shingles >> 32).astype(np.uint32)
        minima = np.uint32(2**32 - 1)
        maxima = np.uint32(0)
        for start in range(0, len(hashes_32), SHINGLES_PER_STEP):
            permuted = multipliers * hashes_32[start : start + SHINGLES_PER_STEP]
            permuted += offsets
            minima = np.minimum(minima, permuted.min(axis=1))
            maxima = np.maximum(maxima, permuted.max(axis=1))
        signature = (np.concatenate([minima, maxima]) * MIX_32 >> 24).astype(np.uint8)
        parities = np.packbits(
            np.bincount(hashes_32 % PARITY_BITS, minlength=PARITY_BITS) & 1
        )
        return (
            len(shingles),
            xxh3_128_digest(shingles),
            signature.tobytes(),
            parities.tobytes(),
        )

    def first_shared_band(
        self, signature: np.ndarray, other_signatures: np.ndarray
    ) -> np.ndarray:
        """Return the index of the first matching band for each candidate, assuming one matches."""
        matches = (other_signatures == signature).reshape(
            -1, self.bands, self.band_values
        )
        return matches.all(axis=2).argmax(axis=1)

    def parities_allow(
        self,
        size: int,
        parities: np.ndarray,
        other_sizes: np.ndarray,
        other_parities: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of candidates that pass the parity filter, which has no false negatives.

        Each differing bit implies a shingle in only one of the two sets (Sandes et al., 2020). For
        up to about a thousand shingles this detects nearly all differences, so even pairs just
        below the threshold are pruned.
        """
        hamming_distances = np.bitwise_count(other_parities ^ parities).sum(
            axis=1, dtype=np.int64
        )
        return (100 + self.percent) * hamming_distances <= (100 - self.percent) * (
            size + other_sizes
        )

    def may_be_alike(
        self,
        size: int,
        signature: np.ndarray,
        other_sizes: np.ndarray,
        other_signatures: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of candidates close enough in size and signature to compare exactly."""
        passes_size_filter = 100 * np.minimum(
            size, other_sizes
        ) >= self.percent * np.maximum(size, other_sizes)
        return passes_size_filter & (
            (other_signatures == signature).sum(axis=1) >= self.least_agreement
        )

    def are_alike(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether two full sets of :meth:`shingles` meet the Jaccard threshold."""
        intersection_size = len(np.intersect1d(left, right, assume_unique=True))
        return 100 * intersection_size >= self.percent * (
            len(left) + len(right) - intersection_size
        )

"""MinHash signatures over word shingles, with LSH banding and sequential Bayesian candidate pruning."""

from __future__ import annotations

import hashlib
import math
from itertools import accumulate

import numpy as np
import xxhash

# A signature stores one byte per permutation (b-bit MinHash) and is compared BATCH_BYTES at a time.
SIGNATURE_BYTES = 256
BATCH_BYTES = 32

# Number of shingles hashed under all permutations in one batch.
_SHINGLE_BATCH_SIZE = 512


def _min_matches(num_compared: int, match_rate: float, miss_probability: float) -> int:
    """Return the smallest match count for which P(true rate >= ``match_rate``) is at least ``miss_probability``.

    Under a uniform prior, m matches in n comparisons give the posterior Beta(m + 1, n - m + 1). Its mass above a given
    rate equals the probability of at most m successes in n + 1 trials at that rate.
    """
    trials = num_compared + 1
    pmf = (
        math.comb(trials, m) * match_rate**m * (1 - match_rate) ** (trials - m)
        for m in range(num_compared)
    )
    return sum(posterior < miss_probability for posterior in accumulate(pmf))


class Similarity:
    """A Jaccard similarity threshold of ``percent`` over shingles of ``shingle_words`` words.

    Text is split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than ``shingle_words`` words forms
    a single shingle. ``miss_probability`` bounds both the probability that a pair exactly at the threshold shares no
    band and the posterior probability that a pruned pair is similar. False negatives are far rarer for more similar
    pairs.
    """

    def __init__(
        self, shingle_words: int = 5, percent: int = 80, miss_probability: float = 1e-5
    ):
        if shingle_words < 1 or not 0 < percent <= 100:
            raise ValueError(
                "A shingle needs at least one word, and the percentage must be from 1 to 100."
            )
        self.shingle_words = shingle_words
        self.percent = percent
        # Different MinHash values still collide on the stored byte with probability 1/256.
        match_rate = percent / 100 + (1 - percent / 100) / 256
        widths = range(1, BATCH_BYTES + 1)
        valid_widths = (
            w
            for w in widths
            if (1 - match_rate**w) ** (SIGNATURE_BYTES // w) <= miss_probability
        )
        self.band_bytes = max(valid_widths, default=1)
        batch_ends = range(BATCH_BYTES, SIGNATURE_BYTES + 1, BATCH_BYTES)
        self.fewest_matches = {
            n: _min_matches(n, match_rate, miss_probability / len(batch_ends))
            for n in batch_ends
        }
        self._permutations = (
            np.random.default_rng(0).integers(
                1 << 32, size=SIGNATURE_BYTES, dtype=np.uint32
            )
            | 1
        )

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the text's full set of unhashed shingles."""
        words = text.lower().split()
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                )
            )
        )

    def holds(self, left: set, right: set) -> bool:
        """Return whether the exact Jaccard similarity of two non-empty sets meets the threshold."""
        overlap = len(left & right)
        return 100 * overlap >= self.percent * (len(left) + len(right) - overlap)

    def _hashes_of(self, words: list[bytes]) -> np.ndarray:
        hashes = word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        for offset in range(1, min(self.shingle_words, len(words))):
            hashes = hashes[:-1] * 0x9E3779B97F4A7C15 + word_hashes[offset:]
        hashes = np.sort(hashes)
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])

    def hashed_shingles(self, text: bytes) -> np.ndarray:
        """Return the text's full set of shingles as signed 64-bit hashes."""
        return self._hashes_of(text.lower().split()).view(np.int64)

    def sketch(self, text: bytes) -> tuple[int, bytes | None, bytes | None]:
        """Return the distinct shingle count, word digest and signature, or ``(0, None, None)`` given no words."""
        words = text.lower().split()
        if not words:
            return 0, None, None
        hashes = self._hashes_of(words)
        hashes32 = (hashes >> 32).astype(np.uint32) | 1
        min_hashes = np.full(SIGNATURE_BYTES, 0xFFFFFFFF, np.uint32)
        for start in range(0, len(hashes32), _SHINGLE_BATCH_SIZE):
            permuted = (
                hashes32[start : start + _SHINGLE_BATCH_SIZE, None] * self._permutations
            )
            np.minimum(min_hashes, permuted.min(axis=0), out=min_hashes)
        signature = ((min_hashes * 0x9E3779B1) >> 24).astype(np.uint8).tobytes()
        return len(hashes), hashlib.sha256(b" ".join(words)).digest(), signature

    def survivors(
        self, signature: np.ndarray, signatures: np.ndarray, candidates: np.ndarray
    ) -> np.ndarray:
        """Return the candidate row indices in ``signatures`` that pass every pruning batch (Satuluri et al., 2012)."""
        matches = np.zeros(len(candidates), np.int64)
        for end, min_matches in self.fewest_matches.items():
            if not len(candidates):
                break
            batch = slice(end - BATCH_BYTES, end)
            matches += (signatures[candidates, batch] == signature[batch]).sum(axis=1)
            candidates = candidates[matches >= min_matches]
            matches = matches[matches >= min_matches]
        return candidates

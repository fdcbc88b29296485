"""Shingle sets and their parity sketches.

Each shingle is XORed into one position of a sketch. Shingles shared by two sets cancel out, so the Hamming distance
between their sketches is a lower bound on the size of their symmetric difference.
"""

from dataclasses import dataclass

import numpy as np
import xxhash

from cytotally.llm.arrays import splitmix64_mix

# Number of low bits in a signature that store its size band.
BAND_BITS = 5

_ROLLING_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_shingles(text: bytes, shingle_size: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of a text's shingles of ``shingle_size`` words.

    If the text has fewer words, they form a single shingle. Words are split on ASCII whitespace, and only ASCII letters
    are lowercased.
    """
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
    )
    num_shingles = max(len(word_hashes) - shingle_size + 1, 1)
    hashes = word_hashes[:num_shingles]
    for offset in range(1, min(shingle_size, len(word_hashes))):
        hashes = (hashes ^ (hashes >> 29)) * _ROLLING_HASH_MULTIPLIER + word_hashes[
            offset : offset + num_shingles
        ]
    hashes = np.sort(hashes)
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def build_parity_sketch(hashes: np.ndarray, num_words: int) -> np.ndarray:
    """Build a sketch of ``num_words`` 64-bit words in which each shingle flips one bit."""
    flip_counts = np.bincount(
        (hashes % np.uint64(64 * num_words)).astype(np.intp), minlength=64 * num_words
    )
    return np.packbits(flip_counts & 1).view(np.uint64)


@dataclass(frozen=True)
class PigeonholeSignatures:
    """A signature scheme in which distinct sets with Jaccard similarity of at least ``percent`` always collide.

    A pair is matched in the size band of its smaller set, where band ``b`` covers sizes in ``[2**b, 2**(b + 1))``.
    Within that band, both sets are sketched into the same number of 64-bit blocks, at most :meth:`slack` of which can
    differ. If each set emits its ``slack + spare + 1`` most populated blocks, the two sets have at least ``spare + 1``
    emitted blocks in common.
    """

    percent: int

    def slack(self, size: int) -> int:
        """Return the maximum size of the symmetric difference between a set of this size and a similar set."""
        return size * (100 - self.percent) // self.percent

    @staticmethod
    def spare(band: int) -> int:
        """Return how many signatures a set may drop in this band, provided all sets use the same ordering."""
        return 1 + 2**band // 16

    def signatures(self, hashes: np.ndarray) -> np.ndarray:
        """Return a sorted set's signatures for its own band and for every band that could hold a smaller match."""
        size = len(hashes)
        if not self.slack(size):
            return np.empty(0, np.int64)
        min_match_size = -(-size * self.percent // 100)
        prefix_xors = np.concatenate(
            [np.zeros(1, np.uint64), np.bitwise_xor.accumulate(hashes)]
        )
        bands = range(min_match_size.bit_length() - 1, size.bit_length())
        return np.concatenate(
            [self._in_band(hashes, prefix_xors, band) for band in bands]
        ).view(np.int64)

    def _in_band(
        self, hashes: np.ndarray, prefix_xors: np.ndarray, band: int
    ) -> np.ndarray:
        max_size = 2 ** (band + 1) - 1
        # Use about 1.5 times as many blocks as are emitted to leave out empty blocks, which unrelated sets share.
        num_blocks = self.slack(max_size) * 3 // 2 + self.spare(band) + 6
        lower_bounds = np.arange(num_blocks, dtype=np.uint64) * np.uint64(
            2**64 // num_blocks
        )
        offsets = np.append(hashes.searchsorted(lower_bounds), len(hashes))
        num_signatures = self.slack(min(len(hashes), max_size)) + self.spare(band) + 1
        top_blocks = (offsets[:-1] - offsets[1:]).argsort(kind="stable")[
            :num_signatures
        ]
        block_xors = (
            prefix_xors[offsets[top_blocks]] ^ prefix_xors[offsets[top_blocks + 1]]
        )
        return splitmix64_mix(block_xors + lower_bounds[top_blocks]) << BAND_BITS | band

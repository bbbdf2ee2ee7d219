"""Compact MinHash fingerprints for estimating the Jaccard similarity of shingle sets.

One-permutation MinHash (Li, Owen and Zhang, 2012) hashes each shingle once and keeps the minimum
hash per bin. Empty bins are filled from non-empty bins by optimal densification (Shrivastava,
2017). Only the lowest bits of each bin are stored, and the estimate is corrected for random
collisions (Li and König, "b-Bit Minwise Hashing", 2010).
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    greatest,
    isnotnull,
    lit,
    lower,
    lpad,
    shiftrightunsigned,
    when,
    zip_with,
)

from mirqam.llm.batches import map_values, sanitize_text
from mirqam.llm.shingles import shingle_hashes

_WORD_BITS = 64
# SplitMix64 increment and multipliers.
_INCREMENT = 0x9E3779B97F4A7C15
_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


@dataclass(frozen=True)
class MinHasher:
    """Computes and compares MinHash fingerprints of ``bins * bits`` bits.

    With the defaults, a fingerprint is 128 bytes and the standard error is about 0.035 or less.
    """

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5

    def __post_init__(self):
        if self.bits not in (1, 2, 4, 8, 16) or self.bins * self.bits % _WORD_BITS:
            raise ValueError(
                "bins must have 1, 2, 4, 8 or 16 bits and fill whole 64-bit words"
            )
        if min(self.bins, self.shingle_words) < 1:
            raise ValueError("at least one bin and one word per shingle are needed")

    def fingerprint(self, text: Column | str) -> Column:
        """Return the fingerprint of the full text, packed into a non-null array of longs.

        The result depends only on the text. Null, empty and blank texts have the same fingerprint,
        and a text shorter than ``shingle_words`` words is treated as a single shingle.
        """
        bin_pair_ids = np.arange(self.bins * self.bins, dtype=np.uint64)
        probe_order = (
            _mix_bits(bin_pair_ids).reshape(self.bins, self.bins).astype(np.uint32)
        )
        sketch_fn = partial(self._sketch, probe_order=probe_order)
        return map_values(sanitize_text(text).cast("binary"), sketch_fn, "array<long>")

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Estimate the Jaccard similarity in [0, 1]. Return null if either fingerprint is null."""
        mismatches_per_word = zip_with(
            left, right, lambda a, b: self._differing_bins(a.bitwiseXOR(b))
        )
        mismatches = aggregate(
            mismatches_per_word, lit(0), lambda acc, count: acc + count
        )
        random_mismatches = self.bins * (1 - 2.0**-self.bits)
        both_not_null = isnotnull(left) & isnotnull(right)
        return when(
            both_not_null, greatest(1 - mismatches / random_mismatches, lit(0.0))
        )

    def _sketch(self, text: bytes, probe_order: np.ndarray) -> np.ndarray:
        hashes = shingle_hashes(text, self.shingle_words)
        if not len(hashes):
            hashes = np.zeros(1, np.uint64)
        bin_ids = ((hashes >> 32) * self.bins >> 32).astype(np.intp)
        minima = np.full(self.bins, np.iinfo(np.uint64).max, np.uint64)
        np.minimum.at(minima, bin_ids, hashes)

        # Densify: each empty bin copies the first non-empty bin in its own random probe order.
        is_filled = np.bincount(bin_ids, minlength=self.bins) > 0
        filled_bins = np.flatnonzero(is_filled)
        empty_bins = np.flatnonzero(~is_filled)
        minima[empty_bins] = minima[
            filled_bins[probe_order[empty_bins][:, filled_bins].argmin(axis=1)]
        ]

        # Salt by bin index so that random collisions are independent across copies of a minimum.
        low_bits = _mix_bits(minima + np.arange(self.bins, dtype=np.uint64)) & (
            (1 << self.bits) - 1
        )
        shifts = np.arange(0, _WORD_BITS, self.bits, dtype=np.uint64)
        return np.bitwise_or.reduce(
            low_bits.reshape(-1, len(shifts)) << shifts, axis=1
        ).view(np.int64)

    def _differing_bins(self, diff_bits: Column) -> Column:
        for step in range(self.bits.bit_length() - 1):
            diff_bits = diff_bits.bitwiseOR(shiftrightunsigned(diff_bits, 1 << step))
        if self.bits > 1:
            low_bit_mask = sum(1 << bit for bit in range(0, _WORD_BITS, self.bits))
            diff_bits = diff_bits.bitwiseAND(low_bit_mask)
        return bit_count(diff_bits)


def as_hex(column: Column | str) -> Column:
    """Format a 64-bit long as 16 lowercase hexadecimal digits."""
    return lower(lpad(F.hex(column), _WORD_BITS // 4, "0"))


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = values + np.uint64(_INCREMENT)
    values = (values ^ values >> 30) * np.uint64(_MULTIPLIERS[0])
    values = (values ^ values >> 27) * np.uint64(_MULTIPLIERS[1])
    return values ^ values >> 31

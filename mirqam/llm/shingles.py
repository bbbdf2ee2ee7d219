"""Hashing of word shingles (overlapping word n-grams)."""

from itertools import repeat

import numpy as np
import xxhash

SEED = 42


def shingle_hashes(text: bytes, shingle_words: int) -> np.ndarray:
    """Return the unsigned XXH64 hash of each shingle in UTF-8 text, in order, including duplicates.

    Words are split on ASCII whitespace, and only A-Z are lowercased. The words of a shingle are
    joined with spaces. Text with too few words yields one shingle; text with no words yields none.
    """
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SEED))
    return np.fromiter(hashes, "<u8")

"""Deterministic assignment of rows to splits and folds.

Assignment is based on a hash of the row key and the seed. Unlike a random generator, the hash is
independent of row order, partitioning and task retries, and is stable as the table grows.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import floor, lit, shiftrightunsigned, when, xxhash64

TRAIN, VALIDATION, TEST = SPLITS = ("train", "validation", "test")
DEFAULT_SHARES = (0.7, 0.15, 0.15)
DEFAULT_SEED = 42

_DOUBLE_BITS = 53


def assign_split(
    key: Sequence[Column | str],
    shares: Sequence[float] = DEFAULT_SHARES,
    seed: int = DEFAULT_SEED,
) -> Column:
    """Return the split name for the key. ``shares`` are normalized to sum to 1."""
    if len(shares) != len(SPLITS) or min(shares) < 0 or sum(shares) <= 0:
        raise ValueError(
            f"expected three non-negative shares, not all 0, but got {shares}"
        )
    draw = uniform(key, "split", seed) * float(sum(shares))
    train, validation, _ = shares
    return (
        when(draw < train, TRAIN)
        .when(draw < train + validation, VALIDATION)
        .otherwise(TEST)
    )


def assign_fold(
    key: Sequence[Column | str], num_folds: int, seed: int = DEFAULT_SEED
) -> Column:
    """Return the key's fold index, from 0 to ``num_folds - 1``, independent of its split."""
    return floor(uniform(key, "fold", seed) * num_folds).cast("int")


def uniform(key: Sequence[Column | str], salt: str, seed: int = DEFAULT_SEED) -> Column:
    """Hash the key, salt and seed to a deterministic pseudorandom number in [0, 1)."""
    key_hash = xxhash64(lit(f"{salt}:{seed}"), *key)
    return shiftrightunsigned(key_hash, 64 - _DOUBLE_BITS) / float(2**_DOUBLE_BITS)

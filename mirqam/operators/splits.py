"""Train, validation and test splits."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    lit,
    map_from_arrays,
)

from mirqam.columns import FEATURES, RECORD_ID, SPLIT, TERM_COUNTS
from mirqam.functions.sampling import (
    DEFAULT_SEED,
    DEFAULT_SHARES,
    SPLITS,
    assign_split,
    uniform,
)
from mirqam.functions.text import null_to_empty
from mirqam.operators.corpus import columns_except, quoted

TOTAL_LABEL = "total"


@dataclass(frozen=True)
class Splitter:
    """Assigns each row to a split. Rows with the same key always get the same split.

    Key on an ID for a plain random split, or on the text to keep duplicates in the same split.
    Null text is treated as empty. ``key`` defaults to ``record_id`` if that column exists, and
    otherwise to all columns except the vectors and the split.
    """

    key: Sequence[str] = ()
    shares: Sequence[float] = DEFAULT_SHARES
    seed: int = DEFAULT_SEED

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the ``split`` column."""
        key_cols = list(map(quoted, self.key)) or default_key(df)
        dtypes = [dtype for _, dtype in df.select(*key_cols).dtypes]
        key_exprs = [
            null_to_empty(name) if dtype == "string" else name
            for name, dtype in zip(key_cols, dtypes)
        ]
        return df.withColumn(SPLIT, assign_split(key_exprs, self.shares, self.seed))


def filter_by_split(df: DataFrame, split: str) -> DataFrame:
    """Return the rows assigned to ``split``."""
    return df.filter(col(SPLIT) == split)


def count_rows_by_split(df: DataFrame) -> DataFrame:
    """Return ``(split, count)`` for the whole table and each split (0 if empty), in one pass."""
    counts = array(count("*"), *[count_if(col(SPLIT) == split) for split in SPLITS])
    sizes_df = df.agg(
        map_from_arrays(lit([TOTAL_LABEL, *SPLITS]), counts).alias("sizes")
    )
    return sizes_df.select(explode("sizes").alias(SPLIT, "count"))


def bounded_sample(
    df: DataFrame,
    key_cols: Sequence[Column | str],
    limit: int,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample the ``limit`` rows with the lowest key hashes, or all rows if within the limit.

    The sample does not depend on row order or partitioning. ``df`` is read more than once. Rows
    are pre-filtered by a hash threshold, so little more than the sample itself is shuffled.
    """
    row_count = df.count()
    if row_count <= limit:
        return df
    key_hash = uniform(key_cols, "sample", seed)
    fraction = (limit + 6 * math.sqrt(limit) + 6) / row_count
    # Duplicate keys share a hash, so the initial fraction may select too few rows.
    while fraction < 1 and df.filter(key_hash < fraction).count() < limit:
        fraction *= 2
    return df.filter(key_hash < fraction).orderBy(key_hash).limit(limit)


def default_key(df: DataFrame) -> list[str]:
    """Return the key columns: ``record_id`` if present, otherwise all except vectors and split."""
    if RECORD_ID in df.columns:
        return [RECORD_ID]
    return columns_except(df, TERM_COUNTS, FEATURES, SPLIT)

"""Joins and aggregations on skewed keys such as words, where one key can be a third of all rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    octet_length,
    sha2,
    spark_partition_id,
    when,
)
from pyspark.sql.types import StringType

MAX_HOT_KEYS = 100_000

_DIGEST_LENGTH = 64
_MERGE_GROUPS = 256


def join_skewed(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    weight: str,
    max_hot_keys: int = MAX_HOT_KEYS,
    keep_unmatched: bool = False,
) -> DataFrame:
    """Join ``rows`` on a skewed ``key`` to a lookup table that has one small row per key.

    ``weight`` names the lookup column holding each key's frequency. A key is hot if it has more
    than ``1 / max_hot_keys`` of the total weight, so there are at most ``max_hot_keys`` hot keys.
    Long string keys are hashed, which keeps the broadcast size bounded. Hot keys use a broadcast
    join, and only the long tail of infrequent keys is shuffled. A lookup table with at most
    ``max_hot_keys`` rows is broadcast in full.

    ``keep_unmatched`` makes this a left join. The lookup must still include the frequent keys,
    with null values if necessary, because rows with unmatched keys are shuffled with the tail.

    Both inputs may be read more than once and should be materialized.
    """
    join_type = "left" if keep_unmatched else "inner"
    num_keys, total_weight = lookup_df.agg(count("*"), F.sum(weight)).first()
    join_key = unique_column_name("short_key", rows, lookup_df)
    keyed_df = rows.withColumn(join_key, _hash_long_key(rows, key))
    keyed_lookup_df = lookup_df.withColumn(
        join_key, _hash_long_key(lookup_df, key)
    ).drop(key)
    if num_keys <= max_hot_keys:
        return keyed_df.join(broadcast(keyed_lookup_df), join_key, join_type).drop(
            join_key
        )
    is_hot = col(weight) > total_weight / max_hot_keys
    hot_lookup_df = keyed_lookup_df.filter(is_hot)
    hot_df = keyed_df.join(broadcast(hot_lookup_df), join_key).drop(join_key)
    tail_df = keyed_df.join(
        broadcast(hot_lookup_df.select(join_key)), join_key, "left_anti"
    ).drop(join_key)
    return hot_df.unionByName(tail_df.join(lookup_df.filter(~is_hot), key, join_type))


def merge_group() -> Column:
    """Return a grouping key for pre-merging per-task sketches into a bounded number of groups."""
    return spark_partition_id() % _MERGE_GROUPS


def unique_column_name(base_name: str, *dfs: DataFrame) -> str:
    """Generate a temporary column name that does not collide with any column in ``dfs``."""
    existing_names = {name.lower() for df in dfs for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def _hash_long_key(df: DataFrame, key: str) -> Column:
    if not isinstance(df.schema[key].dataType, StringType):
        return col(key)
    return when(octet_length(key) < _DIGEST_LENGTH, col(key)).otherwise(sha2(key, 256))

"""Near-duplicate text detection using SimHash and exact multi-index hashing search.

Two texts share an edge if their 64-bit fingerprints are within a small Hamming distance, and each
connected component forms a group. The search follows Norouzi, Punjani and Fleet, "Fast Search in
Hamming Space with Multi-Index Hashing" (2012). Only distinct fingerprints are searched, so exact
duplicates add no search cost.
"""

import math
from functools import partial, reduce
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    pmod,
    struct,
    xxhash64,
)

from mirqam.llm.batches import map_values, sanitize_text
from mirqam.llm.components import with_components
from mirqam.llm.shingles import shingle_hashes
from mirqam.operators.skew import join_skewed, unique_column_name
from mirqam.sources.scratch import materialize
from mirqam.sources.tables import create_small_dataframe

BITS = 64
SHINGLE_WORDS = 3
MAX_DISTANCE = 2
MAX_SCAN_BUCKET_SIZE = 256

_HASH_BATCH_SIZE = 1 << 15
_SEGMENT_BITS = BITS // 2
_FINGERPRINTS_PER_TASK = 1 << 17
_BUCKET_COLUMNS = ["key", "free_from"]
# Without this filter, two fingerprints that differ in a segment would match in both directions.
_PAIR_ORDER_CONDITION = "target <= node"


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the SimHash fingerprint as a long.

    A bit is set if it is set in more than half of the shingle hashes. Text that is null or has no
    words hashes to 0.
    """
    if shingle_words < 1:
        raise ValueError(f"a shingle needs at least one word, not {shingle_words}")
    compute_fingerprint = partial(_compute_simhash, shingle_words=shingle_words)
    return map_values(sanitize_text(text).cast("binary"), compute_fingerprint, "long")


def find_near_duplicate_groups(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id, component_size)`` per row, including duplicates.

    ``component_id`` is the smallest id in the row's group. Text that is null or has no words gets
    fingerprint 0 and is matched normally. Rows with null ids are also matched, and a group with
    only null ids has a null ``component_id``. Other columns are not read. Empty input yields an
    empty result.
    """
    groups = _assign_duplicate_groups(docs, doc_id, text, shingle_words, max_distance)
    fingerprint = col("node").alias("fingerprint")
    return groups.select("doc_id", fingerprint, "component_id", "component_size")


def drop_near_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from ``find_near_duplicate_groups``.

    The row with the smallest id is kept. If ids are duplicated or all null, one tied row is kept.
    """
    groups = _assign_duplicate_groups(docs, doc_id, text, shingle_words, max_distance)
    candidates = groups.filter("node = first_node AND doc_id <=> component_id")
    key_col = unique_column_name("row_key", docs)
    representatives = candidates.groupBy("node").agg(
        F.min(_row_key("doc_id", "text_hash")).alias(key_col)
    )
    keyed_docs = docs.withColumn(key_col, _row_key(doc_id, xxhash64(text)))
    return (
        keyed_docs.dropDuplicates([key_col])
        .join(representatives, key_col, "left_semi")
        .drop(key_col)
    )


def find_hamming_edges(
    nodes: DataFrame, max_distance: int, max_bucket_size: int = MAX_SCAN_BUCKET_SIZE
) -> DataFrame:
    """Return ``(node, other)`` edges for all pairs within Hamming distance ``max_distance``.

    ``nodes`` is a materialized table of distinct fingerprints in the ``node`` column. Each pair is
    returned in one or both directions.

    A matching pair must be within half the distance in one of its two segments. Each fingerprint
    is therefore indexed by both segments, the small Hamming balls around them are probed, and
    candidates are verified against the full distance. Buckets larger than ``max_bucket_size`` are
    recursively indexed on their remaining bits instead of scanned, which avoids all-pairs
    comparison in dense clusters of near duplicates.
    """
    if not 0 <= max_distance < 8 or max_bucket_size < 2:
        raise ValueError(
            "the distance must be 0 to 7 bits, and buckets must hold 2 or more"
        )
    width = _SEGMENT_BITS
    flip_masks = _build_flip_masks(nodes.sparkSession, max_distance)
    num_partitions = _choose_search_partitions(nodes)
    entries = _index_by_segment(nodes.select("node", lit(0).alias("free_from")), width)
    oversized_buckets = _find_oversized_buckets(entries, max_bucket_size)
    if oversized_buckets.isEmpty():
        return _find_segment_edges(entries, flip_masks, max_distance, num_partitions)
    scan_entries, entries = _split_by_bucket_size(entries, oversized_buckets)
    edge_dfs = [
        _find_segment_edges(scan_entries, flip_masks, max_distance, num_partitions)
    ]

    # Each remaining pair has one endpoint in an oversized bucket, which the other endpoint probes.
    internal_probes = _generate_probes(entries, flip_masks, "free_from").filter(
        _PAIR_ORDER_CONDITION
    )
    external_probes = _generate_probes(scan_entries, flip_masks, "free_from")
    _, probes = _split_by_bucket_size(
        internal_probes.unionByName(external_probes), oversized_buckets
    )
    while True:
        width //= 2
        entries = _index_by_segment(entries, width)
        probes = _expand_probes_by_segment(probes, width, max_distance)
        oversized_buckets = _find_oversized_buckets(entries, max_bucket_size)
        if oversized_buckets.isEmpty():
            return reduce(
                DataFrame.union,
                edge_dfs,
                _join_within_distance(probes, entries, max_distance),
            )
        scan_entries, entries = _split_by_bucket_size(entries, oversized_buckets)
        scan_probes, probes = _split_by_bucket_size(probes, oversized_buckets)
        edge_dfs.append(_join_within_distance(scan_probes, scan_entries, max_distance))


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    hashes = shingle_hashes(text, shingle_words)
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view("<i8").item()


def _row_key(doc_id: str, text_hash: Column | str) -> Column:
    """Build a key that distinguishes rows even when ids are null or duplicated.

    The key is a single scalar column so that deduplication and the join share one shuffle of the
    text.
    """
    return concat_ws(":", doc_id, text_hash)


def _assign_duplicate_groups(
    docs: DataFrame, doc_id: str, text: str, shingle_words: int, max_distance: int
) -> DataFrame:
    fingerprints = docs.select(doc_id, xxhash64(text), simhash(text, shingle_words))
    fingerprints = materialize(
        fingerprints.toDF("doc_id", "text_hash", "node"), "fingerprints"
    )
    nodes = fingerprints.groupBy("node").agg(
        F.min("doc_id").alias("first_id"), count("*").alias("copies")
    )
    nodes = materialize(nodes, "distinct-fingerprints")
    components = with_components(nodes, find_hamming_edges(nodes, max_distance))
    # Singleton groups need no lookup; they get the coalesce defaults below.
    duplicate_groups = materialize(
        components.filter(col("component_size") > 1), "groups"
    )
    return join_skewed(
        fingerprints, duplicate_groups, "node", weight="copies", keep_unmatched=True
    ).select(
        *fingerprints.columns,
        coalesce("component_id", "doc_id").alias("component_id"),
        coalesce("first_node", "node").alias("first_node"),
        coalesce("component_size", lit(1)).alias("component_size"),
    )


def _build_flip_masks(spark: SparkSession, max_distance: int) -> DataFrame:
    """Return ``(free_from, flips, part)`` for every bit-flip mask within a segment's search radius.

    A segment with at most ``r`` flips is split into ``r + 1`` parts. ``part`` is the bitmask of a
    part with no flipped bits.
    """
    rows = []
    for free_from, start, slack in ((0, _SEGMENT_BITS, 0), (_SEGMENT_BITS, 0, 1)):
        radii = range((max_distance - slack) // 2 + 1)
        bits = [1 << bit for bit in range(start, start + _SEGMENT_BITS)]
        part_masks = [sum(bits[offset :: len(radii)]) for offset in radii]
        for flip_mask in (
            sum(subset) for radius in radii for subset in combinations(bits, radius)
        ):
            unflipped_part = next(part for part in part_masks if not part & flip_mask)
            rows.append(
                (free_from, _to_signed_long(flip_mask), _to_signed_long(unflipped_part))
            )
    return create_small_dataframe(spark, rows, "free_from int, flips long, part long")


def _choose_search_partitions(nodes: DataFrame) -> int:
    """Return the shuffle partition count, increased if needed to limit fingerprints per task."""
    shuffle_partitions = int(
        nodes.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return max(shuffle_partitions, math.ceil(nodes.count() / _FINGERPRINTS_PER_TASK))


def _find_segment_edges(
    entries: DataFrame, flip_masks: DataFrame, max_distance: int, num_partitions: int
) -> DataFrame:
    """Find edges by self-joining the full-segment index entries.

    Each entry is replicated once per part of its segment and partitioned by its bits in that part.
    Probes that leave the part unchanged are generated locally, and all their matches are in the
    same partition. The probes, which far outnumber the entries, are therefore neither shuffled nor
    buffered. Only skewed partitions fall back to a join by bucket, which also shuffles the probes.
    """

    def find_edges(df: DataFrame, join_hint: str) -> DataFrame:
        index = df.withColumn("key", _key("node", _SEGMENT_BITS))
        probes = _generate_probes(index, flip_masks, "part").filter(
            _PAIR_ORDER_CONDITION
        )
        return _join_within_distance(
            probes, index.hint(join_hint), max_distance, "part", "task"
        )

    parts = broadcast(flip_masks.select("free_from", "part").distinct())
    partition_id = pmod(F.hash("part", expr("node & part")), lit(num_partitions)).alias(
        "task"
    )
    # Filter nulls explicitly: the join would filter only one side, preventing shuffle reuse.
    assigned_entries = entries.filter(isnotnull("key")).join(parts, "free_from")
    assigned_entries = assigned_entries.select(
        "node", "free_from", "part", partition_id
    )
    is_skewed = col("task").isin(
        _find_skewed_partitions(assigned_entries, max_distance)
    )
    # Unlike hash partitioning, partitioning by id is preserved by a join with additional keys.
    partitioned_entries = assigned_entries.filter(~is_skewed).repartitionById(
        num_partitions, "task"
    )
    return find_edges(partitioned_entries, "shuffle_hash").union(
        find_edges(assigned_entries.filter(is_skewed), "merge")
    )


def _find_skewed_partitions(
    assigned_entries: DataFrame, max_distance: int
) -> list[int]:
    """Return the ids of partitions with more than twice the target row count.

    Each fingerprint contributes ``max_distance + 1`` rows, one per part.
    """
    max_rows = 2 * (max_distance + 1) * _FINGERPRINTS_PER_TASK
    partition_sizes = assigned_entries.groupBy("task").count()
    return [
        row.task for row in partition_sizes.filter(col("count") > max_rows).collect()
    ]


def _generate_probes(
    entries: DataFrame, flip_masks: DataFrame, join_key: str
) -> DataFrame:
    """Generate one probe per entry for each flip mask of its segment or part."""
    probes = entries.join(broadcast(flip_masks.select(join_key, "flips")), join_key)
    flipped_columns = {"target": expr("node ^ flips"), "key": expr("key ^ flips")}
    return probes.withColumns(flipped_columns).drop("flips")


def _index_by_segment(entries: DataFrame, width: int) -> DataFrame:
    """Index each entry twice, adding one half of its free bits to the key and leaving the other."""
    free_offsets = explode(array(col("free_from"), col("free_from") + width))
    return entries.withColumn("free_from", free_offsets).withColumn(
        "key", _key("node", width)
    )


def _expand_probes_by_segment(
    probes: DataFrame, width: int, max_distance: int
) -> DataFrame:
    """Expand each probe with every allowed flip mask for either half of its free bits.

    If ``d`` differing bits remain, either the upper half has at most ``d // 2`` of them or the
    lower half has at most ``(d - 1) // 2``.
    """
    mask_exprs = [
        f"struct({free_offset}, {2 * radius + slack}, {_to_signed_long(sum(1 << bit for bit in bits))}L)"
        for free_offset, flip_offset, slack in ((0, width, 0), (width, 0, 1))
        for radius in range((max_distance - slack) // 2 + 1)
        for bits in combinations(range(flip_offset, flip_offset + width), radius)
    ]
    flip_masks = inline(expr(f"array({', '.join(mask_exprs)})")).alias(
        "free", "needed", "flips"
    )
    return (
        probes.select("node", "target", "free_from", flip_masks)
        .filter(_hamming_distance("node", "target") + col("needed") <= max_distance)
        .selectExpr(
            "node",
            "target ^ shiftleft(flips, free_from) AS target",
            "free_from + free AS free_from",
        )
        .withColumn("key", _key("target", width))
    )


def _find_oversized_buckets(entries: DataFrame, max_bucket_size: int) -> DataFrame:
    bucket_sizes = entries.groupBy(_BUCKET_COLUMNS).count()
    return materialize(
        bucket_sizes.filter(col("count") > max_bucket_size), "crowded-buckets"
    )


def _split_by_bucket_size(
    df: DataFrame, oversized_buckets: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those in regular buckets and those in ``oversized_buckets``.

    The second result is materialized. Rows in the largest buckets are identified without a shuffle,
    so none of those buckets ends up in a single task.
    """
    bucket = struct(*_BUCKET_COLUMNS).alias("bucket")
    bucket_sizes = oversized_buckets.select(bucket, "count")
    joined = join_skewed(
        df.select("*", bucket), bucket_sizes, "bucket", "count", keep_unmatched=True
    )
    regular_df = joined.filter(isnull("count")).select(df.columns)
    oversized_df = joined.filter(isnotnull("count")).select(df.columns)
    return regular_df, materialize(oversized_df, "crowded-rows")


def _join_within_distance(
    probes: DataFrame, index: DataFrame, max_distance: int, *extra_keys: str
) -> DataFrame:
    candidates = probes.join(
        index.withColumnRenamed("node", "other"), [*_BUCKET_COLUMNS, *extra_keys]
    )
    within_distance = _hamming_distance("node", "other").between(1, max_distance)
    return candidates.filter(within_distance).select("node", "other")


def _key(fingerprint: str, width: int) -> Column:
    """Return the bucket key: the fingerprint with its ``width`` free bits cleared."""
    return expr(f"{fingerprint} & ~shiftleft({(1 << width) - 1}L, free_from)")


def _hamming_distance(left: str, right: str) -> Column:
    return bit_count(col(left).bitwiseXOR(col(right)))


def _to_signed_long(bits: int) -> int:
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits

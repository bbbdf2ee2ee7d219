"""Point-in-time URL filtering: evaluate each capture against the blocklist as of its fetch time.

A blocklist is a changelog of timestamped entries with the columns ``pattern``, ``action``,
``category``, ``listed_at`` and, optionally, ``expires_at``:

* A pattern is a domain (which also matches its subdomains) with an optional path prefix:
  ``example.com``, ``example.com/forum``. Case, scheme, user, port, query, fragment and empty path
  segments are ignored in both patterns and URLs.
* The action is ``block``, ``allow`` or ``remove``. An entry is valid until it expires or is
  superseded by the next entry for the same pattern, whichever comes first.

Implemented entirely in Spark SQL. Both the blocklist and a single pattern's history may be large.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_position,
    array_remove,
    asc_nulls_first,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_list,
    concat_ws,
    desc,
    explode,
    inline,
    isnotnull,
    last,
    least,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    regexp_count,
    regexp_extract,
    sequence,
    size,
    spark_partition_id,
    split,
    struct,
    substring_index,
    transform,
    trim,
    unix_micros,
    when,
)

from mirqam.functions.text import lower_case
from mirqam.operators.skew import join_skewed, unique_column_name
from mirqam.sources.scratch import materialize

# In ascending priority, to break ties between entries with the same pattern and timestamp.
ACTIONS = ("remove", "allow", "block")
VERDICT_COLUMNS = ("pattern", "action", "category", "valid_from", "valid_to")

# An optional scheme and user, then the host, an optional port and the path.
_URL_PATTERN = (
    r"^\s*+(?:(?:[a-z][a-z0-9+.-]*+:)?//)?+(?:[^/?#]*@)?+"
    r"(\[[^\]/]*+\]|[^/?#:\s]*+)[^/?#]*+([^?#\s]*+)"
)
_IP_ADDRESS_PATTERN = r"^(?:\[.*|[0-9.]++)$"


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Return rule validity intervals as ``(pattern, action, category, valid_from, valid_to)``.

    A pattern's intervals do not overlap. ``valid_from`` is inclusive; ``valid_to`` is exclusive, or
    null if open-ended. Entries without a host, a timestamp or a known action are ignored. Timestamp
    ties are broken by action (``block`` > ``allow`` > ``remove``), then by latest expiry.
    """
    expiry = col("expires_at") if "expires_at" in entries.columns else lit(None)
    action = lower_case(trim("action"))
    entry = struct(
        array_position(lit(list(ACTIONS)), action).alias("strength"),
        expiry.isNull().alias("lasting"),
        expiry.cast("timestamp").alias("expires_at"),
        col("category"),
        action.alias("action"),
    )
    pattern = _build_pattern(
        _extract_host("pattern"), _extract_path_segments("pattern")
    )
    changes = entries.filter(
        action.isin(*ACTIONS) & (_extract_host("pattern") != "")
    ).select(
        pattern.alias("pattern"),
        col("listed_at").cast("timestamp").alias("valid_from"),
        entry.alias("entry"),
    )
    changes = (
        changes.dropna()
        .groupBy("pattern", "valid_from")
        .agg(F.max("entry").alias("entry"))
    )
    with_next = _forward_fill(changes, [desc("valid_from")], "valid_from")
    valid_to = least("preceding", "entry.expires_at").alias("valid_to")
    intervals = with_next.select(
        "pattern", "entry.action", "entry.category", "valid_from", valid_to
    )
    return intervals.filter(
        "action != 'remove' AND (valid_to IS NULL OR valid_from < valid_to)"
    )


def apply_url_rules(
    captures: DataFrame,
    entries: DataFrame,
    url: str = "url",
    fetched_at: str = "fetched_at",
) -> DataFrame:
    """Add ``blocked`` and the matching rule's ``VERDICT_COLUMNS`` to every capture.

    The most specific rule active at fetch time applies: longest domain first, then longest path.
    A capture with no matching rule, no host or no timestamp is not blocked and gets null rule
    columns. Duplicate captures are preserved and get the same verdict. Existing columns that share
    a name with an output column are overwritten, and all others are preserved. Either input may be
    empty.
    """
    intervals = materialize(build_validity_intervals(entries), "list-intervals")
    time = col(fetched_at).try_cast("timestamp")
    capture = when(
        isnotnull(url) & time.isNotNull(),
        struct(col(url).alias("url"), time.alias("time")),
    )
    distinct = captures.groupBy(capture.alias("capture")).count()
    distinct = materialize(
        distinct.withColumn("host", _extract_host("capture.url")), "captures"
    )

    key, rule, count = (
        unique_column_name(base, captures) for base in ("capture", "rule", "count")
    )
    verdicts = materialize(_resolve_rules(distinct, intervals), "verdicts").toDF(
        key, rule, count
    )
    keyed = captures.withColumn(key, _key(capture))
    joined = join_skewed(keyed, verdicts, key, weight=count, keep_unmatched=True)
    verdict_cols = {"blocked": col(rule)["action"].eqNullSafe("block")}
    verdict_cols |= {name: col(rule)[name] for name in VERDICT_COLUMNS}
    return joined.withColumns(verdict_cols).drop(key, rule, count)


def _resolve_rules(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return ``(key, rule, count)`` for distinct captures that match a rule or have duplicates."""
    valid_captures = captures.filter(isnotnull("capture")).drop("count")
    active_rules = _join_rules_as_of(
        _find_candidate_patterns(valid_captures, intervals), intervals
    )
    domain = substring_index("pattern", "/", 1)
    specificity = struct(
        length(domain).alias("domain"), length("pattern").alias("path")
    )
    resolved = active_rules.groupBy("capture").agg(
        max_by("rule", specificity).alias("rule")
    )
    joined = resolved.join(captures.filter(col("count") > 1), "capture", "full").fillna(
        1, "count"
    )
    return joined.select(_key(col("capture")).alias("key"), "rule", "count")


def _key(capture: Column) -> Column:
    """Build a capture's string join key, which is empty if the URL or timestamp is missing."""
    parts = unix_micros(capture["time"]).cast("string"), capture["url"]
    return concat_ws(" ", *parts)


def _find_candidate_patterns(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return candidate ``(capture, pattern)`` pairs for captures on domains that have rules.

    Domains are looked up once per distinct host. Path prefixes stop at the domain's deepest rule.
    """
    depths = intervals.groupBy(substring_index("pattern", "/", 1).alias("domain")).agg(
        F.max(regexp_count("pattern", lit("/"))).alias("depth")
    )
    depths = materialize(depths, "listed-domains")
    max_labels = depths.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    labels = split("host", r"\.")
    suffixes = transform(
        sequence(lit(1), least(size(labels), lit(max_labels))),
        lambda count: array_join(F.slice(labels, -count, count), "."),
    )
    domains = when(col("host").rlike(_IP_ADDRESS_PATTERN), array("host")).otherwise(
        suffixes
    )
    hosts = (
        captures.groupBy("host")
        .count()
        .withColumn("domain", explode(domains))
        .join(depths, "domain")
        .groupBy("host", "count")
        .agg(collect_list(struct("domain", "depth")).alias("domains"))
    )
    matched = join_skewed(
        captures, materialize(hosts, "listed-hosts"), "host", weight="count"
    )
    matched = matched.select(
        "capture",
        _extract_path_segments("capture.url").alias("path"),
        inline("domains"),
    )
    patterns = transform(
        sequence(lit(0), least("depth", size("path"))),
        lambda depth: _build_pattern(col("domain"), F.slice("path", 1, depth)),
    )
    return matched.select("capture", explode(patterns).alias("pattern"))


def _join_rules_as_of(candidates: DataFrame, intervals: DataFrame) -> DataFrame:
    """As-of join each candidate to its pattern's latest ``rule``, if still valid at fetch time."""
    rule = struct(*VERDICT_COLUMNS).alias("rule")
    rule_starts = intervals.select("pattern", col("valid_from").alias("time"), rule)
    timeline = candidates.withColumn("time", col("capture.time"))
    timeline = timeline.unionByName(rule_starts, allowMissingColumns=True)
    joined = _forward_fill(
        timeline, [col("time"), asc_nulls_first("capture.url")], "rule"
    )
    valid_to = col("preceding.valid_to")
    is_active = isnotnull("preceding") & (valid_to.isNull() | (col("time") < valid_to))
    joined = joined.filter(isnotnull("capture") & is_active)
    return joined.select("capture", "pattern", col("preceding").alias("rule"))


def _forward_fill(
    df: DataFrame, order_by: Sequence[Column], value_col: str
) -> DataFrame:
    """Add ``preceding``: the last non-null ``value_col`` in earlier rows of the same pattern.

    A plain window would send all captures of a popular site to one task. To avoid that skew, rows
    are range-partitioned evenly, and the last value is carried across partition boundaries.
    """
    sorted_df = df.repartitionByRange("pattern", *order_by).sortWithinPartitions(
        "pattern", *order_by
    )
    position_cols = {
        "slice": spark_partition_id(),
        "place": monotonically_increasing_id(),
    }
    # Materialize because range boundaries are randomly sampled and must match in both uses below.
    partitioned = materialize(sorted_df.withColumns(position_cols), "timeline")

    def get_previous_non_null(column: str, window: WindowSpec) -> Column:
        return last(column, True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    # At most two rows per partition: only its first and last patterns can span a boundary.
    last_value = max_by(value_col, when(isnotnull(value_col), col("place"))).alias(
        "final"
    )
    boundary = struct("pattern", "final")
    carryover = (
        partitioned.groupBy("slice", "pattern")
        .agg(last_value)
        .groupBy("slice")
        .agg(array_distinct(array(F.min(boundary), F.max(boundary))).alias("ends"))
        .select("slice", inline("ends"))
        .withColumn(
            "carried",
            get_previous_non_null(
                "final", Window.partitionBy("pattern").orderBy("slice")
            ),
        )
    )
    local_fill = get_previous_non_null(
        value_col, Window.partitionBy("slice", "pattern").orderBy("place")
    )
    joined = partitioned.join(broadcast(carryover), ["slice", "pattern"], "left")
    return joined.select(
        *df.columns, coalesce(local_fill, "carried").alias("preceding")
    )


def _extract_host(url: str) -> Column:
    return btrim(regexp_extract(lower_case(url), _URL_PATTERN, 1), lit("*."))


def _extract_path_segments(url: str) -> Column:
    return array_remove(
        split(regexp_extract(lower_case(url), _URL_PATTERN, 2), "/"), ""
    )


def _build_pattern(domain: Column, segments: Column) -> Column:
    return concat_ws("/", domain, segments)

"""Weighted mixing of data sources with a cap on the number of epochs per source.

The budget is allocated by capped water-filling. Each source's target is then met by repeating all
its documents for a number of full epochs, plus a seeded sample for the remainder. Only document
sizes are sorted, never the text itself, and everything runs in Spark SQL.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    floor,
    least,
    lit,
    regexp_count,
    struct,
    when,
    xxhash64,
)

from mirqam.functions.expressions import ratio_or_zero, sum_or_zero
from mirqam.functions.sampling import DEFAULT_SEED
from mirqam.operators.ranking import with_running_totals
from mirqam.operators.skew import join_skewed, unique_column_name
from mirqam.sources.scratch import materialize

MAX_EPOCHS = 3

_WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, as a long. Null text counts as 0."""
    return regexp_count(coalesce(text, lit("")), lit(_WORD)).cast("long")


@dataclass(frozen=True)
class Mixer:
    """Resamples documents to match target source weights, measured by word count.

    The output has ``budget`` times the corpus word count, or as many words as possible without
    exceeding ``max_epochs`` for any source. Each source is within half a document of its target.

    Weights are a DataFrame with ``source`` and ``weight`` columns and need not sum to 1. Null is a
    valid source. Multiple weights for a source are summed, and sources with no positive, finite
    weight or no words are excluded. Documents with no words are repeated like any other document
    in their source. Rows with the same source, ID and text are sampled together as one document.
    The result depends on ``seed`` but not on row order or partitioning. Empty input produces
    empty output.
    """

    budget: float = 1.0
    max_epochs: float = MAX_EPOCHS
    seed: int = DEFAULT_SEED
    doc_id: str = "doc_id"
    text: str = "text"
    source: str = "source"

    def __post_init__(self):
        if not (0 <= self.budget < math.inf and 0 < self.max_epochs < math.inf):
            raise ValueError(
                "the budget must not be negative and the epochs must be positive"
            )

    def plan(self, docs: DataFrame, weights: DataFrame) -> DataFrame:
        """Return ``(doc_id, source, size, source_size, target, repeats)`` for each input row."""
        doc_sizes = self._sizes(docs)
        with_quotas = join_skewed(
            doc_sizes, self._quotas(doc_sizes, weights), "key", weight="documents"
        )
        repeats = _repeat_count(col("draw"), col("quota")).alias("repeats")
        return with_quotas.select(
            "doc_id", "source", "size", "source_size", "target", repeats
        )

    def mix(self, docs: DataFrame, weights: DataFrame) -> DataFrame:
        """Repeat each row the number of times given by ``plan``, preserving all columns."""
        key_col, count_col, quota_col, copy_col = (
            unique_column_name(name, docs)
            for name in ("key", "documents", "quota", "copy")
        )
        quotas = self._quotas(self._sizes(docs), weights)
        quotas = quotas.select("key", "documents", "quota").toDF(
            key_col, count_col, quota_col
        )
        with_quotas = join_skewed(
            docs.withColumn(key_col, _key(self.source)),
            quotas,
            key_col,
            weight=count_col,
        )
        repeats = _repeat_count(self._draw(), col(quota_col)).cast("int")
        exploded = with_quotas.withColumn(
            copy_col, explode(array_repeat(lit(True), repeats))
        )
        return exploded.drop(key_col, count_col, quota_col, copy_col)

    def _draw(self) -> Column:
        return xxhash64(lit(f"mix:{self.seed}"), self.doc_id, self.text)

    def _sizes(self, docs: DataFrame) -> DataFrame:
        doc_sizes = docs.select(
            self.doc_id, self.source, word_count(self.text), self._draw()
        )
        doc_sizes = materialize(
            doc_sizes.toDF("doc_id", "source", "size", "draw"), "document-sizes"
        )
        return doc_sizes.withColumn("key", _key("source"))

    def _quotas(self, doc_sizes: DataFrame, weights: DataFrame) -> DataFrame:
        """Compute each source's target, full epoch count and hash cutoff for the partial epoch."""
        weight = col("weight").cast("double")
        weights = weights.filter((weight > 0) & (weight < math.inf))
        weights = weights.groupBy(_key("source").alias("key")).agg(
            F.sum(weight).alias("weight")
        )
        source_stats = doc_sizes.groupBy("key").agg(
            F.sum("size").alias("source_size"), count("*").alias("documents")
        )
        source_stats = materialize(
            source_stats.join(weights, "key", "left").fillna(0, "weight"), "sources"
        )
        targets = allocate_budget(source_stats, self.budget, self.max_epochs)
        targets = targets.withColumn(
            "epochs", floor(ratio_or_zero("target", "source_size"))
        )
        remainder = col("target") - col("epochs") * col("source_size")
        remainders = targets.select("key", "documents", remainder.alias("rest"))

        # Sample documents in hash order while each brings the running total closer to the remainder.
        candidates = doc_sizes.groupBy("key", "draw").agg(F.sum("size").alias("size"))
        candidates = with_running_totals(
            candidates, [col("draw")], {"words": col("size")}, ["key"]
        )
        sampled = join_skewed(candidates, remainders, "key", weight="documents").filter(
            col("words_so_far") - col("size") / 2 < col("rest")
        )
        cutoffs = sampled.groupBy("key").agg(F.max("draw").alias("last_draw"))
        quotas = targets.join(cutoffs, "key", "left")
        quota = struct("epochs", "last_draw").alias("quota")
        quotas = quotas.select("key", "documents", "source_size", "target", quota)
        return materialize(quotas, "quotas")


def allocate_budget(
    source_stats: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Add ``target`` to a materialized DataFrame of ``source_size`` and ``weight`` per source.

    ``budget`` times the total size is allocated in proportion to weight. Targets above
    ``max_epochs`` times the source size are clamped and the excess is redistributed until no source
    exceeds its cap. Each iteration is one aggregation, so the number of sources is not limited.
    """
    weight = col("weight")
    cap = col("source_size") * float(max_epochs)
    size_per_weight, prev_num_clamped = 0.0, -1
    while True:
        is_clamped = weight * size_per_weight > cap
        total_size, num_clamped, clamped_size, unclamped_weight = source_stats.agg(
            sum_or_zero("source_size"),
            count_if(is_clamped),
            sum_or_zero(when(is_clamped, col("source_size"))) * float(max_epochs),
            sum_or_zero(when(~is_clamped, weight)),
        ).first()
        if num_clamped == prev_num_clamped or not unclamped_weight:
            return source_stats.withColumn(
                "target", least(weight * size_per_weight, cap)
            )
        size_per_weight = max(
            size_per_weight, (budget * total_size - clamped_size) / unclamped_weight
        )
        prev_num_clamped = num_clamped


def _repeat_count(sample_hash: Column, quota: Column) -> Column:
    return quota["epochs"] + when(sample_hash <= quota["last_draw"], 1).otherwise(0)


def _key(source_col: str) -> Column:
    """Build a non-null string join key so that rows with a null source still match."""
    return coalesce(concat(lit("="), col(source_col).cast("string")), lit(""))

"""N-gram statistics. Inputs have one row per text, with a ``words`` array column."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    col,
    concat_ws,
    count,
    explode,
    expr,
    get,
    inline,
    lit,
    sequence,
    size,
    when,
    xxhash64,
)

from mirqam.functions.expressions import sum_or_zero
from mirqam.functions.text import ngram_at, ngram_starts, split_on_spaces
from mirqam.operators.frequencies import sum_counts
from mirqam.operators.ranking import frequency_sort_order, top_per_group
from mirqam.operators.skew import join_skewed, merge_group
from mirqam.sources.scratch import materialize

MAX_COMMON_BIGRAMS = 200_000

# A frequent-items sketch that tracks m items has a maximum error of this factor * total / m.
_SKETCH_ERROR_FACTOR = 3.5 * 0.75


def count_ngrams(texts_df: DataFrame, n: int, group: Sequence[str] = ()) -> DataFrame:
    """Count word n-grams of length ``n``, returning ``(*group, ngram, count)``."""
    ngram = ngram_at(col("words"), col("start"), n).alias("ngram")
    return _explode_ngram_starts(texts_df, n).groupBy(*group, ngram).count()


def collocations(texts_df: DataFrame, min_count: int = 5) -> DataFrame:
    """Return the bigrams that occur at least ``min_count`` times, with their ``lift``.

    Lift is the bigram's count divided by the count expected if first and second words were
    independent. The expectation is taken over all bigrams, rare ones included.
    """
    first = col("first_word")
    second = col("second_word")
    null_word = lit(None).cast("string")
    grouped_bigrams = _explode_ngram_starts(texts_df, 2).groupBy(
        get("words", col("start")).alias("first_word"),
        get("words", col("start") + 1).alias("second_word"),
    )
    # Most bigrams are rare and only contribute to the marginal counts of their two words.
    grouping_keys = array(
        array(first, null_word),
        array(null_word, second),
        when(col("count") >= min_count, array(first, second)),
    )
    subtotals_df = grouped_bigrams.count().select(
        explode(array_compact(grouping_keys)).alias("cell"), "count"
    )
    subtotals_df = subtotals_df.selectExpr(
        "cell[0] AS first_word", "cell[1] AS second_word", "count"
    )
    counts_df = materialize(
        sum_counts(subtotals_df, ["first_word", "second_word"]), "bigrams"
    )

    first_totals_df = counts_df.filter(second.isNull()).select(
        first, col("count").alias("as_first")
    )
    second_totals_df = counts_df.filter(first.isNull()).select(
        second, col("count").alias("as_second")
    )
    joined_df = join_skewed(
        counts_df.dropna(), first_totals_df, "first_word", weight="as_first"
    )
    joined_df = materialize(joined_df, "common-bigrams")
    joined_df = join_skewed(
        joined_df, second_totals_df, "second_word", weight="as_second"
    )
    total_bigrams = float(first_totals_df.agg(sum_or_zero("as_first")).first()[0])
    lift = (
        col("count")
        * total_bigrams
        / (col("as_first").cast("double") * col("as_second"))
    )
    return joined_df.select("first_word", "second_word", "count", lift.alias("lift"))


def frequent_bigrams(texts_df: DataFrame, support: float, error: float) -> DataFrame:
    """Return ``(bigram, approx_count, total)`` for bigrams with relative frequency >= ``support``.

    There are no false negatives, no bigram below ``support - error`` is reported, and counts are
    accurate to within ``error * total``. A single pass builds fixed-size frequent-items sketches.
    Only the sketches are shuffled, and a two-stage merge ensures no task receives all of them.
    """
    if not 0 < error < support:
        raise ValueError(f"error must lie between 0 and support, but is {error}")
    sketch_size = math.ceil(_SKETCH_ERROR_FACTOR / (error / 2))
    max_results = min(sketch_size, math.ceil(1 / (support - error)))
    bigrams_df = _explode_ngram_starts(texts_df, 2).select(
        merge_group().alias("merge_group"),
        ngram_at(col("words"), col("start"), 2).alias("bigram"),
    )
    sketches_df = bigrams_df.groupBy("merge_group").agg(
        expr(f"approx_top_k_accumulate(bigram, {sketch_size})").alias("sketch"),
        count("*").alias("total"),
    )
    # Group by a constant so that empty input yields no rows instead of an empty sketch.
    merged_df = sketches_df.groupBy(lit("all").alias("scope")).agg(
        expr(f"approx_top_k_combine(sketch, {sketch_size})").alias("sketch"),
        F.sum("total").alias("total"),
    )
    estimates = expr(f"approx_top_k_estimate(sketch, {max_results})")
    estimates_df = merged_df.select(
        inline(estimates).alias("bigram", "approx_count"), "total"
    )
    return estimates_df.filter(
        col("approx_count") >= col("total") * (support - error / 2)
    )


def top_ngrams(
    texts_df: DataFrame,
    labels: Sequence[str],
    longest: int = 5,
    k: int = 10,
    max_common_bigrams: int = MAX_COMMON_BIGRAMS,
) -> DataFrame:
    """Find the exact top ``k`` n-grams for each of ``labels`` and each n from 2 to ``longest``.

    Returns ``(label, n, rank, ngram, count)``. Nearly all long n-grams occur once, and counting
    them all would shuffle many times the corpus size. An n-gram cannot be more frequent than any
    of its bigrams, so the first pass counts only n-grams made of common bigrams (Apriori pruning).
    If the k-th result meets the common-bigram threshold, no pruned n-gram can outrank it.
    Otherwise, that label and length fall back to a full count.
    """
    cleaned_df = texts_df.select(
        "label", concat_ws(" ", "words").alias("text"), size("words")
    )
    materialized_df = materialize(cleaned_df.toDF("label", "text", "length"), "cleaned")
    texts_df = materialized_df.select("label", split_on_spaces("text").alias("words"))
    # At most ``max_common_bigrams`` bigrams can reach this threshold.
    min_count = math.ceil(
        materialized_df.agg(sum_or_zero("length")).first()[0] / max_common_bigrams
    )

    is_common = col("count") >= min_count
    common_bigrams_df = materialize(
        _count_ngrams_by_label(texts_df, 2).filter(is_common), "common-bigrams"
    )
    candidates_df = (
        _generate_candidate_ngrams(common_bigrams_df, texts_df, longest)
        .groupBy("label", "n", "ngram")
        .count()
    )
    ranked_df = _rank_ngrams(
        common_bigrams_df.unionByName(candidates_df.filter(is_common)), k
    )
    ranked_df = ranked_df.filter(col("label").isin(*labels) & (col("n") <= longest))
    if min_count <= 1:
        return ranked_df

    ranked_df = materialize(ranked_df, "top-phrases")
    complete_groups_df = ranked_df.filter(col("rank") == k).select("label", "n")
    result_df = ranked_df.join(complete_groups_df, ["label", "n"], "left_semi")
    complete_groups = set(map(tuple, complete_groups_df.collect()))
    for n in range(2, longest + 1):
        if incomplete_labels := [
            label for label in labels if (label, n) not in complete_groups
        ]:
            counts_df = _count_ngrams_by_label(
                texts_df.filter(col("label").isin(incomplete_labels)), n
            )
            result_df = result_df.unionByName(_rank_ngrams(counts_df, k))
    return result_df


def _explode_ngram_starts(texts_df: DataFrame, n: int) -> DataFrame:
    return texts_df.withColumn("start", explode(ngram_starts(col("words"), n)))


def _count_ngrams_by_label(texts_df: DataFrame, n: int) -> DataFrame:
    return count_ngrams(texts_df, n, ["label"]).withColumn("n", lit(n))


def _rank_ngrams(counts_df: DataFrame, k: int) -> DataFrame:
    ranked_df = top_per_group(
        counts_df, ["label", "n"], frequency_sort_order("ngram"), k
    )
    return ranked_df.select("label", "n", "rank", "ngram", "count")


def _generate_candidate_ngrams(
    common_bigrams_df: DataFrame, texts_df: DataFrame, longest: int
) -> DataFrame:
    """Return ``(label, n, ngram)`` for each occurrence of an n-gram made only of common bigrams.

    Covers n from 3 to ``longest``. Bigrams are joined on a 64-bit hash to bound the broadcast size.
    A hash collision only adds extra candidates, each with all of its occurrences.
    """
    words, start = col("words"), col("start")
    hashes_df = broadcast(
        common_bigrams_df.select(xxhash64("label", "ngram").alias("hash")).distinct()
    )

    def hash_bigram_at(offset: int) -> Column:
        return xxhash64("label", ngram_at(words, start + offset, 2))

    starts_df = _explode_ngram_starts(texts_df, 3)
    for offset in (0, 1):
        starts_df = starts_df.join(
            hashes_df, hash_bigram_at(offset) == col("hash"), "left_semi"
        )
    starts_df = starts_df.withColumn("reach", lit(3))
    for n in range(4, longest + 1):
        can_extend = (col("reach") == n - 1) & (start + n <= size(words))
        extended_df = starts_df.join(
            hashes_df, when(can_extend, hash_bigram_at(n - 2)) == col("hash"), "left"
        )
        match_length = when(col("hash").isNotNull(), n).otherwise(col("reach"))
        starts_df = extended_df.withColumn("reach", match_length).drop("hash")
    candidates_df = starts_df.withColumn("n", explode(sequence(lit(3), "reach")))
    ngram = concat_ws(" ", F.slice(words, start + 1, col("n")))
    return candidates_df.select("label", "n", ngram.alias("ngram"))

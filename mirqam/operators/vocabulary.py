"""Vocabulary metrics for a corpus: size, frequency distribution and differences between texts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    posexplode_outer,
    size,
    when,
    xxhash64,
)

from mirqam.columns import HUMAN, MACHINE
from mirqam.functions.expressions import ratio_or_zero, sum_or_zero
from mirqam.functions.text import (
    has_raw_word,
    has_token,
    raw_words,
    strip_diacritics,
    tokenize,
)
from mirqam.operators.cleaning import STEMMERS, Cleaner
from mirqam.operators.frequencies import (
    count_cleaned_words,
    count_space_delimited_chunks,
    count_terms,
)
from mirqam.operators.ranking import frequency_sort_order, with_running_totals
from mirqam.operators.skew import merge_group
from mirqam.sources.scratch import materialize

# 2**14 registers give a standard error of 0.8%, so a 5% error is over six standard deviations.
_DISTINCT_SKETCH_BITS = 14


def type_token_ratio(counts: DataFrame) -> DataFrame:
    """Return one ``(tokens, types, ttr)`` row for a frequency table, all zeros if it is empty."""
    totals = counts.agg(sum_or_zero("count").alias("tokens"), count("*").alias("types"))
    return totals.withColumn("ttr", ratio_or_zero("types", "tokens"))


def lexical_richness(
    texts: DataFrame, text: str, cleaner: Cleaner, group_cols: Sequence[str]
) -> DataFrame:
    """Compute ``texts``, ``tokens``, ``types``, ``hapaxes`` and ``ttr`` for each group.

    Only texts with cleaned words are counted. A group that has none is returned with zeros.
    """
    word_counts = count_cleaned_words(texts, text, cleaner, group_cols).select(
        *group_cols, "count"
    )
    flags = cleaner.with_has_words(texts, text).select(*group_cols, "has_words")
    totals = (
        word_counts.unionByName(flags, allowMissingColumns=True)
        .groupBy(*group_cols)
        .agg(
            count_if("has_words").alias("texts"),
            sum_or_zero("count").alias("tokens"),
            count("count").alias("types"),
            count_if(col("count") == 1).alias("hapaxes"),
        )
    )
    return totals.withColumn("ttr", ratio_or_zero("types", "tokens"))


def compare_stemmers(texts: DataFrame, text: str, cleaner: Cleaner) -> DataFrame:
    """Compare vocabulary size after stop word removal for each stemmer and a ``none`` baseline.

    Returns ``(stemmer, types, hapaxes, forms_per_type)``, where a form is a distinct token.
    """
    forms = cleaner.without_stop_words(
        count_terms(texts, text, tokenize), array("word"), "kept"
    )
    stems = {"none": col("kept")} | {
        name: stem(col("kept")) for name, stem in STEMMERS.items()
    }
    return (
        _count_by_variant(forms, stems, "stemmer")
        .groupBy("stemmer")
        .agg(
            count("*").alias("types"),
            count_if(col("count") == 1).alias("hapaxes"),
            avg("sources").alias("forms_per_type"),
        )
    )


def approximate_lexical_richness(
    texts: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute exact ``tokens``, ``approx_types`` and ``approx_ttr`` per group of ``words`` arrays.

    Each task shuffles one HyperLogLog sketch per group instead of the words. Sketches are merged in
    two stages, so no single task receives all the sketches of a large group.
    """
    distinct_words = posexplode_outer(array_distinct("words")).alias("at", "word")
    words = texts.select(*group_cols, size("words").alias("length"), distinct_words)
    # Hash first: with many groups Spark sorts the rows, and integers are cheaper to move.
    hashed_df = words.withColumn(
        "word", when(col("word").isNotNull(), xxhash64("word"))
    )
    sketches = (
        hashed_df.withColumn("merge_group", merge_group())
        .groupBy(*group_cols, "merge_group")
        .agg(
            F.sum(when(col("at") == 0, col("length"))).alias("tokens"),
            hll_sketch_agg("word", _DISTINCT_SKETCH_BITS).alias("sketch"),
        )
    )
    totals = sketches.groupBy(*group_cols).agg(
        sum_or_zero("tokens").alias("tokens"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_types"),
    )
    return totals.withColumn("approx_ttr", ratio_or_zero("approx_types", "tokens"))


def coverage(counts: DataFrame) -> DataFrame:
    """Rank all words in a frequency table and compute cumulative token coverage at each rank."""
    increments = {"types": lit(1), "tokens": col("count")}
    return with_running_totals(counts, frequency_sort_order("word"), increments).select(
        col("types_so_far").alias("rank"),
        "word",
        "count",
        (col("tokens_so_far") / col("tokens_total")).alias("coverage"),
    )


def usage_ratios(counts: DataFrame) -> DataFrame:
    """Compute each word's machine-to-human likelihood ratio, with add-one smoothing.

    Takes ``(label, word, count)`` and returns ``(word, human_count, ai_count, usage_ratio)``.
    """
    count_cols = {HUMAN: "human_count", MACHINE: "ai_count"}
    label_aggs = [
        sum_or_zero(when(col("label") == label, col("count"))).alias(column)
        for label, column in count_cols.items()
    ]
    word_counts = materialize(counts.groupBy("word").agg(*label_aggs), "word-usage")
    human_prob, machine_prob = (
        (col(column) + 1) / word_counts.agg(F.sum(col(column) + 1)).scalar()
        for column in count_cols.values()
    )
    return word_counts.withColumn("usage_ratio", machine_prob / human_prob)


def count_unseen_words(
    texts: DataFrame,
    text: str,
    known: DataFrame,
    cleaner: Cleaner,
    group_cols: Sequence[str],
) -> DataFrame:
    """Count out-of-vocabulary words per group: cleaned words missing from ``known.word``.

    Returns ``texts``, ``tokens``, ``unseen_tokens``, ``unseen_types`` and ``unseen_rate``. Words
    are aggregated before the join, so even frequent words contribute only one row per group.
    """
    counts = count_cleaned_words(texts, text, cleaner, group_cols)
    joined_df = counts.join(
        known.select("word", lit(True).alias("is_known")), "word", "left"
    )
    unseen_count = when(col("is_known").isNull(), col("count"))
    word_counts = joined_df.select(*group_cols, "count", unseen_count.alias("unseen"))
    totals = (
        word_counts.unionByName(texts.select(*group_cols), allowMissingColumns=True)
        .groupBy(*group_cols)
        .agg(
            count_if(col("count").isNull()).alias("texts"),
            sum_or_zero("count").alias("tokens"),
            sum_or_zero("unseen").alias("unseen_tokens"),
            count("unseen").alias("unseen_types"),
        )
    )
    return totals.withColumn("unseen_rate", ratio_or_zero("unseen_tokens", "tokens"))


def cleaning_funnel(texts: DataFrame, text: str, cleaner: Cleaner) -> DataFrame:
    """Return ``(stage, tokens, types, empty_texts)`` after each of the five cleaning stages."""
    chunks = cleaner.without_stop_words(
        count_space_delimited_chunks(texts, text), tokenize("piece"), "kept"
    )
    # Maps each stage to (the tokens in a chunk, whether the full text has any tokens).
    stages = {
        "raw": (raw_words("piece"), has_raw_word(text)),
        "normalized": (raw_words(strip_diacritics("piece")), has_token(text)),
        "tokenized": (tokenize("piece"), has_token(text)),
        "filtered": (col("kept"), col("has_words")),
        "stemmed": (cleaner.stems(col("kept")), col("has_words")),
    }
    tokens_by_stage = {stage: tokens for stage, (tokens, _) in stages.items()}
    counts = _count_by_variant(chunks, tokens_by_stage, "stage")
    empty_text_counts = (
        cleaner.with_has_words(texts, text)
        .agg(
            *[
                count_if(~has_tokens).alias(stage)
                for stage, (_, has_tokens) in stages.items()
            ]
        )
        .unpivot([], list(stages), "stage", "empty_texts")
    )
    return (
        counts.unionByName(empty_text_counts, allowMissingColumns=True)
        .groupBy("stage")
        .agg(
            sum_or_zero("count").alias("tokens"),
            count("unit").alias("types"),
            sum_or_zero("empty_texts").alias("empty_texts"),
        )
    )


def _count_by_variant(
    counts: DataFrame, variants: Mapping[str, Column], variant_col: str
) -> DataFrame:
    """Re-aggregate a frequency table for each named token-array expression in ``variants``.

    Returns ``(variant_col, unit, count, sources)``, where ``unit`` is a token and ``sources`` is
    the number of rows that produced it.
    """
    tokens_by_variant = map_from_arrays(lit(list(variants)), array(*variants.values()))
    token_arrays = counts.select(
        explode(tokens_by_variant).alias(variant_col, "units"), "count"
    )
    tokens = token_arrays.select(variant_col, explode("units").alias("unit"), "count")
    return tokens.groupBy(variant_col, "unit").agg(
        F.sum("count").alias("count"), count("*").alias("sources")
    )

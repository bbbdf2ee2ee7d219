"""Jobs that compute word counts and corpus statistics."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from mirqam.columns import CLEANED_TEXT
from mirqam.functions.text import raw_words, split_on_spaces
from mirqam.operators.corpus import filter_non_empty
from mirqam.operators.frequencies import count_words, merge_count_lines
from mirqam.operators.phrases import count_ngrams
from mirqam.operators.ranking import frequency_sort_order, most_frequent, top_per_group
from mirqam.operators.vocabulary import type_token_ratio
from mirqam.sources.csv_files import write_csv
from mirqam.sources.scratch import materialize
from mirqam.sources.tables import Source, load
from mirqam.sources.text_files import read_lines, write_count_lines


def report_statistics(
    spark: SparkSession,
    cleaned_source: Source,
    export_folder: str,
    top_k_words: int = 15,
    top_k_bigrams: int = 10,
) -> DataFrame:
    """Summarize a cleaned table and export its most frequent words for a word cloud.

    Returns ``(section, rank, term, count, ratio)``. The ``word`` and ``bigram`` sections list the
    most frequent terms; ``tokens``, ``types`` and ``ttr`` have one row each.
    """
    texts = filter_non_empty(load(spark, cleaned_source, export_folder), CLEANED_TEXT)
    texts = texts.select(split_on_spaces(CLEANED_TEXT).alias("words"))
    word_counts = materialize(count_words(texts, "words"), "word-counts")
    export_top_words(word_counts, export_folder)

    top_term_dfs = [
        most_frequent(counts.toDF("term", "count"), "term", k).withColumn(
            "section", lit(section)
        )
        for section, counts, k in (
            ("word", word_counts, top_k_words),
            ("bigram", count_ngrams(texts, 2), top_k_bigrams),
        )
    ]
    max_rank = max(top_k_words, top_k_bigrams)
    ranked_df = top_per_group(
        top_term_dfs[0].union(top_term_dfs[1]),
        ["section"],
        frequency_sort_order("term"),
        max_rank,
    )
    richness_df = type_token_ratio(word_counts).withColumn("rank", lit(1))
    metric_dfs = [
        richness_df.select(
            lit(metric).alias("section"), "rank", col(metric).alias(column)
        )
        for metric, column in (
            ("tokens", "count"),
            ("types", "count"),
            ("ttr", "ratio"),
        )
    ]
    report = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), metric_dfs, ranked_df
    )
    return report.select("section", "rank", "term", "count", "ratio")


def export_top_words(counts: DataFrame, export_folder: str, k: int = 100) -> DataFrame:
    """Write the ``k`` most frequent words, in order, as a single CSV file and read it back."""
    return write_csv(most_frequent(counts, "word", k).coalesce(1), export_folder)


def count_raw_words(
    spark: SparkSession, lines: Source, output_folder: str
) -> DataFrame:
    """Count raw words in text files or a table of lines and write tab-separated word counts."""
    counts = count_words(read_lines(spark, lines, output_folder), raw_words("line"))
    return write_count_lines(counts, output_folder)


def merge_partial_counts(
    spark: SparkSession, lines: Source, output_folder: str
) -> DataFrame:
    """Sum tab-separated word counts, skipping malformed lines, and write in the same format."""
    counts = merge_count_lines(read_lines(spark, lines, output_folder))
    return write_count_lines(counts, output_folder)

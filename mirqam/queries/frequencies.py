"""Word and n-gram frequencies, computed on the cleaned human texts unless noted otherwise."""

from pyspark.sql import DataFrame, SparkSession

from mirqam.columns import HUMAN, MACHINE
from mirqam.operators import phrases
from mirqam.operators.corpus import stack_texts
from mirqam.operators.frequencies import count_words
from mirqam.operators.ranking import frequency_sort_order, most_frequent, top_per_group
from mirqam.plans import statistics
from mirqam.plans.word_table import WordCountTable
from mirqam.queries.inputs import (
    load_corpus_cleaner,
    count_human_words,
    load_human_words,
    materialize_cleaned_texts,
)
from mirqam.sources.catalog import read_table, read_texts
from mirqam.sources.scratch import create_scratch_folder


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full word frequency table."""
    return count_human_words(spark, data_dir, load_corpus_cleaner(spark, data_dir))


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most frequent words."""
    return most_frequent(word_counts(spark, data_dir), "word", 15)


def top_words_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the 100 most frequent words to CSV for a word cloud and read them back."""
    output_path = create_scratch_folder(spark, "top-words")
    return statistics.export_top_words(word_counts(spark, data_dir), output_path)


def journal_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most frequent words per journal."""
    counts = count_words(load_human_words(spark, data_dir), "words", ["journal_id"])
    ranked = top_per_group(counts, ["journal_id"], frequency_sort_order("word"), 15)
    return ranked.select("journal_id", "rank", "word", "count")


def bigram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full bigram frequency table."""
    return phrases.count_ngrams(load_human_words(spark, data_dir), 2).toDF(
        "bigram", "count"
    )


def top_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most frequent bigrams."""
    return most_frequent(bigram_counts(spark, data_dir), "bigram", 10)


def bigram_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score bigrams with at least five occurrences by observed versus expected frequency."""
    return phrases.collocations(load_human_words(spark, data_dir), min_count=5)


def approx_frequent_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bigrams with support >= 0.02% across human and machine text, without a full count."""
    return phrases.frequent_bigrams(
        _load_labelled_words(spark, data_dir), support=2e-4, error=1e-4
    )


def top_ngrams_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most frequent n-grams (n = 2 to 5) for human and for machine text."""
    return phrases.top_ngrams(
        _load_labelled_words(spark, data_dir), [HUMAN, MACHINE], longest=5, k=10
    )


def corpus_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report top words, top bigrams and type-token ratio, and export the word cloud data."""
    cleaned = materialize_cleaned_texts(spark, data_dir)
    return statistics.report_statistics(
        spark, cleaned, create_scratch_folder(spark, "top-words")
    )


def refresh_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new and corrected records into the word count table; return old and new counts."""
    corpus = read_table(spark, data_dir, "abstracts")
    cleaner = load_corpus_cleaner(spark, data_dir)
    table = WordCountTable(
        spark, create_scratch_folder(spark, "word-table"), corpus, cleaner
    )
    table.create()
    previous_counts = table.read().withColumnRenamed("count", "previous_count")
    table.merge(read_table(spark, data_dir, "incoming_abstracts"))
    joined = table.read().join(previous_counts, "word", "left").fillna(0)
    return joined.select("word", "previous_count", "count")


def raw_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw words in ``text_lines`` and also write the counts as text."""
    lines = read_table(spark, data_dir, "text_lines")
    return statistics.count_raw_words(
        spark, lines, create_scratch_folder(spark, "raw-counts")
    )


def merge_partial_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the well-formed partial counts in ``count_lines`` and also write the totals as text."""
    lines = read_table(spark, data_dir, "count_lines")
    return statistics.merge_partial_counts(
        spark, lines, create_scratch_folder(spark, "merged-counts")
    )


def _load_labelled_words(spark: SparkSession, data_dir: str) -> DataFrame:
    texts = stack_texts(read_texts(spark, data_dir))
    return load_corpus_cleaner(spark, data_dir).with_words(texts, "text")

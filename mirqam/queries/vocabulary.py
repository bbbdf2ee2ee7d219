"""Vocabulary size and composition of the cleaned texts."""

from pyspark.sql import DataFrame, SparkSession

from mirqam.columns import HUMAN_TEXT, METHOD
from mirqam.functions.expressions import utc_date
from mirqam.operators import vocabulary
from mirqam.operators.corpus import stack_texts
from mirqam.operators.frequencies import count_cleaned_words
from mirqam.operators.versions import deduplicate_messages
from mirqam.queries.frequencies import word_counts
from mirqam.queries.inputs import (
    load_corpus_cleaner,
    count_human_words,
    load_human_words,
)
from mirqam.sources.catalog import read_table, read_texts


def type_token_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the token count, vocabulary size and type-token ratio of the human texts."""
    return vocabulary.type_token_ratio(word_counts(spark, data_dir))


def vocabulary_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lexical richness of human and machine text per generation method."""
    texts = stack_texts(read_texts(spark, data_dir), [METHOD])
    return vocabulary.lexical_richness(
        texts, "text", load_corpus_cleaner(spark, data_dir), [METHOD, "label"]
    )


def approx_journal_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the vocabulary size and type-token ratio of each journal's human texts."""
    return vocabulary.approximate_lexical_richness(
        load_human_words(spark, data_dir), ["journal_id"]
    )


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all words in the human texts by frequency, with cumulative token coverage."""
    return vocabulary.coverage(word_counts(spark, data_dir))


def distinctive_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each word's usage ratio in machine text relative to human text."""
    texts = stack_texts(read_texts(spark, data_dir))
    cleaner = load_corpus_cleaner(spark, data_dir)
    return vocabulary.usage_ratios(
        count_cleaned_words(texts, "text", cleaner, ["label"])
    )


def unseen_word_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the out-of-vocabulary rate of incoming human texts per UTC arrival date."""
    cleaner = load_corpus_cleaner(spark, data_dir)
    incoming = read_table(spark, data_dir, "incoming_abstracts")
    incoming_with_day = incoming.withColumn("day", utc_date("received_at"))
    messages = deduplicate_messages(incoming_with_day, ["day", HUMAN_TEXT])
    corpus_vocab = count_human_words(spark, data_dir, cleaner)
    oov_rates = vocabulary.count_unseen_words(
        messages, HUMAN_TEXT, corpus_vocab, cleaner, ["day"]
    )
    return oov_rates.withColumnRenamed("texts", "messages")

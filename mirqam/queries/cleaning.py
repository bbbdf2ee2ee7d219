"""Queries for the corpus cleaning pipeline and its individual steps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, size

from mirqam.columns import CLEANED_TEXT, HUMAN_TEXT, METHOD, NORMALIZED_TEXT, RECORD_ID
from mirqam.functions.lexicon import DEFAULT_STOP_WORDS
from mirqam.functions.stemming import light_stems
from mirqam.functions.text import tokenize
from mirqam.operators import vocabulary
from mirqam.operators.cleaning import explode_tokens
from mirqam.operators.corpus import stack_texts
from mirqam.operators.frequencies import count_terms, sum_counts
from mirqam.plans import corpus as corpus_jobs
from mirqam.queries.inputs import load_corpus_cleaner
from mirqam.sources.catalog import read_texts
from mirqam.sources.scratch import create_scratch_folder
from mirqam.sources.tables import create_small_dataframe


def prepare_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned corpus; return each human text's diacritic-free and cleaned forms."""
    corpus = read_texts(spark, data_dir)
    cleaner = load_corpus_cleaner(spark, data_dir)
    cleaned = corpus_jobs.prepare_corpus(
        spark, corpus, create_scratch_folder(spark, "cleaned"), cleaner
    )
    return cleaned.select(RECORD_ID, METHOD, NORMALIZED_TEXT, CLEANED_TEXT)


def tokenize_arabic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word and punctuation token in the human texts with its position."""
    return explode_tokens(read_texts(spark, data_dir), HUMAN_TEXT, keep=[RECORD_ID])


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each human text's unstemmed tokens without stop words, and the number removed."""
    tokenized = read_texts(spark, data_dir).select(
        RECORD_ID, tokenize(HUMAN_TEXT).alias("all")
    )
    filtered = load_corpus_cleaner(spark, data_dir).without_stop_words(
        tokenized, col("all"), "tokens"
    )
    return filtered.select(
        RECORD_ID, "tokens", (size("all") - size("tokens")).alias("removed")
    )


def default_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each built-in stop word in the human texts, including zero counts."""
    token_counts = count_terms(read_texts(spark, data_dir), HUMAN_TEXT, tokenize)
    zero_rows = [(word, 0) for word in DEFAULT_STOP_WORDS]
    zero_counts = create_small_dataframe(spark, zero_rows, "word string, count bigint")
    return sum_counts(
        token_counts.filter(col("word").isin(*DEFAULT_STOP_WORDS)).union(zero_counts)
    )


def light_stem(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the light stem and frequency of each distinct token in human and machine text."""
    token_counts = count_terms(
        stack_texts(read_texts(spark, data_dir)), "text", tokenize
    )
    stem = light_stems(array("word"))[0]
    return token_counts.select(col("word").alias("token"), stem.alias("stem"), "count")


def full_affix_stem(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each human text with the full affix stemmer, which handles stacked clitics."""
    cleaner = load_corpus_cleaner(spark, data_dir, stemmer="full")
    cleaned = cleaner.with_cleaned_text(read_texts(spark, data_dir), HUMAN_TEXT)
    return cleaned.select(RECORD_ID, METHOD, CLEANED_TEXT)


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return token, vocabulary and empty-text counts for human texts after each cleaning step."""
    corpus = read_texts(spark, data_dir)
    cleaner = load_corpus_cleaner(spark, data_dir)
    return vocabulary.cleaning_funnel(corpus, HUMAN_TEXT, cleaner)


def compare_stemmers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the human texts' vocabulary unstemmed and with each stemmer, to help choose one."""
    corpus = read_texts(spark, data_dir)
    cleaner = load_corpus_cleaner(spark, data_dir)
    return vocabulary.compare_stemmers(corpus, HUMAN_TEXT, cleaner)

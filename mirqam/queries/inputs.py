"""Input loaders shared across queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from mirqam.columns import HUMAN_TEXT
from mirqam.operators.cleaning import Cleaner
from mirqam.operators.frequencies import count_cleaned_words
from mirqam.sources.catalog import read_table, read_texts
from mirqam.sources.scratch import materialize


def load_corpus_cleaner(
    spark: SparkSession, data_dir: str, stemmer: str = "light"
) -> Cleaner:
    """Build a cleaner from the ``stop_words`` table in ``data_dir``."""
    return Cleaner.from_table(read_table(spark, data_dir, "stop_words"), stemmer)


def load_human_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the corpus and add a ``words`` column of cleaned words from the human text."""
    return load_corpus_cleaner(spark, data_dir).with_words(
        read_texts(spark, data_dir), HUMAN_TEXT
    )


def count_human_words(
    spark: SparkSession, data_dir: str, cleaner: Cleaner
) -> DataFrame:
    """Return ``(word, count)`` rows for the cleaned human texts in the corpus."""
    return count_cleaned_words(read_texts(spark, data_dir), HUMAN_TEXT, cleaner)


def materialize_cleaned_texts(
    spark: SparkSession, data_dir: str, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Materialize ``keep_cols`` and the cleaned human text for jobs that read a stored table."""
    corpus = read_texts(spark, data_dir).select(*keep_cols, HUMAN_TEXT)
    cleaned = load_corpus_cleaner(spark, data_dir).with_cleaned_text(corpus, HUMAN_TEXT)
    return materialize(cleaned.drop(HUMAN_TEXT), "cleaned")

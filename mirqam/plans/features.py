"""Feature engineering jobs that build training tables from a corpus."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from mirqam.columns import CLEANED_TEXT, HUMAN_TEXT, METHOD, RECORD_ID, SPLIT
from mirqam.functions.sampling import TRAIN
from mirqam.models.selection import TrainingData
from mirqam.models.vectorizer import TextVectorizer
from mirqam.operators.cleaning import Cleaner
from mirqam.operators.corpus import (
    columns_except,
    find_text_column,
    filter_non_empty,
    quoted,
)
from mirqam.operators.splits import Splitter, filter_by_split, count_rows_by_split
from mirqam.operators.stylometry import with_style_features
from mirqam.operators.tfidf import hash_cleaned_text, hash_documents
from mirqam.sources.scratch import scratch_scope
from mirqam.sources.tables import Source, load, store, write_splits

logger = logging.getLogger(__name__)


class StoredSplits(NamedTuple):
    """The rows written for all splits, with total and per-split row counts."""

    rows: DataFrame
    sizes: dict[str, int]


def add_style_features(
    spark: SparkSession, source: Source, output_path: str, text: str | None = None
) -> DataFrame:
    """Add the six stylometric features of the raw text to a table and write the result.

    ``text`` defaults to the first column whose name suggests an abstract or text, excluding
    columns added by cleaning.
    """
    df = load(spark, source, output_path)
    text = quoted(text or find_text_column(df.columns, skip_derived=True))
    return store(with_style_features(df, text), output_path)


def add_tfidf_features(
    spark: SparkSession,
    cleaned_source: Source,
    output_path: str,
    vectorizer_path: str | None = None,
    cleaner: Cleaner = Cleaner(),
    splitter: Splitter | None = None,
) -> DataFrame:
    """Add TF-IDF vectors to a cleaned table and write it, dropping rows without cleaned words.

    IDF weights are fitted on all remaining rows, or only on the train split if the ``splitter``
    used downstream is given. If ``vectorizer_path`` is set, they are saved there together with
    ``cleaner``, which must be the one that produced the table.
    """
    df = load(spark, cleaned_source, output_path, vectorizer_path)
    documents = hash_cleaned_text(filter_non_empty(df, CLEANED_TEXT), CLEANED_TEXT)
    train_df = (
        filter_by_split(splitter.assign(documents), TRAIN) if splitter else documents
    )
    vectorizer = _fit_and_save(train_df, cleaner, vectorizer_path)
    return store(vectorizer.weigh(documents), output_path)


def fit_vectorizer(
    spark: SparkSession,
    source: Source,
    vectorizer_path: str,
    cleaner: Cleaner = Cleaner(),
    text: str = HUMAN_TEXT,
) -> TextVectorizer:
    """Fit IDF weights on the raw texts of a corpus and save them for vectorizing new texts."""
    documents = hash_documents(load(spark, source, vectorizer_path), text, cleaner)
    return _fit_and_save(documents, cleaner, vectorizer_path)


def vectorize_texts(
    spark: SparkSession,
    source: Source,
    vectorizer: TextVectorizer,
    output_path: str,
    text: str = HUMAN_TEXT,
) -> DataFrame:
    """Replace raw text with TF-IDF vectors from a fitted vectorizer and write the result.

    The vectorizer is not refitted. Rows without cleaned words are dropped.
    """
    df = load(spark, source, output_path)
    documents = hash_documents(
        df, quoted(text), vectorizer.cleaner, columns_except(df, text)
    )
    return store(vectorizer.weigh(documents), output_path)


def split_table(
    spark: SparkSession,
    source: Source,
    output_path: str,
    splitter: Splitter = Splitter(),
) -> StoredSplits:
    """Write a table as train, validation and test splits, preserving all rows and columns."""
    splits_df = write_splits(
        splitter.assign(load(spark, source, output_path)), output_path
    )
    split_sizes = dict(count_rows_by_split(splits_df).collect())
    logger.info("rows per split: %s", split_sizes)
    return StoredSplits(splits_df, split_sizes)


@scratch_scope()
def build_training_set(
    spark: SparkSession,
    source: Source,
    output_path: str,
    cleaner: Cleaner = Cleaner(),
    splitter: Splitter = Splitter(),
    text: str = HUMAN_TEXT,
    keep: Sequence[str] = (RECORD_ID, METHOD),
) -> TrainingData:
    """Build splits with the ``keep`` columns and TF-IDF vectors directly from raw text.

    Use this when the intermediate cleaned and feature tables are not needed. Only term counts are
    written, once. IDF weights are fitted on the train split only and applied on read.
    """
    corpus = splitter.assign(load(spark, source, output_path))
    documents = write_splits(
        hash_documents(corpus, text, cleaner, [*keep, SPLIT]), output_path
    )
    vectorizer = TextVectorizer.fit(filter_by_split(documents, TRAIN), cleaner)
    return TrainingData(vectorizer.weigh(documents), vectorizer)


def _fit_and_save(
    documents: DataFrame, cleaner: Cleaner, path: str | None
) -> TextVectorizer:
    vectorizer = TextVectorizer.fit(documents, cleaner)
    if path:
        vectorizer.save(documents.sparkSession, path)
    return vectorizer

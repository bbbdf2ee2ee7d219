"""A fitted vectorizer that converts raw text to TF-IDF vectors."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from mirqam.operators.cleaning import Cleaner
from mirqam.operators.tfidf import apply_idf, clean_and_hash, fit_idf
from mirqam.sources import filesystem
from mirqam.sources.tables import store

_SETTINGS = "vectorizer.json"
_STOP_WORD_TABLE = "stop_words"


@dataclass(frozen=True)
class TextVectorizer:
    """IDF weights and the text cleaner used when fitting them."""

    cleaner: Cleaner
    idf: Sequence[float] = field(repr=False)

    @classmethod
    def fit(cls, documents: DataFrame, cleaner: Cleaner) -> TextVectorizer:
        """Fit IDF weights on the term counts of texts preprocessed by ``cleaner``."""
        return cls(cleaner, fit_idf(documents))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TextVectorizer:
        """Load a saved vectorizer."""
        settings = filesystem.read_json(spark, f"{path}/{_SETTINGS}")
        if settings["stop_words"] is None:
            stop_words = spark.read.parquet(f"{path}/{_STOP_WORD_TABLE}")
        else:
            stop_words = tuple(settings["stop_words"])
        return cls(Cleaner(stop_words, settings["stemmer"]), settings["idf"])

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the weights, stemmer and stop words to a directory, overwriting existing ones."""
        stop_words = self.cleaner.stop_words
        if isinstance(stop_words, DataFrame):
            store(stop_words, f"{path}/{_STOP_WORD_TABLE}")
            stop_words = None
        settings = {
            "stemmer": self.cleaner.stemmer,
            "stop_words": stop_words,
            "idf": self.idf,
        }
        filesystem.write_json(spark, f"{path}/{_SETTINGS}", settings)

    def weigh(self, documents: DataFrame) -> DataFrame:
        """Replace term counts with TF-IDF vectors."""
        return apply_idf(documents, self.idf)

    def vectorize(self, df: DataFrame, text: str) -> DataFrame:
        """Add a TF-IDF vector for each raw text. It is empty if cleaning leaves no tokens."""
        return self.weigh(clean_and_hash(df, text, self.cleaner))

"""Hashed term counts and TF-IDF weights. Vectors are returned as one row per stored entry."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from mirqam.columns import (
    CLEANED_TEXT,
    FEATURES,
    HUMAN_TEXT,
    MACHINE_TEXT,
    METHOD,
    RECORD_ID,
    TERM_COUNTS,
)
from mirqam.models.vectorizer import TextVectorizer
from mirqam.operators import tfidf
from mirqam.operators.keywords import top_terms
from mirqam.operators.versions import MESSAGE_ID, deduplicate_messages
from mirqam.plans.features import add_tfidf_features, fit_vectorizer, vectorize_texts
from mirqam.queries.frequencies import word_counts
from mirqam.queries.inputs import load_corpus_cleaner, materialize_cleaned_texts
from mirqam.sources.catalog import read_table, read_texts
from mirqam.sources.scratch import create_scratch_folder


def hashing_tf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hashed term counts for the raw texts in ``documents``, regardless of language."""
    hashed = tfidf.hash_plain_text(read_texts(spark, data_dir, "documents"), "text")
    counts = tfidf.explode_vector_entries(hashed, TERM_COUNTS, ["doc_id"])
    return counts.select("doc_id", "bucket", col("value").cast("int").alias("tf"))


def idf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the document frequency and IDF weight of all 5,000 buckets over the human texts."""
    corpus = read_texts(spark, data_dir)
    cleaner = load_corpus_cleaner(spark, data_dir)
    frequencies = tfidf.bucket_frequencies(
        tfidf.hash_documents(corpus, HUMAN_TEXT, cleaner)
    )
    return tfidf.build_idf_table(frequencies).drop("documents")


def tfidf_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the TF-IDF vector of each human text that is non-empty after cleaning."""
    cleaned = materialize_cleaned_texts(spark, data_dir, [RECORD_ID, METHOD])
    vectors = add_tfidf_features(
        spark, cleaned, create_scratch_folder(spark, "vectors")
    )
    return _explode_weights(vectors, RECORD_ID)


def tfidf_new_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a vectorizer on the corpus, save and reload it, and vectorize each incoming message."""
    vectorizer_path = create_scratch_folder(spark, "vectorizer")
    output_path = create_scratch_folder(spark, "vectors")
    fit_vectorizer(
        spark,
        read_texts(spark, data_dir),
        vectorizer_path,
        load_corpus_cleaner(spark, data_dir),
    )
    messages = deduplicate_messages(
        read_table(spark, data_dir, "incoming_abstracts"), [HUMAN_TEXT]
    )
    vectors = vectorize_texts(
        spark, messages, TextVectorizer.load(spark, vectorizer_path), output_path
    )
    return _explode_weights(vectors, MESSAGE_ID)


def top_terms_per_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five terms of each human text, ranked by unhashed TF-IDF."""
    corpus = read_texts(spark, data_dir)
    cleaner = load_corpus_cleaner(spark, data_dir)
    return top_terms(
        cleaner.with_cleaned_text(corpus, HUMAN_TEXT), RECORD_ID, CLEANED_TEXT, k=5
    )


def bucket_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hash bucket's distinct word count and most frequent word in the human texts."""
    return tfidf.summarize_bucket_terms(word_counts(spark, data_dir))


def pair_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the TF-IDF cosine similarity between each machine text and its human original."""
    corpus = read_texts(spark, data_dir)
    cleaner = load_corpus_cleaner(spark, data_dir)
    return tfidf.pair_similarity(
        corpus, HUMAN_TEXT, MACHINE_TEXT, cleaner, [RECORD_ID, METHOD]
    )


def _explode_weights(vectors: DataFrame, key_col: str) -> DataFrame:
    return tfidf.explode_vector_entries(vectors, FEATURES, [key_col]).withColumnRenamed(
        "value", "weight"
    )

"""Queries that classify abstracts as human-written or machine-generated."""

from pyspark.sql import DataFrame, SparkSession

from mirqam.columns import GENERATION_METHODS
from mirqam.models import detector
from mirqam.models.explanation import bucket_odds_ratios, style_odds_ratios
from mirqam.operators.splits import Splitter
from mirqam.plans import detection
from mirqam.queries.inputs import load_corpus_cleaner
from mirqam.sources.catalog import read_texts
from mirqam.sources.scratch import create_scratch_folder


def detect_generated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the detector; return predictions for texts left non-empty by cleaning."""
    corpus = read_texts(spark, data_dir)
    cleaner = load_corpus_cleaner(spark, data_dir)
    model_path = create_scratch_folder(spark, "detector")
    return detection.train_detector(spark, corpus, model_path, cleaner).verdicts


def cross_validate_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's out-of-fold prediction from five-fold cross-validation."""
    corpus = read_texts(spark, data_dir)
    cleaner = load_corpus_cleaner(spark, data_dir)
    return detection.cross_validate_detector(spark, corpus, cleaner, folds=5).verdicts


def cross_method_transfer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a detector on each pair of generation methods and evaluate it on the third."""
    corpus = read_texts(spark, data_dir)
    cleaner = load_corpus_cleaner(spark, data_dir)
    return detector.evaluate_method_transfer(corpus, cleaner, GENERATION_METHODS)


def compare_feature_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare detector performance using style features, TF-IDF and both combined."""
    corpus = read_texts(spark, data_dir)
    cleaner = load_corpus_cleaner(spark, data_dir)
    return detector.compare_feature_sets(corpus, cleaner, Splitter())


def detector_errors_by_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the detector's held-out errors by text length in cleaned words."""
    corpus = read_texts(spark, data_dir)
    cleaner = load_corpus_cleaner(spark, data_dir)
    return detector.evaluate_by_length(corpus, cleaner, Splitter())


def stylometry_logistic_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each style feature's odds ratio for machine text, per standard deviation."""
    return style_odds_ratios(read_texts(spark, data_dir))


def tfidf_logistic_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each TF-IDF bucket's odds ratio for machine text, per standard deviation."""
    return bucket_odds_ratios(
        read_texts(spark, data_dir), load_corpus_cleaner(spark, data_dir)
    )

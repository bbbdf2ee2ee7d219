"""Classifiers that predict a record's generation method, by default from its human text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from mirqam.columns import GENERATION_METHODS, HUMAN_TEXT, METHOD, RECORD_ID, SPLIT
from mirqam.functions.sampling import TRAIN
from mirqam.models import estimators
from mirqam.models.classifier import TextClassifier
from mirqam.models.concurrency import map_concurrently
from mirqam.models.explanation import compute_bucket_importances
from mirqam.models.selection import TrainingData
from mirqam.operators import labels
from mirqam.operators.versions import (
    MESSAGE_ID,
    with_initial_version,
    deduplicate_messages,
    latest_versions,
)
from mirqam.plans import training
from mirqam.plans.corpus import merge_sources
from mirqam.plans.detection import predict_generation_methods
from mirqam.plans.end_to_end import summarize_by_method, run_all_stages
from mirqam.plans.features import build_training_set
from mirqam.plans.training import train_model
from mirqam.queries.inputs import load_corpus_cleaner, count_human_words
from mirqam.sources.catalog import read_table, read_texts
from mirqam.sources.scratch import create_scratch_folder


def index_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each incoming row's method as a label index, ordered by corpus frequency."""
    incoming = read_table(spark, data_dir, "incoming_abstracts").select(
        MESSAGE_ID, METHOD
    )
    return labels.index_labels(
        incoming, read_table(spark, data_dir, "abstracts"), METHOD
    )


def train_logistic_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the logistic baseline; return its predictions and validation metrics."""
    return _train_and_predict(spark, data_dir, "logistic")


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the random forest; return its predictions and validation metrics."""
    return _train_and_predict(spark, data_dir, "forest")


def train_linear_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the one-vs-rest SVM; return its predictions and validation metrics."""
    return _train_and_predict(spark, data_dir, "svm")


def select_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validation metrics for all three classifiers and test metrics for only the best."""
    data = _build_training_data(spark, data_dir)
    return training.select_best_model(
        spark, data, create_scratch_folder(spark, "best-model")
    )


def tune_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validation metrics for a grid search over 20 or 50 trees and depth 5 or 10."""
    data = _build_training_data(spark, data_dir)
    return training.tune_forest(
        spark, data, create_scratch_folder(spark, "best-forest")
    )


def forest_bucket_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hash bucket's random forest feature importance and representative word."""
    data = _build_training_data(spark, data_dir)
    forest = TextClassifier.fit(estimators.forest(), data.split(TRAIN), METHOD)
    return compute_bucket_importances(
        forest, count_human_words(spark, data_dir, data.vectorizer.cleaner)
    )


def score_with_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the method of each incoming message with each of the three saved models."""
    data = _build_training_data(spark, data_dir)
    base_dir = create_scratch_folder(spark, "models")
    model_paths = {kind: f"{base_dir}/{kind}" for kind in estimators.ESTIMATORS}
    map_concurrently(
        spark,
        lambda kind: train_model(spark, kind, data, model_paths[kind]),
        model_paths,
    )

    incoming = read_table(spark, data_dir, "incoming_abstracts")
    messages = deduplicate_messages(incoming, [METHOD, HUMAN_TEXT])
    predictions = training.score_with_models(
        spark, messages, model_paths, f"{base_dir}/predictions"
    )
    predicted_method = col("predicted_label").alias("predicted_method")
    return predictions.select(MESSAGE_ID, "model", METHOD, predicted_method)


def retrain_and_promote_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain on the updated corpus; return both forests' predictions and a promotion flag."""
    model_path = create_scratch_folder(spark, "forest")
    train_model(spark, "forest", _build_training_data(spark, data_dir), model_path)
    corpus = read_table(spark, data_dir, "abstracts").select(
        RECORD_ID, METHOD, HUMAN_TEXT
    )
    corpus = with_initial_version(corpus)
    messages = read_table(spark, data_dir, "incoming_abstracts").select(*corpus.columns)
    result = training.retrain_forest(
        spark, latest_versions(corpus.union(messages)), model_path
    )
    return result.predictions.withColumn("promoted", lit(result.promoted))


def merged_csv_to_evaluated_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge sources to CSV, run all stages and return counts and metrics per model and method."""
    merged_path = create_scratch_folder(spark, "merged")
    output_path = create_scratch_folder(spark, "stages")
    sources = {
        name: read_table(spark, data_dir, f"source_{name}")
        for name in GENERATION_METHODS
    }
    merge_sources(spark, sources, merged_path)
    cleaner = load_corpus_cleaner(spark, data_dir)
    summary = run_all_stages(
        spark, merged_path, output_path, cleaner, schema=None, text=HUMAN_TEXT
    )
    counts = summarize_by_method(spark, output_path, summary)
    method_col = explode(lit(list(GENERATION_METHODS))).alias(METHOD)
    scores = summary.select("model", method_col, "accuracy", "weighted_f1")
    report = scores.join(counts, ["model", METHOD], "left").fillna(
        0, counts.columns[2:]
    )
    return report.select(*counts.columns, "accuracy", "weighted_f1")


def attribute_generation_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict which of the three methods generated each machine text, using only that text."""
    corpus = read_texts(spark, data_dir)
    cleaner = load_corpus_cleaner(spark, data_dir)
    return predict_generation_methods(spark, corpus, cleaner).verdicts


def _build_training_data(spark: SparkSession, data_dir: str) -> TrainingData:
    corpus = read_texts(spark, data_dir)
    cleaner = load_corpus_cleaner(spark, data_dir)
    return build_training_set(
        spark, corpus, create_scratch_folder(spark, "splits"), cleaner
    )


def _train_and_predict(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    data = _build_training_data(spark, data_dir)
    trial = train_model(spark, kind, data, create_scratch_folder(spark, kind))
    score_cols = {
        name: lit(score).cast("double")
        for name, score in trial.scores._asdict().items()
    }
    predictions = trial.classifier.score_labelled(data.rows, METHOD)
    return predictions.select(
        RECORD_ID, METHOD, SPLIT, "label", "prediction"
    ).withColumns(score_cols)

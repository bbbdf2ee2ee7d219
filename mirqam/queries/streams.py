"""Queries that run each streaming job over all available files of a catalog table."""

from pyspark.sql import DataFrame, SparkSession

from mirqam.columns import HUMAN_TEXT, METHOD
from mirqam.functions.sampling import TEST
from mirqam.operators.versions import MESSAGE_ID
from mirqam.plans.detection import train_detector
from mirqam.plans.features import build_training_set, vectorize_texts
from mirqam.plans.training import train_model
from mirqam.queries.inputs import load_corpus_cleaner
from mirqam.sources.catalog import read_table, read_texts, table_pattern
from mirqam.sources.incremental import IncrementalTable
from mirqam.sources.parallelism import choose_scan_partitions
from mirqam.sources.scratch import create_scratch_folder
from mirqam.sources.tables import split_path
from mirqam.streaming import arrivals, monitors, scoring
from mirqam.streaming.folder import BATCH_COLUMN, WatchedFolder

_MESSAGES_TABLE = "incoming_abstracts"


def stream_ingest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every incoming row exactly once and return the output table."""
    output_path = create_scratch_folder(spark, "ingested")
    arrivals.ingest_files(
        spark, _watch(spark, data_dir, _MESSAGES_TABLE), output_path
    ).awaitTermination()
    return spark.read.parquet(output_path)


def stream_clean_and_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned text and style features of each distinct incoming message."""
    source = _watch(spark, data_dir, _MESSAGES_TABLE)
    output_path = create_scratch_folder(spark, "features")
    cleaner = load_corpus_cleaner(spark, data_dir)
    arrivals.clean_and_measure(spark, source, output_path, cleaner).awaitTermination()
    return spark.read.parquet(output_path).drop(BATCH_COLUMN)


def stream_upsert_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all new and corrected records into the cleaned corpus and return it."""
    source = _watch(spark, data_dir, _MESSAGES_TABLE)
    table_path = create_scratch_folder(spark, "corpus")
    abstracts = read_texts(spark, data_dir)
    cleaner = load_corpus_cleaner(spark, data_dir)
    arrivals.upsert_corpus(
        spark, source, abstracts, table_path, cleaner
    ).awaitTermination()
    return arrivals.corpus_table(spark, table_path).read().drop("edited_at")


def stream_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running counts of cleaned words over all incoming human texts."""
    source = _watch(spark, data_dir, _MESSAGES_TABLE)
    table_path = create_scratch_folder(spark, "word-counts")
    cleaner = load_corpus_cleaner(spark, data_dir)
    monitors.track_word_counts(spark, source, table_path, cleaner).awaitTermination()
    return monitors.word_count_table(spark, table_path).read()


def stream_daily_style(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean lexical density and formality of incoming texts by edit date and label."""
    table_path = create_scratch_folder(spark, "daily-style")
    monitors.track_daily_style(
        spark, _watch_texts(spark, data_dir), table_path
    ).awaitTermination()
    return IncrementalTable(spark, table_path).read()


def stream_idf_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the corpus IDF weights with each distinct incoming message."""
    source = _watch(spark, data_dir, _MESSAGES_TABLE)
    table_path = create_scratch_folder(spark, "idf")
    abstracts = read_texts(spark, data_dir)
    cleaner = load_corpus_cleaner(spark, data_dir)
    monitors.track_idf(spark, source, abstracts, table_path, cleaner).awaitTermination()
    return IncrementalTable(spark, table_path).read()


def stream_running_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each classifier run's accuracy and weighted F1 as its predictions arrive."""
    source = _watch(spark, data_dir, "prediction_log")
    table_path = create_scratch_folder(spark, "metrics")
    monitors.track_metrics(spark, source, table_path).awaitTermination()
    return monitors.metrics_table(spark, table_path).read()


def stream_score_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the feature vector of each incoming human text with the saved random forest."""
    splits_path, model_path, features_path, checkpoint_path, output_path = (
        create_scratch_folder(spark, name)
        for name in ("splits", "forest", "feature-rows", "checkpoint", "predictions")
    )
    cleaner = load_corpus_cleaner(spark, data_dir)
    data = build_training_set(spark, read_texts(spark, data_dir), splits_path, cleaner)
    train_model(spark, "forest", data, model_path)
    incoming = read_texts(spark, data_dir, _MESSAGES_TABLE).select(
        MESSAGE_ID, METHOD, HUMAN_TEXT
    )
    vectorize_texts(spark, incoming, data.vectorizer, features_path)

    source = WatchedFolder(features_path, checkpoint_path, drain=True)
    test_path = split_path(splits_path, TEST)
    scoring.score_feature_rows(
        spark, source, model_path, test_path, output_path
    ).awaitTermination()
    return spark.read.parquet(output_path).withColumnRenamed(
        "predicted_label", "predicted_method"
    )


def stream_detect_generated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify both raw texts of each incoming row with the saved detector."""
    model_path = create_scratch_folder(spark, "detector")
    output_path = create_scratch_folder(spark, "verdicts")
    train_detector(
        spark,
        read_texts(spark, data_dir),
        model_path,
        load_corpus_cleaner(spark, data_dir),
    )
    scoring.detect_generated(
        spark, _watch_texts(spark, data_dir), model_path, output_path
    ).awaitTermination()
    return spark.read.parquet(output_path).drop(BATCH_COLUMN)


def _watch(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    num_partitions: int | None = None,
) -> WatchedFolder:
    checkpoint_path = create_scratch_folder(spark, "checkpoint")
    return WatchedFolder(
        table_pattern(data_dir, table_name),
        checkpoint_path,
        drain=True,
        partitions=num_partitions,
    )


def _watch_texts(spark: SparkSession, data_dir: str) -> WatchedFolder:
    num_partitions = choose_scan_partitions(
        read_table(spark, data_dir, _MESSAGES_TABLE)
    )
    return _watch(spark, data_dir, _MESSAGES_TABLE, num_partitions)

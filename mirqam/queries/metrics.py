"""Evaluation metrics for each classifier run in ``prediction_log``."""

from pyspark.sql import DataFrame, SparkSession

from mirqam.operators import metrics
from mirqam.sources.catalog import read_table

_RUN_COLUMNS = ["run_id"]


def evaluate_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and weighted F1 per run."""
    return metrics.overall_metrics(
        _load_confusion_counts(spark, data_dir), _RUN_COLUMNS
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for each run."""
    return metrics.with_label_share(
        _load_confusion_counts(spark, data_dir), _RUN_COLUMNS
    )


def per_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 per run and class."""
    return metrics.class_metrics(_load_confusion_counts(spark, data_dir), _RUN_COLUMNS)


def accuracy_by_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and coverage per run at each confidence threshold."""
    return metrics.accuracy_by_confidence(
        read_table(spark, data_dir, "prediction_log"), _RUN_COLUMNS
    )


def _load_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.compute_confusion_counts(
        read_table(spark, data_dir, "prediction_log"), _RUN_COLUMNS
    )

"""Stateless streaming jobs that score incoming rows with a saved model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from mirqam.columns import FEATURES, METHOD, TERM_COUNTS
from mirqam.models.classifier import TextClassifier
from mirqam.models.detector import predict_texts
from mirqam.operators.corpus import stack_texts
from mirqam.operators.versions import MESSAGE_ID
from mirqam.sources.catalog import MESSAGE_SCHEMA
from mirqam.streaming.folder import WatchedFolder


def score_feature_rows(
    spark: SparkSession,
    folder: WatchedFolder,
    model_path: str,
    test_split_path: str,
    output_path: str | None,
    passthrough_columns: Sequence[str] = (MESSAGE_ID, METHOD),
) -> StreamingQuery:
    """Append ``passthrough_columns``, ``prediction`` and ``predicted_label`` for each feature row.

    Input files use the schema of the stored test split, with TF-IDF vectors in place of term
    counts, and may also include a ``message_id`` column.
    """
    classifier = TextClassifier.load(spark, model_path)
    schema = (
        spark.read.parquet(test_split_path)
        .withColumnRenamed(TERM_COUNTS, FEATURES)
        .schema
    )
    if MESSAGE_ID not in schema.names:
        schema = schema.add(MESSAGE_ID, "long")
    predictions_df = classifier.score_vectors(folder.read(spark, schema))
    return folder.append(
        predictions_df.select(*passthrough_columns, "prediction", "predicted_label"),
        output_path,
    )


def detect_generated(
    spark: SparkSession, folder: WatchedFolder, model_path: str, output_path: str | None
) -> StreamingQuery:
    """Append the saved detector's predictions for both raw texts of each incoming message."""
    detector = TextClassifier.load(spark, model_path)

    def predict_batch(batch_df: DataFrame) -> DataFrame:
        predictions_df = predict_texts(detector, batch_df, "text")
        return predictions_df.select(
            MESSAGE_ID, "label", "prediction", "ai_probability"
        )

    texts_df = stack_texts(folder.read(spark, MESSAGE_SCHEMA), [MESSAGE_ID])
    return folder.append_batches(texts_df, predict_batch, output_path)

"""Classification metrics computed from ``label`` and ``prediction`` columns.

Predictions are aggregated once into confusion matrix counts. The counts are additive across tasks
and batches, and all metrics are derived from them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, desc, inline, lit, struct, when

from mirqam.functions.expressions import ratio_or_zero
from mirqam.operators.ranking import with_running_totals


def compute_confusion_counts(
    predictions_df: DataFrame, group: Sequence[str] = ()
) -> DataFrame:
    """Return ``(*group, label, prediction, count)``, ignoring null or NaN labels or predictions."""
    valid_df = predictions_df.dropna(subset=["label", "prediction"])
    return valid_df.groupBy(*group, "label", "prediction").count()


def with_label_share(confusion_df: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Add ``label_share``: each count normalized by the total for its true label."""
    label_total = F.sum("count").over(Window.partitionBy(*group, "label"))
    return confusion_df.withColumn("label_share", col("count") / label_total)


def class_metrics(confusion_df: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Compute support, predicted count, true positives, precision, recall and F1 per class."""
    count = col("count")
    zero = lit(0).cast("bigint")
    true_positives = when(col("label") == col("prediction"), count).otherwise(zero)
    class_counts = array(
        _class_counts_struct("label", count, zero, true_positives),
        _class_counts_struct("prediction", zero, count, zero),
    )
    totals_df = (
        confusion_df.select(*group, inline(class_counts))
        .groupBy(*group, "class_index")
        .agg(*[F.sum(name).alias(name) for name in ("support", "predicted", "hits")])
    )
    return totals_df.withColumns(
        {
            "precision": ratio_or_zero("hits", "predicted"),
            "recall": ratio_or_zero("hits", "support"),
            "f1": 2 * col("hits") / (col("support") + col("predicted")),
        }
    )


def overall_metrics(confusion_df: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Return ``(*group, pairs, accuracy, weighted_f1)``, weighting per-class F1 by support."""
    total_support = F.sum("support")
    return (
        class_metrics(confusion_df, group)
        .groupBy(*group)
        .agg(
            total_support.alias("pairs"),
            (F.sum("hits") / total_support).alias("accuracy"),
            (F.sum(col("f1") * col("support")) / total_support).alias("weighted_f1"),
        )
    )


def accuracy_by_confidence(
    predictions_df: DataFrame, group: Sequence[str] = ()
) -> DataFrame:
    """Compute coverage and accuracy for the predictions at or above each ``confidence`` threshold.

    Returns ``(*group, threshold, kept, coverage, accuracy)`` for every distinct confidence.
    """
    thresholds_df = (
        predictions_df.dropna(subset=["label", "prediction", "confidence"])
        .groupBy(*group, col("confidence").alias("threshold"))
        .agg(
            F.count("*").alias("rows"),
            count_if(col("label") == col("prediction")).alias("hits"),
        )
    )
    value_exprs = {"rows": col("rows"), "hits": col("hits")}
    return with_running_totals(
        thresholds_df, [desc("threshold")], value_exprs, group
    ).select(
        *group,
        "threshold",
        col("rows_so_far").alias("kept"),
        (col("rows_so_far") / col("rows_total")).alias("coverage"),
        (col("hits_so_far") / col("rows_so_far")).alias("accuracy"),
    )


def _class_counts_struct(
    class_col: str, support: Column, predicted: Column, true_positives: Column
) -> Column:
    return struct(
        col(class_col).alias("class_index"),
        support.alias("support"),
        predicted.alias("predicted"),
        true_positives.alias("hits"),
    )

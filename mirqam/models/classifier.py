"""A fitted text classifier: scoring, evaluation, saving and loading."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml import Estimator, Model, classification
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_max, array_position, col, size, when

from mirqam.columns import FEATURES
from mirqam.functions.expressions import bind, with_pushdown_barrier
from mirqam.functions.vectors import stored_values
from mirqam.models.estimators import ridge_logistic
from mirqam.models.examples import MAX_TRAIN_ROWS, TrainingExamples
from mirqam.models.vectorizer import TextVectorizer
from mirqam.operators.labels import LabelIndex, value_at
from mirqam.operators.metrics import compute_confusion_counts, overall_metrics
from mirqam.operators.tfidf import WIDTH, as_vectors
from mirqam.sources import filesystem
from mirqam.sources.tables import create_small_dataframe, store

_SETTINGS_FILE = "classifier.json"
_VECTORIZER_DIR = "vectorizer"
_LABEL_TABLE = "label_index"
_REVISIONS_DIR = "revisions"
_COMPLETE_MARKER = "_COMPLETE"


class Scores(NamedTuple):
    """Classifier evaluation metrics. Both are None for an empty dataset."""

    accuracy: float | None
    weighted_f1: float | None


@dataclass(frozen=True)
class TextClassifier:
    """An MLlib model with its class labels and an optional input vectorizer.

    ``labels`` holds the model's class names, and ``numbers`` their indices in the full label
    ``index``. Scoring is a row-wise transformation, so it supports both batch and streaming.
    """

    model: Model
    labels: Sequence[str]
    numbers: Sequence[int]
    index: LabelIndex
    vectorizer: TextVectorizer | None = None

    @classmethod
    def fit(
        cls,
        estimator: Estimator,
        train_df: DataFrame,
        target_col: str,
        vectorizer: TextVectorizer | None = None,
        labels: Sequence[str] | None = None,
        max_train_rows: int | None = MAX_TRAIN_ROWS,
    ) -> TextClassifier:
        """Fit on features given as vectors or numeric arrays.

        Unless ``labels`` is given, classes are indexed by frequency across all of ``train_df``.
        Null targets and values unseen in training share one extra class. Training uses a
        deterministic sample of at most ``max_train_rows`` rows, or all rows if that is None.
        """
        examples = TrainingExamples.draw(train_df, target_col, labels, max_train_rows)
        return cls.fit_examples(estimator, examples, vectorizer)

    @classmethod
    def fit_examples(
        cls,
        estimator: Estimator,
        examples: TrainingExamples,
        vectorizer: TextVectorizer | None = None,
    ) -> TextClassifier:
        """Fit on previously sampled examples, which can be shared across estimators."""
        model = examples.fit(estimator)
        return cls(model, examples.names, examples.numbers, examples.index, vectorizer)

    @classmethod
    def undecided(
        cls,
        spark: SparkSession,
        labels: Sequence[str],
        vectorizer: TextVectorizer | None = None,
    ) -> TextClassifier:
        """Build a fallback for empty training data: uniform probabilities, predicts first label."""
        placeholders = [(label, [0.0] * WIDTH) for label in labels]
        df = create_small_dataframe(
            spark, placeholders, f"target string, {FEATURES} array<double>"
        )
        return cls.fit(ridge_logistic(iterations=0), df, "target", vectorizer, labels)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TextClassifier:
        """Load the most recently saved or promoted classifier. Requires no training data."""
        path = max(_list_revisions(spark, path), default=path)
        settings = filesystem.read_json(spark, f"{path}/{_SETTINGS_FILE}")
        model = getattr(classification, settings["model"]).load(path)
        labels = settings["labels"]
        has_table = filesystem.exists(spark, f"{path}/{_LABEL_TABLE}")
        index = LabelIndex(
            spark.read.parquet(f"{path}/{_LABEL_TABLE}") if has_table else labels
        )
        class_indices = settings.get("numbers", range(len(labels) + 1))
        if not settings["has_vectorizer"]:
            return cls(model, labels, class_indices, index)
        vectorizer = TextVectorizer.load(spark, f"{path}/{_VECTORIZER_DIR}")
        return cls(model, labels, class_indices, index, vectorizer)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save all artifacts to one directory, overwriting any existing model.

        MLlib can load the directory as a plain model that scores vectors. The settings are written
        last, so a partially saved classifier cannot be loaded.
        """
        self.model.write().overwrite().save(path)
        if self.vectorizer:
            self.vectorizer.save(spark, f"{path}/{_VECTORIZER_DIR}")
        if isinstance(self.index.values, DataFrame):
            store(self.index.values, f"{path}/{_LABEL_TABLE}")
        settings = {
            "model": type(self.model).__name__,
            "labels": self.labels,
            "numbers": list(self.numbers),
            "has_vectorizer": self.vectorizer is not None,
        }
        filesystem.write_json(spark, f"{path}/{_SETTINGS_FILE}", settings)

    def promote(self, spark: SparkSession, path: str) -> None:
        """Publish this classifier as the next revision at ``path``.

        The previous classifier stays loadable, and the new one takes effect once marked complete.
        """
        latest = max(_list_revisions(spark, path), default="0").rpartition("/")[2]
        revision_path = f"{path}/{_REVISIONS_DIR}/{int(latest) + 1:06d}"
        self.save(spark, revision_path)
        filesystem.write_json(spark, f"{revision_path}/{_COMPLETE_MARKER}", {})

    def text_vectorizer(self) -> TextVectorizer:
        """Return the vectorizer, or raise ``ValueError`` if there is none."""
        if self.vectorizer is None:
            raise ValueError(
                "this model was saved without a vectorizer and can score only vectors"
            )
        return self.vectorizer

    def score_vectors(self, df: DataFrame, skip_empty: bool = True) -> DataFrame:
        """Add the class index (``prediction``) and class name (``predicted_label``).

        With ``skip_empty``, both are null for empty vectors, which come from texts with no tokens
        after cleaning. The name is also null for the class of null and unseen targets.
        """
        df = as_vectors(df, FEATURES).drop("rawPrediction", "probability", "prediction")
        if isinstance(self.model, classification.OneVsRestModel):
            scored = _predict_by_largest_margin(self.model, df)
        else:
            scored = self.model.transform(df)
        if skip_empty:
            masked_prediction = when(
                size(stored_values(FEATURES)) > 0, col("prediction")
            )
            scored = scored.withColumn(
                "prediction", with_pushdown_barrier(masked_prediction)
            )
        prediction_cols = {
            "prediction": value_at(col("prediction"), self.numbers, "double"),
            "predicted_label": value_at(col("prediction"), self.labels, "string"),
        }
        return scored.withColumns(prediction_cols).drop("rawPrediction")

    def score_texts(self, df: DataFrame, text: str) -> DataFrame:
        """Score raw texts. Texts with no tokens after cleaning get a null prediction."""
        return self.score_vectors(self.text_vectorizer().vectorize(df, text))

    def score_labelled(self, df: DataFrame, target_col: str) -> DataFrame:
        """Score vectors and add the true class index as ``label``."""
        return self.score_vectors(self.index.with_label(df, target_col))

    def evaluate(self, df: DataFrame, target_col: str) -> Scores:
        """Compute accuracy and weighted F1 on labelled vectors in a single pass."""
        metrics = overall_metrics(
            compute_confusion_counts(self.score_labelled(df, target_col))
        )
        return Scores(*metrics.select(*Scores._fields).first())


def compute_scores_by_group(
    scored: DataFrame, group_col: str
) -> dict[str | int, Scores]:
    """Compute metrics for each value of a low-cardinality column, such as split or fold."""
    metrics = overall_metrics(
        compute_confusion_counts(scored, [group_col]), [group_col]
    )
    rows = sorted(metrics.select(group_col, *Scores._fields).collect())
    return {group: Scores(*scores) for group, *scores in rows}


def _list_revisions(spark: SparkSession, path: str) -> list[str]:
    markers = filesystem.glob_paths(
        spark, f"{path}/{_REVISIONS_DIR}/*/{_COMPLETE_MARKER}"
    )
    return [marker.rpartition("/")[0] for marker in markers]


def _predict_by_largest_margin(
    model: classification.OneVsRestModel, df: DataFrame
) -> DataFrame:
    """Predict like ``model.transform``, which caches its input and therefore fails on streams."""
    margin_cols = [f"_margin_{i}" for i in range(len(model.models))]
    for column, binary_model in zip(margin_cols, model.models):
        df = (
            binary_model.transform(df)
            .withColumnRenamed("rawPrediction", column)
            .drop("prediction")
        )
    margins = array(*[vector_to_array(col(column))[1] for column in margin_cols])
    argmax = bind(margins, lambda values: array_position(values, array_max(values)) - 1)
    return df.withColumn("prediction", argmax.cast("double")).drop(*margin_cols)

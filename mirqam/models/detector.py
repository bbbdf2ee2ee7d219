"""Detection of machine-generated text, and experiments that evaluate the detector.

*Samples* are texts that are non-empty after cleaning, with their term counts and a human or machine
``label``. The detector is an L2-regularized logistic regression on their TF-IDF vectors.
"""

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, length, lit, when

from mirqam.columns import (
    FEATURES,
    HUMAN,
    MACHINE,
    METHOD,
    RECORD_ID,
    SPLIT,
    TERM_COUNTS,
)
from mirqam.functions.sampling import TRAIN, VALIDATION, assign_fold
from mirqam.functions.stylometry import STYLE_MEASURES
from mirqam.functions.vectors import stored_values, total
from mirqam.models.classifier import TextClassifier
from mirqam.models.concurrency import map_concurrently
from mirqam.models.estimators import ridge_logistic
from mirqam.models.vectorizer import TextVectorizer
from mirqam.operators.cleaning import Cleaner
from mirqam.operators.corpus import stack_texts
from mirqam.operators.splits import Splitter, filter_by_split
from mirqam.operators.stylometry import with_style_features
from mirqam.operators.tfidf import hash_documents
from mirqam.sources.scratch import materialize, scratch_scope
from mirqam.sources.tables import create_small_dataframe

FEATURE_SETS = {
    "stylometry": STYLE_MEASURES,
    "tfidf": (FEATURES,),
    "both": (*STYLE_MEASURES, FEATURES),
}

_AUTHORS = (HUMAN, MACHINE)

logger = logging.getLogger(__name__)


def build_detector_samples(
    corpus: DataFrame, cleaner: Cleaner, keep: Sequence[str]
) -> DataFrame:
    """Materialize samples from both texts of each corpus record, retaining the ``keep`` columns."""
    texts = stack_texts(corpus, keep)
    return materialize(
        hash_documents(texts, "text", cleaner, [*keep, "label"]), "samples"
    )


def fit_detector(train_df: DataFrame, cleaner: Cleaner) -> TextClassifier:
    """Fit the IDF weights and the detector using only the given samples.

    If there are no samples, the detector predicts human with probability 0.5 for every text.
    """
    vectorizer = TextVectorizer.fit(train_df, cleaner)
    if train_df.isEmpty():
        return TextClassifier.undecided(train_df.sparkSession, _AUTHORS, vectorizer)
    return _fit_on_vectors(vectorizer.weigh(train_df), vectorizer)


def predict_samples(detector: TextClassifier, samples: DataFrame) -> DataFrame:
    """Add ``ai_probability`` and the predicted label (``prediction``) to samples."""
    return _with_prediction(detector.score_vectors(detector.vectorizer.weigh(samples)))


def predict_texts(detector: TextClassifier, df: DataFrame, text: str) -> DataFrame:
    """Add ``ai_probability`` and ``prediction`` to raw texts; null if cleaning leaves no tokens."""
    return _with_prediction(detector.score_texts(df, text))


def predict_out_of_fold(
    corpus: DataFrame, cleaner: Cleaner, folds: int = 5
) -> DataFrame:
    """Return out-of-fold predictions as ``(record_id, label, fold, prediction)``.

    A record's two texts share a fold to prevent leakage, as one is often a rewrite of the other.
    """
    corpus = corpus.withColumn("fold", assign_fold([RECORD_ID], folds))
    samples = build_detector_samples(corpus, cleaner, [RECORD_ID, "fold"])
    columns = [RECORD_ID, "label", "fold", "prediction"]
    fold_ids = sorted(
        row["fold"] for row in samples.select("fold").distinct().collect()
    )
    if len(fold_ids) < 2:
        logger.warning("too few records to hold any out; all texts are presumed human")
        return samples.withColumn("prediction", lit(HUMAN)).select(*columns)
    return _predict_held_out(samples, cleaner, "fold", fold_ids).select(*columns)


def evaluate_method_transfer(
    corpus: DataFrame, cleaner: Cleaner, methods: Sequence[str]
) -> DataFrame:
    """Run leave-one-method-out evaluation and return error metrics per held-out method.

    A method is skipped if it has no samples or the remaining methods do not cover both labels.
    """
    samples = build_detector_samples(
        corpus.filter(col(METHOD).isin(*methods)), cleaner, [METHOD]
    )
    counts = samples.groupBy(METHOD, "label").count().collect()

    def can_hold_out(method: str) -> bool:
        train_labels = {row["label"] for row in counts if row[METHOD] != method}
        return train_labels == {HUMAN, MACHINE}

    if held_out := sorted(filter(can_hold_out, {row[METHOD] for row in counts})):
        predictions = _predict_held_out(samples, cleaner, METHOD, held_out)
    else:
        predictions = samples.limit(0).withColumn("prediction", col("label"))
    total_samples = sum(row["count"] for row in counts)
    return predictions.groupBy(col(METHOD).alias("held_out_method")).agg(
        (total_samples - count("*")).alias("train_samples"),
        count("*").alias("test_samples"),
        *_error_counts(),
    )


@scratch_scope()
def compare_feature_sets(
    corpus: DataFrame, cleaner: Cleaner, splitter: Splitter
) -> DataFrame:
    """Compare validation errors of detectors fitted on stylometric features, TF-IDF and both."""
    texts = with_style_features(stack_texts(splitter.assign(corpus), [SPLIT]), "text")
    passthrough_cols = [SPLIT, "label", *STYLE_MEASURES]
    samples = materialize(
        hash_documents(texts, "text", cleaner, passthrough_cols), "samples"
    )
    split_counts = dict(samples.groupBy(SPLIT).count().collect())
    tfidf_df = TextVectorizer.fit(filter_by_split(samples, TRAIN), cleaner).weigh(
        samples
    )

    def evaluate_feature_set(feature_set: str) -> tuple:
        assembler = VectorAssembler(
            inputCols=FEATURE_SETS[feature_set], outputCol="_chosen"
        )
        assembled = assembler.transform(tfidf_df).withColumn(FEATURES, col("_chosen"))
        predictions = filter_by_split(assembled, VALIDATION)
        if TRAIN in split_counts:
            detector = _fit_on_vectors(filter_by_split(assembled, TRAIN))
            # The assembler drops zeros, so an empty vector no longer implies a text with no tokens.
            predictions = _with_prediction(
                detector.score_vectors(predictions, skip_empty=False)
            )
        else:
            predictions = predictions.withColumn("prediction", lit(HUMAN))
        metrics = predictions.agg(count("*"), *_error_counts()).first()
        return feature_set, sum(split_counts.values()), *metrics

    spark = corpus.sparkSession
    return create_small_dataframe(
        spark,
        map_concurrently(spark, evaluate_feature_set, FEATURE_SETS),
        "feature_set string, samples bigint, validation_samples bigint, "
        "false_ai bigint, false_human bigint, accuracy double",
    )


def evaluate_by_length(
    corpus: DataFrame, cleaner: Cleaner, splitter: Splitter
) -> DataFrame:
    """Compute error metrics on held-out texts, grouped into power-of-two word count bins.

    Short texts carry little signal, so this shows the minimum length for a reliable prediction.
    """
    word_count = total(stored_values(TERM_COUNTS))
    samples = build_detector_samples(splitter.assign(corpus), cleaner, [SPLIT])
    detector = fit_detector(filter_by_split(samples, TRAIN), cleaner)
    bit_length = length(F.bin(word_count.cast("bigint")))
    binned = samples.withColumn("min_words", F.pow(2, bit_length - 1).cast("bigint"))
    predictions = predict_samples(detector, binned.filter(col(SPLIT) != TRAIN))
    return predictions.groupBy(
        "min_words", (2 * col("min_words") - 1).alias("max_words")
    ).agg(count("*").alias("samples"), *_error_counts())


def _fit_on_vectors(
    df: DataFrame, vectorizer: TextVectorizer | None = None
) -> TextClassifier:
    estimator = ridge_logistic()
    return TextClassifier.fit(
        estimator, df, "label", vectorizer, _AUTHORS, max_train_rows=None
    )


def _with_prediction(scored: DataFrame) -> DataFrame:
    probability = when(
        col("prediction").isNotNull(), vector_to_array(col("probability"))[1]
    )
    return scored.withColumns(
        {"ai_probability": probability, "prediction": col("predicted_label")}
    )


def _predict_held_out(
    samples: DataFrame, cleaner: Cleaner, group_col: str, groups: Sequence
) -> DataFrame:
    """Score each group in ``group_col`` with a detector fitted on all other groups."""

    def predict(group: object) -> DataFrame:
        is_held_out = col(group_col) == group
        detector = fit_detector(samples.filter(~is_held_out), cleaner)
        return predict_samples(detector, samples.filter(is_held_out))

    return reduce(
        DataFrame.unionByName, map_concurrently(samples.sparkSession, predict, groups)
    )


def _error_counts() -> list[Column]:
    is_correct = col("prediction") == col("label")
    return [
        count_if(~is_correct & (col("prediction") == MACHINE)).alias("false_ai"),
        count_if(~is_correct & (col("prediction") == HUMAN)).alias("false_human"),
        avg(is_correct.cast("double")).alias("accuracy"),
    ]

"""Jobs that detect machine-generated text and classify its generation method."""

import logging
from collections.abc import Sequence
from statistics import fmean
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from mirqam.columns import GENERATION_METHODS, MACHINE_TEXT, METHOD, RECORD_ID, SPLIT
from mirqam.functions.sampling import TRAIN
from mirqam.models.classifier import Scores, TextClassifier, compute_scores_by_group
from mirqam.models.detector import (
    build_detector_samples,
    fit_detector,
    predict_samples,
    predict_out_of_fold,
)
from mirqam.models.estimators import ridge_logistic
from mirqam.models.vectorizer import TextVectorizer
from mirqam.operators.cleaning import Cleaner
from mirqam.operators.splits import Splitter, filter_by_split
from mirqam.operators.tfidf import hash_documents
from mirqam.sources.scratch import materialize
from mirqam.sources.tables import Source, load

logger = logging.getLogger(__name__)


class EvaluationResult(NamedTuple):
    """Per-sample predictions and the scores of each split or fold."""

    verdicts: DataFrame
    scores: dict[str | int, Scores]


def train_detector(
    spark: SparkSession,
    source: Source,
    model_path: str,
    cleaner: Cleaner = Cleaner(),
    splitter: Splitter = Splitter(),
) -> EvaluationResult:
    """Fit the detector on the train split and save it as a single model that accepts raw text.

    A record's two texts share a split to avoid leakage, since one is often a rewrite of the other.
    """
    corpus = splitter.assign(load(spark, source, model_path))
    id_cols = [RECORD_ID] if RECORD_ID in corpus.columns else []
    samples = build_detector_samples(corpus, cleaner, [*id_cols, SPLIT])
    detector = fit_detector(filter_by_split(samples, TRAIN), cleaner)
    detector.save(spark, model_path)
    scored_df = predict_samples(detector, samples)
    predictions = scored_df.select(
        *id_cols, "label", SPLIT, "prediction", "ai_probability"
    )
    return EvaluationResult(predictions, _held_out_scores(predictions))


def cross_validate_detector(
    spark: SparkSession, source: Source, cleaner: Cleaner = Cleaner(), folds: int = 5
) -> EvaluationResult:
    """Return out-of-fold predictions for all samples, with per-fold scores and their ``mean``."""
    predictions = materialize(
        predict_out_of_fold(load(spark, source), cleaner, folds), "verdicts"
    )
    scores = compute_scores_by_group(predictions, "fold")
    if scores:
        scores["mean"] = Scores(*map(fmean, zip(*scores.values())))
    logger.info("detector per fold: %s", scores)
    return EvaluationResult(predictions, scores)


def predict_generation_methods(
    spark: SparkSession,
    source: Source,
    cleaner: Cleaner = Cleaner(),
    splitter: Splitter = Splitter(),
    methods: Sequence[str] = GENERATION_METHODS,
) -> EvaluationResult:
    """Predict which of ``methods`` generated each machine text, using only that text.

    The classifier is fitted on the train split. If it is empty, the first method is always predicted.
    """
    corpus = splitter.assign(load(spark, source))
    corpus = corpus.filter(corpus[METHOD].isin(*methods))
    keep_cols = [RECORD_ID, METHOD, SPLIT]
    samples = materialize(
        hash_documents(corpus, MACHINE_TEXT, cleaner, keep_cols), "samples"
    )
    vectors = TextVectorizer.fit(filter_by_split(samples, TRAIN), cleaner).weigh(
        samples
    )
    if (train_df := filter_by_split(vectors, TRAIN)).isEmpty():
        classifier = TextClassifier.undecided(spark, methods)
    else:
        classifier = TextClassifier.fit(
            ridge_logistic(), train_df, METHOD, max_train_rows=None
        )
    scored_df = classifier.score_labelled(vectors, METHOD)
    predictions = scored_df.select(
        *keep_cols, scored_df["predicted_label"].alias("predicted_method")
    )
    return EvaluationResult(predictions, _held_out_scores(scored_df))


def _held_out_scores(scored_df: DataFrame) -> dict[str | int, Scores]:
    scores = compute_scores_by_group(scored_df.filter(scored_df[SPLIT] != TRAIN), SPLIT)
    logger.info("scores on the held-out splits: %s", scores)
    return scores

"""Model selection on a validation split."""

import logging
from collections.abc import Hashable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml import Estimator
from pyspark.sql import DataFrame

from mirqam.columns import METHOD
from mirqam.functions.sampling import TRAIN, VALIDATION
from mirqam.models.classifier import Scores, TextClassifier
from mirqam.models.concurrency import map_concurrently
from mirqam.models.examples import MAX_TRAIN_ROWS, TrainingExamples
from mirqam.models.vectorizer import TextVectorizer
from mirqam.operators.splits import filter_by_split

logger = logging.getLogger(__name__)


class Trial(NamedTuple):
    """A fitted candidate and its validation metrics."""

    name: Hashable
    classifier: TextClassifier
    scores: Scores


@dataclass(frozen=True)
class TrainingData:
    """A materialized dataset with ``split``, feature (vector or numeric array) and target columns.

    If the ``vectorizer`` that produced the features is given, trained models can score raw text.
    Training uses a deterministic sample of at most ``max_train_rows`` rows, or all if that is None.
    Labels are indexed on the full training split, and metrics cover the full validation split.
    """

    rows: DataFrame
    vectorizer: TextVectorizer | None = None
    target: str = METHOD
    max_train_rows: int | None = MAX_TRAIN_ROWS

    def split(self, name: str) -> DataFrame:
        """Return the rows in the given split."""
        return filter_by_split(self.rows, name)

    def examples(self) -> TrainingExamples:
        """Sample examples from the training split for model fitting."""
        return TrainingExamples.draw(
            self.split(TRAIN), self.target, max_rows=self.max_train_rows
        )

    def validate(self, name: Hashable, classifier: TextClassifier) -> Trial:
        """Evaluate a fitted candidate on the validation split."""
        scores = classifier.evaluate(self.split(VALIDATION), self.target)
        logger.info("%s on the validation rows: %s", name, scores)
        return Trial(name, classifier, scores)

    def trials(self, candidates: Mapping[Hashable, Estimator]) -> list[Trial]:
        """Fit the candidates concurrently on the same training examples and evaluate them."""
        examples = self.examples()

        def run_trial(name: Hashable) -> Trial:
            classifier = TextClassifier.fit_examples(
                candidates[name], examples, self.vectorizer
            )
            return self.validate(name, classifier)

        with examples.cached_for(candidates.values()):
            return map_concurrently(self.rows.sparkSession, run_trial, candidates)


def select_best_trial(trials: list[Trial]) -> Trial:
    """Return the trial with the highest weighted F1, breaking ties by ascending name."""
    return min(
        trials, key=lambda trial: (-(trial.scores.weighted_f1 or 0.0), trial.name)
    )

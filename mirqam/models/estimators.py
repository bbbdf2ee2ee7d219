"""Estimator factories for the supported classifiers, with default hyperparameters."""

from pyspark.ml.classification import (
    LinearSVC,
    LogisticRegression,
    OneVsRest,
    RandomForestClassifier,
)

from mirqam.columns import FEATURES
from mirqam.functions.sampling import DEFAULT_SEED

# Fitting one class takes many short sequential jobs, so fit several classes in parallel.
_MAX_PARALLEL_CLASSES = 8


def logistic(iterations: int = 10) -> LogisticRegression:
    """Create the baseline: unregularized logistic regression on standardized features."""
    return LogisticRegression(featuresCol=FEATURES, maxIter=iterations)


def ridge_logistic(penalty: float = 0.1, iterations: int = 20) -> LogisticRegression:
    """Create an L2-regularized logistic regression, suited to thousands of sparse features."""
    return LogisticRegression(
        featuresCol=FEATURES, regParam=penalty, maxIter=iterations
    )


def forest(
    trees: int = 20, max_depth: int = 5, seed: int = DEFAULT_SEED
) -> RandomForestClassifier:
    """Create a random forest that uses bootstrap sampling and Gini impurity."""
    return RandomForestClassifier(
        featuresCol=FEATURES, numTrees=trees, maxDepth=max_depth, seed=seed
    )


def svm(iterations: int = 10) -> OneVsRest:
    """Create an unregularized one-vs-rest linear SVM that predicts the largest-margin class."""
    return OneVsRest(
        classifier=LinearSVC(maxIter=iterations),
        featuresCol=FEATURES,
        parallelism=_MAX_PARALLEL_CLASSES,
    )


ESTIMATORS = {"logistic": logistic, "forest": forest, "svm": svm}

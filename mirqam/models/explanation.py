"""Model interpretation through feature importances and odds ratios."""

import math
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col

from mirqam.columns import FEATURES, MACHINE
from mirqam.functions.stylometry import STYLE_MEASURES
from mirqam.models.classifier import TextClassifier
from mirqam.models.detector import build_detector_samples
from mirqam.operators.cleaning import Cleaner
from mirqam.operators.corpus import stack_texts
from mirqam.operators.stylometry import measure_texts
from mirqam.operators.tfidf import apply_idf, summarize_bucket_terms, fit_idf
from mirqam.sources.parallelism import coalesce_scan
from mirqam.sources.scratch import materialize, scratch_scope
from mirqam.sources.tables import create_small_dataframe

# The coefficients are reported directly, so these fits run until the loss converges.
_MAX_ITERATIONS = 500
_TOLERANCE = 1e-12


@scratch_scope()
def style_odds_ratios(corpus: DataFrame, penalty: float = 0.005) -> DataFrame:
    """Return ``(term, odds_ratio)`` for each stylometric feature and the intercept.

    A feature's ratio is the multiplicative change in the odds of machine text for an increase of
    one standard deviation. The result is empty unless both classes are present.
    """
    style_df = measure_texts(stack_texts(corpus), "text", ["label"])
    samples = style_df.select(
        "label", array_to_vector(array(*STYLE_MEASURES)).alias(FEATURES)
    )
    weights = _fit_standardized_weights(materialize(samples, "style-samples"), penalty)
    ratios = zip((*STYLE_MEASURES, "intercept"), map(math.exp, weights))
    return create_small_dataframe(
        corpus.sparkSession, ratios, "term string, odds_ratio double"
    )


@scratch_scope()
def bucket_odds_ratios(
    corpus: DataFrame, cleaner: Cleaner, penalty: float = 0.05
) -> DataFrame:
    """Return ``(bucket, odds_ratio)`` per TF-IDF bucket, as defined in ``style_odds_ratios``."""
    samples = build_detector_samples(corpus, cleaner, keep=[])
    weights = _fit_standardized_weights(apply_idf(samples, fit_idf(samples)), penalty)
    ratios = enumerate(map(math.exp, weights[:-1]))
    return create_small_dataframe(
        corpus.sparkSession, ratios, "bucket int, odds_ratio double"
    )


def compute_bucket_importances(
    forest: TextClassifier, word_counts: DataFrame
) -> DataFrame:
    """Return ``(bucket, top_term, importance)``, with the most frequent word in each bucket.

    Importance is the bucket's share of a tree's Gini impurity decrease, averaged over the forest.
    """
    scores = forest.model.featureImportances.toArray().tolist()
    spark = word_counts.sparkSession
    importances = create_small_dataframe(
        spark, enumerate(scores), "bucket int, importance double"
    )
    joined = importances.join(
        summarize_bucket_terms(word_counts, len(scores)), "bucket", "left"
    )
    return joined.select("bucket", "top_term", "importance")


def _fit_standardized_weights(samples: DataFrame, penalty: float) -> Sequence[float]:
    """Fit a logistic regression and return its standardized weights followed by the intercept.

    Minimizes the mean log loss plus ``penalty`` times the sum of squared weights. MLlib
    standardizes internally, which keeps vectors sparse, but reports coefficients on the original
    scale, so they are converted back to the standardized scale here.
    """
    binary_label = (col("label") == MACHINE).cast("double").alias("label")
    samples = coalesce_scan(samples.select(FEATURES, binary_label))
    if samples.select("label").distinct().count() < 2:
        return []
    moments = Summarizer.metrics("mean", "std").summary(col(FEATURES))
    mean, std = (vector.toArray() for vector in samples.select(moments).first()[0])
    model = LogisticRegression(
        featuresCol=FEATURES,
        regParam=2 * penalty,
        maxIter=_MAX_ITERATIONS,
        tol=_TOLERANCE,
    ).fit(samples)
    coefficients = model.coefficients.toArray()
    return [*(coefficients * std), model.intercept + coefficients @ mean]

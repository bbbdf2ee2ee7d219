import random

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import StringIndexer

from mirqam.operators.labels import index_labels
from mirqam.operators.metrics import compute_confusion_counts, overall_metrics
from tests.support import assert_rows_equal


@pytest.mark.parametrize("limit", [100, 2], ids=["in place", "joined"])
def test_label_indices_match_mllib_string_indexer(table, limit):
    train_labels = ["title", "title", "polishing", "content", "", "Title", None]
    train_df = table([(value,) for value in train_labels], "method string")
    df = table(enumerate([*train_labels, "outline"]), "id bigint, method string")
    indexer = StringIndexer(inputCol="method", outputCol="label", handleInvalid="keep")
    expected = indexer.fit(train_df).transform(df)
    assert_rows_equal(index_labels(df, train_df, "method", limit), expected)


def test_metrics_match_hand_computed_values(table):
    pairs = [*zip("aaabbc", "aabbab"), ("a", None), (None, "a")]
    confusion_counts = compute_confusion_counts(
        table(pairs, "label string, prediction string")
    )
    assert_rows_equal(overall_metrics(confusion_counts), [(6, 1 / 2, 7 / 15)])


def test_metrics_match_mllib(table):
    rng = random.Random(1)
    pairs = [(rng.choice([0, 0, 1, 2]), rng.choice([0, 1, 1, 3])) for _ in range(300)]
    scored = table(pairs, "label double, prediction double")
    expected = [
        MulticlassClassificationEvaluator(metricName=name).evaluate(scored)
        for name in ("accuracy", "f1")
    ]
    assert_rows_equal(
        overall_metrics(compute_confusion_counts(scored)), [(300, *expected)]
    )

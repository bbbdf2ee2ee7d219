"""Tests for the AI text detector on held-out data and the logistic regressions that explain it."""

import math
from collections import Counter

import numpy as np
import pytest

from mirqam.columns import GENERATION_METHODS
from mirqam.functions.stylometry import STYLE_MEASURES
from mirqam.models.classifier import TextClassifier
from mirqam.models.detector import (
    compare_feature_sets,
    predict_texts,
    predict_out_of_fold,
    evaluate_method_transfer,
)
from mirqam.models.explanation import bucket_odds_ratios, style_odds_ratios
from mirqam.operators.cleaning import Cleaner
from mirqam.operators.corpus import stack_texts
from mirqam.operators.splits import Splitter
from mirqam.plans.detection import (
    predict_generation_methods,
    cross_validate_detector,
    train_detector,
)
from mirqam.queries import classifiers, detection, streams
from mirqam.queries.corpus import split_dataset
from mirqam.queries.inputs import load_corpus_cleaner
from mirqam.queries.sql import load_sql
from mirqam.sources.catalog import SCHEMAS, read_table
from tests import brute_force
from tests.support import assert_rows_equal, run_sql, collect_tuples


def read_labeled_samples(data_dir):
    """Return ``(record_id, label, method)`` for each text that is non-empty after cleaning."""
    sql = f"""WITH {load_sql("with_words")}
        SELECT record_id, label, method FROM cleaned WHERE in_corpus AND len(words) > 0"""
    return collect_tuples(run_sql(sql, data_dir))


def test_detector_is_accurate_on_held_out_records(spark, sample_dir):
    rows = detection.detect_generated_text(spark, sample_dir).collect()
    assert_rows_equal(
        [row[:2] for row in rows],
        [sample[:2] for sample in read_labeled_samples(sample_dir)],
    )
    assert len({(row.record_id, row.split) for row in rows}) == len(
        {row.record_id for row in rows}
    )
    assert all((row.prediction == "ai") == (row.ai_probability > 0.5) for row in rows)
    for split in ("validation", "test"):
        pairs = [(row.label, row.prediction) for row in rows if row.split == split]
        assert brute_force.scores(pairs)[0] >= 0.7


def test_saved_detector_reproduces_predictions_on_raw_text(
    spark, awkward_dir, tmp_path
):
    corpus = read_table(spark, awkward_dir, "abstracts")
    predictions, scores = train_detector(spark, corpus, str(tmp_path))
    test_pairs = collect_tuples(
        predictions.filter("split = 'test'").select("label", "prediction")
    )
    assert scores["test"] == pytest.approx(brute_force.scores(test_pairs))

    detector = TextClassifier.load(spark, str(tmp_path))
    scored = predict_texts(detector, stack_texts(corpus, ["record_id"]), "text")
    scored = scored.dropna("all", subset=["prediction", "ai_probability"])
    assert_rows_equal(
        scored.select(*predictions.drop("split").columns), predictions.drop("split")
    )


def test_out_of_fold_predictions_are_complete_and_accurate(spark, sample_dir):
    corpus = read_table(spark, sample_dir, "abstracts")
    cleaner = load_corpus_cleaner(spark, sample_dir)
    predictions, scores = cross_validate_detector(spark, corpus, cleaner)
    rows = predictions.collect()
    assert_rows_equal(
        [row[:2] for row in rows],
        [sample[:2] for sample in read_labeled_samples(sample_dir)],
    )
    fold_sizes = Counter(
        fold for _, fold in {(row.record_id, row.fold) for row in rows}
    )
    assert fold_sizes.total() == len({row.record_id for row in rows})
    for fold in range(5):
        assert (
            abs(fold_sizes[fold] - fold_sizes.total() / 5)
            <= 2 * math.sqrt(fold_sizes.total()) + 1
        )
        pairs = [(row.label, row.prediction) for row in rows if row.fold == fold]
        assert scores[fold] == pytest.approx(brute_force.scores(pairs))
        assert scores[fold].accuracy >= 0.7
    assert scores["mean"] == pytest.approx(
        np.mean([scores[fold] for fold in range(5)], axis=0)
    )


def test_held_out_fold_does_not_leak_into_training(table):
    """Each text has unique words, so high accuracy would indicate data leakage."""
    rows = [(n, 1, f"h{n} hh{n}", f"m{n} mm{n}", "title") for n in range(100)]
    predictions = predict_out_of_fold(
        table(rows, SCHEMAS["abstracts"]), Cleaner(), folds=2
    )
    assert (
        brute_force.scores(collect_tuples(predictions.select("label", "prediction")))[0]
        < 0.65
    )


def test_detector_transfers_to_unseen_generation_method(spark, sample_dir):
    rows = detection.cross_method_transfer(spark, sample_dir).collect()
    sizes = Counter(
        method
        for *_, method in read_labeled_samples(sample_dir)
        if method in GENERATION_METHODS
    )
    expected = [(method, sizes.total() - size, size) for method, size in sizes.items()]
    assert_rows_equal([row[:3] for row in rows], expected)
    for row in rows:
        errors = row.false_ai + row.false_human
        assert row.accuracy == pytest.approx(1 - errors / row.test_samples)
        assert row.accuracy >= 0.6


def test_method_is_held_out_only_if_training_data_has_both_labels(table):
    rows = [
        (1, 1, "بشر", "آلة", "title"),
        (2, 1, "بشر", None, "content"),
        (3, 1, "a", "b", None),
    ]
    corpus = table(rows, SCHEMAS["abstracts"])
    result = evaluate_method_transfer(corpus, Cleaner(), GENERATION_METHODS)
    assert_rows_equal(result, [("content", 2, 1, 0, 0, 1.0)])


def test_every_feature_set_beats_random_baseline(spark, sample_dir):
    comparison = detection.compare_feature_sets(spark, sample_dir)
    rows = {row.feature_set: row for row in comparison.collect()}
    assert len({row.validation_samples for row in rows.values()}) == 1
    for feature_set, min_accuracy in {
        "stylometry": 0.6,
        "tfidf": 0.7,
        "both": 0.7,
    }.items():
        row = rows[feature_set]
        errors = row.false_ai + row.false_human
        assert row.samples == len(read_labeled_samples(sample_dir))
        assert row.accuracy == pytest.approx(1 - errors / row.validation_samples)
        assert row.accuracy >= min_accuracy


def test_length_buckets_cover_held_out_texts_and_short_texts_have_lower_accuracy(
    spark, sample_dir
):
    splits = dict(collect_tuples(split_dataset(spark, sample_dir).drop("method")))
    sql = f"""WITH {load_sql("with_words")}
        SELECT record_id, len(words) FROM cleaned WHERE in_corpus AND len(words) > 0"""
    lengths = [
        n
        for record_id, n in collect_tuples(run_sql(sql, sample_dir))
        if splits[record_id] != "train"
    ]
    buckets = sorted(detection.detector_errors_by_length(spark, sample_dir).collect())
    assert sum(bucket.samples for bucket in buckets) == len(lengths)
    for bucket in buckets:
        assert bucket.samples == sum(
            bucket.min_words <= n <= bucket.max_words for n in lengths
        )
    assert (
        max(buckets, key=lambda bucket: bucket.samples).accuracy > buckets[0].accuracy
    )


def test_identical_texts_still_get_predictions(table):
    corpus = table(
        [(n, 1, "نص واحد", "نص واحد", "title") for n in range(60)], SCHEMAS["abstracts"]
    )
    for row in compare_feature_sets(corpus, Cleaner(), Splitter()).collect():
        assert row.false_ai + row.false_human == row.validation_samples / 2 > 0
        assert row.accuracy == 0.5


def test_empty_training_split_yields_constant_predictions(spark, table, tmp_path):
    corpus = table(
        [(n, 1, "بشر", "آلة", "title") for n in range(5)], SCHEMAS["abstracts"]
    )
    splitter = Splitter(shares=(0, 1, 1))
    predictions = train_detector(
        spark, corpus, str(tmp_path), splitter=splitter
    ).verdicts
    assert (
        collect_tuples(predictions.select("prediction", "ai_probability"))
        == [("human", 0.5)] * 10
    )
    method_predictions = predict_generation_methods(
        spark, corpus, splitter=splitter
    ).verdicts
    assert (
        collect_tuples(method_predictions.select("predicted_method"))
        == [GENERATION_METHODS[:1]] * 5
    )


def test_experiments_handle_empty_corpus(spark, empty_dir):
    assert detection.detect_generated_text(spark, empty_dir).isEmpty()
    assert classifiers.attribute_generation_method(spark, empty_dir).isEmpty()
    assert streams.stream_detect_generated(spark, empty_dir).isEmpty()
    assert detection.cross_validate_detector(spark, empty_dir).isEmpty()
    assert detection.cross_method_transfer(spark, empty_dir).isEmpty()
    comparison = detection.compare_feature_sets(spark, empty_dir)
    assert collect_tuples(comparison.drop("feature_set")) == [(0, 0, 0, 0, None)] * 3


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_stylometry_weights_match_reference_logistic_regression(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    sql = f"""WITH {load_sql("with_style")}
        SELECT {", ".join(STYLE_MEASURES)}, (label = 'ai')::INT FROM style WHERE in_corpus"""
    samples = np.array(collect_tuples(run_sql(sql, data_dir)))
    weights = brute_force.ridge_logistic(samples[:, :-1], samples[:, -1], penalty=0.005)
    odds_ratios = dict(
        collect_tuples(detection.stylometry_logistic_weights(spark, data_dir))
    )
    expected = dict(zip([*STYLE_MEASURES, "intercept"], np.exp(weights)))
    assert odds_ratios == pytest.approx(expected, rel=1e-6)


def test_tfidf_weights_match_reference_logistic_regression(spark, awkward_dir):
    sql = f"""WITH {load_sql("with_words")},
        terms AS (
            SELECT label || record_id AS document, lower(word) AS term, true AS fitted
            FROM occurrences WHERE in_corpus
        ),
        {load_sql("with_idf")}
        SELECT starts_with(document, 'ai'), list(bucket), list(weight)
        FROM vectors GROUP BY document"""
    samples = collect_tuples(run_sql(sql, awkward_dir))
    features = np.zeros((len(samples), 5000))
    for vector, (_, buckets, values) in zip(features, samples):
        vector[buckets] = values
    labels = np.array([is_machine for is_machine, *_ in samples], dtype=float)
    weights = brute_force.ridge_logistic(features, labels, penalty=0.05)
    odds_ratios = dict(
        collect_tuples(detection.tfidf_logistic_weights(spark, awkward_dir))
    )
    assert odds_ratios == pytest.approx(dict(enumerate(np.exp(weights[:-1]))), rel=1e-6)


def test_odds_ratios_are_empty_for_single_class_corpus(table):
    corpus = table(
        [(1, 1, "نص", " ", "title"), (2, 1, "بحث", None, None)], SCHEMAS["abstracts"]
    )
    assert style_odds_ratios(corpus).isEmpty()
    assert bucket_odds_ratios(corpus, Cleaner()).isEmpty()

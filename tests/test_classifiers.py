"""Tests for the generation-method classifiers, evaluated on held-out data."""

from collections import Counter
from contextlib import ExitStack

import pytest

from mirqam.columns import FEATURES, GENERATION_METHODS, HUMAN_TEXT, METHOD, RECORD_ID
from mirqam.models.classifier import Scores, TextClassifier
from mirqam.models.estimators import ESTIMATORS, forest, logistic
from mirqam.models.examples import TrainingExamples
from mirqam.models.reducers import REDUCERS_SETTING, one_reducer_per_core
from mirqam.models.selection import TrainingData, Trial, select_best_trial
from mirqam.operators.labels import MAX_INLINE_LABELS
from mirqam.operators.splits import Splitter
from mirqam.plans.features import build_training_set, split_table
from mirqam.queries import classifiers
from mirqam.queries.sql import load_sql
from mirqam.sources.catalog import read_table, read_texts
from tests import brute_force
from tests.support import (
    assert_rows_equal,
    get_physical_plan,
    read_records,
    run_sql,
    collect_tuples,
)

TRAINING_QUERIES = [
    classifiers.train_logistic_baseline,
    classifiers.train_random_forest,
    classifiers.train_linear_svm,
]


def read_cleaned_documents(data_dir):
    """Return cleaned text keyed by record ID, skipping null and empty texts."""
    cleaned_rows = collect_tuples(run_sql(load_sql("prepare_corpus"), data_dir))
    return {record_id: text for record_id, _, _, text in cleaned_rows if text}


def create_random_training_data(spark, num_rows):
    """Create rows with three random classes, so any change in bootstrap sampling alters the forest."""
    columns = [
        f"id AS {RECORD_ID}",
        "pmod(hash(id), 3) AS kind",
        f"array(id % 101) AS {FEATURES}",
    ]
    return spark.range(num_rows).selectExpr(*columns)


def trees(model):
    """Return the splits and leaves of each tree in a random forest as a debug string."""
    return [tree.toDebugString.partition("\n")[2] for tree in model.trees]


def assert_training_result(rows, data_dir):
    documents = read_cleaned_documents(data_dir)
    assert sorted(row.record_id for row in rows) == sorted(documents)

    train_counts = Counter(
        row.method for row in rows if row.split == "train" and row.method is not None
    )
    label_indices = {
        method: i
        for i, (method, _) in enumerate(brute_force.sort_by_frequency(train_counts))
    }
    assert all(
        row.label == label_indices.get(row.method, len(label_indices)) for row in rows
    )

    text_predictions = {(documents[row.record_id], row.prediction) for row in rows}
    assert len(text_predictions) == len(set(documents.values()))

    (reported_metrics,) = {(row.accuracy, row.weighted_f1) for row in rows}
    held_out = [
        (row.label, row.prediction) for row in rows if row.split == "validation"
    ]
    assert reported_metrics == pytest.approx(brute_force.scores(held_out))


@pytest.mark.parametrize("query", TRAINING_QUERIES)
def test_classifier_learns_generation_method(spark, sample_dir, query):
    rows = query(spark, sample_dir).collect()
    assert_training_result(rows, sample_dir)
    assert rows[0].accuracy >= 0.5


@pytest.mark.parametrize("query", TRAINING_QUERIES)
def test_classifier_handles_edge_case_rows(spark, awkward_dir, query):
    assert_training_result(query(spark, awkward_dir).collect(), awkward_dir)


@pytest.mark.parametrize("kind", ESTIMATORS)
@pytest.mark.parametrize("only_method", ["title", None])
def test_single_class_model_always_predicts_that_class(table, kind, only_method):
    train_df = table(
        [(only_method, [n, 1]) for n in range(5)],
        f"method string, {FEATURES} array<int>",
    )
    classifier = TextClassifier.fit(ESTIMATORS[kind](), train_df, METHOD)
    assert classifier.evaluate(train_df, METHOD) == (1, 1)
    assert classifier.evaluate(train_df.limit(0), METHOD) == (None, None)


def test_rejects_empty_training_data(spark):
    empty_df = spark.range(0).selectExpr("id", f"array(id) AS {FEATURES}")
    with pytest.raises(ValueError, match="no rows"):
        TextClassifier.fit(logistic(), empty_df, "id")


@pytest.mark.parametrize(("kind", "max_rows"), [("logistic", None), ("forest", 40)])
def test_indexes_high_cardinality_labels_on_full_training_set(
    spark, table, tmp_path, kind, max_rows
):
    rare_rows = [(f"rare{i:04}", [0, 0, 1]) for i in range(MAX_INLINE_LABELS + 1)]
    rows = rare_rows + [("common", [1, 0, 0])] * 900 + [(None, [0, 1, 0])] * 900
    train_df = table(rows, f"method string, {FEATURES} array<int>")
    classifier = TextClassifier.fit(
        ESTIMATORS[kind](), train_df, METHOD, max_train_rows=max_rows
    )
    classifier.save(spark, str(tmp_path))
    scored_df = TextClassifier.load(spark, str(tmp_path)).score_labelled(
        train_df, METHOD
    )
    predictions = set(
        collect_tuples(
            scored_df.select(METHOD, "label", "prediction", "predicted_label")
        )
    )
    labels = ["common", *(label for label, _ in rare_rows), None]
    assert {row[:2] for row in predictions} == {
        (label, i) for i, label in enumerate(labels)
    }
    assert all(labels[int(index)] == label for *_, index, label in predictions)
    assert {
        ("common", 0, 0, "common"),
        (None, len(labels) - 1, len(labels) - 1, None),
    } <= predictions


@pytest.mark.parametrize("max_rows", [None, 300])
def test_forest_is_independent_of_input_partitioning(
    spark, sample_dir, tmp_path, max_rows
):
    single_file_df = read_table(spark, sample_dir, "abstracts")
    input_dfs = [
        single_file_df,
        read_texts(spark, sample_dir),
        single_file_df.repartition(5, HUMAN_TEXT),
    ]
    predictions = []
    for i, corpus_df in enumerate(input_dfs):
        data = build_training_set(spark, corpus_df, f"{tmp_path}/{i}")
        examples = TrainingExamples.draw(data.split("train"), METHOD, max_rows=max_rows)
        assert examples.rows.count() == (max_rows or data.split("train").count())
        scored_df = TextClassifier.fit_examples(forest(), examples).score_vectors(
            data.rows
        )
        predictions.append(
            dict(collect_tuples(scored_df.select(RECORD_ID, "prediction")))
        )
    assert predictions[0] == predictions[1] == predictions[2]
    assert predictions[0].keys() == read_cleaned_documents(sample_dir).keys()


def test_forest_fit_uses_one_reducer_per_core_without_changing_trees(spark):
    sc, tag = spark.sparkContext, "many-tasks"
    cores = sc.defaultParallelism
    tracker = sc.statusTracker()
    train_df = create_random_training_data(spark, 3_000 * cores)
    examples = TrainingExamples.draw(train_df, "kind", max_rows=None)
    estimator = forest(3, 3)
    sc.addJobTag(tag)
    try:
        classifier = TextClassifier.fit_examples(estimator, examples)
    finally:
        sc.removeJobTag(tag)
    assert trees(classifier.model) == trees(
        estimator.fit(examples.laid_out_for(estimator))
    )

    jobs = map(tracker.getJobInfo, sc._jsc.sc().statusTracker().getJobIdsForTag(tag))
    stages = [tracker.getStageInfo(max(job.stageIds)) for job in jobs]
    assert (
        max(stage.numTasks for stage in stages if "collectAsMap" in stage.name) == cores
    )


def test_candidate_forests_share_cached_input_without_changing_trees(
    spark, monkeypatch
):
    def fit_and_record_plan(examples, estimator):
        plans.append(get_physical_plan(examples.laid_out_for(estimator)))
        samples.append(examples)
        return original_fit(examples, estimator)

    original_fit = TrainingExamples.fit
    plans = []
    samples = []
    monkeypatch.setattr(TrainingExamples, "fit", fit_and_record_plan)
    candidates = {depth: forest(3, depth) for depth in (2, 3)}
    trials = TrainingData(
        Splitter().assign(create_random_training_data(spark, 4_000)), target="kind"
    ).trials(candidates)
    assert ["InMemoryTableScan" in plan for plan in plans] == [True, True]
    uncached_df = samples[0].laid_out_for(forest())
    assert "InMemoryTableScan" not in get_physical_plan(uncached_df)
    for depth, classifier, _ in trials:
        assert trees(classifier.model) == trees(candidates[depth].fit(uncached_df))


def test_reducer_limit_is_cleared_after_last_fit_even_on_failure(spark):
    sc = spark.sparkContext
    cores = sc.defaultParallelism
    with one_reducer_per_core(spark, cores):
        assert not sc.getConf().contains(REDUCERS_SETTING)
    with pytest.raises(OSError, match="stopped"), ExitStack() as stack:
        with one_reducer_per_core(spark, cores + 1):
            stack.enter_context(one_reducer_per_core(spark, cores + 1))
        assert sc.getConf().get(REDUCERS_SETTING) == str(cores)
        raise OSError("stopped")
    assert not sc.getConf().contains(REDUCERS_SETTING)


def test_preserves_user_configured_reducer_count(spark):
    conf = spark.sparkContext._jsc.sc().conf()
    conf.set(REDUCERS_SETTING, "3")
    try:
        with one_reducer_per_core(spark, 1_000):
            assert conf.get(REDUCERS_SETTING) == "3"
        assert conf.get(REDUCERS_SETTING) == "3"
    finally:
        conf.remove(REDUCERS_SETTING)


def test_retraining_covers_the_current_records(spark, sample_dir):
    rows = classifiers.retrain_and_promote_forest(spark, sample_dir).collect()
    current_records = run_sql(load_sql("stream_upsert_corpus"), sample_dir).to_pylist()
    documents = [
        (r[RECORD_ID], r[METHOD])
        for r in current_records
        if r["fully_cleaned_abstract"]
    ]
    assert_rows_equal([row[:2] for row in rows], documents)

    def flag_correct(model, split):
        split_rows = [row for row in rows if row.split == split]
        return [
            bool(row.method) and row[f"{model}_prediction"] == row.method
            for row in split_rows
        ]

    is_better = sum(flag_correct("new", "validation")) > sum(
        flag_correct("old", "validation")
    )
    assert {row.promoted for row in rows} == {is_better}
    assert all(
        2 * sum(flag_correct(model, "test")) >= len(flag_correct(model, "test"))
        for model in ("old", "new")
    )


def test_best_trial_breaks_ties_by_name():
    scores = {(50, 5): 0.8, (20, 10): 0.8, (20, 5): 0.7, (10, 1): None}
    trials = [Trial(params, None, Scores(1.0, f1)) for params, f1 in scores.items()]
    assert select_best_trial(trials).name == (20, 10)


def test_only_best_model_is_evaluated_on_test_split(spark, sample_dir):
    rows = classifiers.select_best_model(spark, sample_dir).collect()
    best, *others = sorted(rows, key=lambda row: (-row.validation_f1, row.model))
    assert {row.model for row in rows} == set(ESTIMATORS)
    assert {row.documents for row in rows} == {len(read_cleaned_documents(sample_dir))}
    assert min(row.validation_accuracy for row in rows) >= 0.5
    assert best.is_best and best.test_accuracy >= 0.5
    assert {row[-3:] for row in others} == {(False, None, None)}


def test_grid_search_flags_best_forest(spark, sample_dir):
    rows = classifiers.tune_random_forest(spark, sample_dir).collect()
    rows.sort(key=lambda row: (-row.weighted_f1, row.trees, row.max_depth))
    assert {row[:2] for row in rows} == {(20, 5), (20, 10), (50, 5), (50, 10)}
    assert [row.is_best for row in rows] == [True, False, False, False]
    assert min(row.accuracy for row in rows) >= 0.5


def test_bucket_importances_include_top_terms_and_sum_to_one(spark, sample_dir):
    rows = classifiers.forest_bucket_importance(spark, sample_dir).collect()
    used_buckets = run_sql(load_sql("bucket_collisions"), sample_dir).select(
        ["bucket", "top_term"]
    )
    top_terms = dict.fromkeys(range(5000)) | dict(collect_tuples(used_buckets))
    assert_rows_equal([row[:2] for row in rows], top_terms.items())
    nonzero_rows = [row for row in rows if row.importance != 0]
    assert all(row.importance > 0 and row.top_term for row in nonzero_rows)
    assert sum(row.importance for row in nonzero_rows) == pytest.approx(1)


def test_saved_models_classify_each_new_message_once(spark, sample_dir):
    rows = classifiers.score_with_saved_models(spark, sample_dir).collect()
    message_ids = {
        row["message_id"] for row in read_records(sample_dir, "incoming_abstracts")
    }
    for model in ESTIMATORS:
        scored = [row for row in rows if row.model == model]
        assert sorted(row.message_id for row in scored) == sorted(message_ids)
        correct = [
            row for row in scored if row.method and row.predicted_method == row.method
        ]
        assert len(correct) >= len(scored) / 2


def test_predicts_generation_method_of_machine_text(spark, sample_dir):
    rows = classifiers.attribute_generation_method(spark, sample_dir).collect()
    assert {row.method for row in rows} == set(GENERATION_METHODS)
    assert {row.predicted_method for row in rows} == set(GENERATION_METHODS)
    held_out = [
        (row.method, row.predicted_method) for row in rows if row.split != "train"
    ]
    assert brute_force.scores(held_out)[0] >= 0.55

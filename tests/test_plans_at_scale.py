"""Tests for physical plan properties that determine how queries scale on a large cluster."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest

from mirqam.functions.lexicon import DIACRITICS
from mirqam.queries import (
    cleaning,
    corpus,
    frequencies,
    metrics,
    stylometry,
    vectors,
    vocabulary,
)
from mirqam.sources import scratch
from mirqam.sources.parallelism import coalesce_scan, repartition_scan
from tests.support import get_physical_plan, count_shuffles

# Maximum number of key-based shuffles allowed per query.
SHUFFLE_BUDGETS = {
    corpus.stack_human_ai: 0,
    corpus.split_by_text: 0,
    cleaning.tokenize_arabic: 0,
    cleaning.remove_stopwords: 0,
    cleaning.full_affix_stem: 0,
    cleaning.light_stem: 2,
    frequencies.word_counts: 2,
    frequencies.top_bigrams: 1,
    frequencies.journal_top_words: 2,
    frequencies.approx_frequent_bigrams: 2,
    vocabulary.approx_journal_vocabulary: 2,
    stylometry.stylometry_by_label: 1,
    stylometry.approx_stylometry_quantiles: 2,
    vectors.hashing_tf: 0,
    vectors.idf_weights: 1,
    vectors.pair_similarity: 0,
    metrics.evaluate_predictions: 3,
}


@pytest.mark.parametrize("query", SHUFFLE_BUDGETS)
def test_scans_and_cleans_once_within_shuffle_budget_without_python_udfs(
    spark, awkward_dir, query
):
    result = query(spark, awkward_dir)
    plan = get_physical_plan(result)
    assert plan.count("FileScan") == 1
    assert plan.count(f"[{DIACRITICS}]") <= 1
    assert count_shuffles(result) <= SHUFFLE_BUDGETS[query]
    assert "Python" not in plan


@pytest.mark.parametrize(
    "query",
    [
        frequencies.approx_frequent_bigrams,
        vocabulary.approx_journal_vocabulary,
        stylometry.approx_stylometry_quantiles,
    ],
)
def test_sketches_are_merged_in_two_stages(spark, awkward_dir, query):
    final_exchange, first_exchange = re.findall(
        r"Exchange hash.*", get_physical_plan(query(spark, awkward_dir))
    )
    assert "merge_group" in first_exchange and "merge_group" not in final_exchange


def test_collocations_scan_each_side_of_final_join_once(spark, awkward_dir):
    assert (
        get_physical_plan(frequencies.bigram_collocations(spark, awkward_dir)).count(
            "FileScan"
        )
        == 2
    )


def test_stop_word_join_does_not_shuffle_by_token_or_text(
    spark, long_stop_list_dir, setting
):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    plan = get_physical_plan(cleaning.remove_stopwords(spark, long_stop_list_dir))
    assert set(re.findall(r"Exchange hashpartitioning\((\w+)", plan)) == {"_row"}


def test_scans_prune_unused_columns(spark, awkward_dir):
    plan = get_physical_plan(frequencies.word_counts(spark, awkward_dir))
    assert "ReadSchema: struct<original_abstract:string>" in plan
    assert "ReadSchema: struct<>" in get_physical_plan(
        corpus.label_counts(spark, awkward_dir)
    )


def test_preview_pushes_down_record_id_filter(spark, awkward_dir):
    result = corpus.preview_rows(spark, awkward_dir)
    result.collect()
    assert "LessThanOrEqual(record_id" in get_physical_plan(result)
    assert count_shuffles(result) == 0


def test_top_k_limit_is_applied_before_shuffle(spark, awkward_dir):
    assert "TakeOrderedAndProject" in get_physical_plan(
        frequencies.top_words(spark, awkward_dir)
    )
    journal_plan = get_physical_plan(frequencies.journal_top_words(spark, awkward_dir))
    assert re.search(r"WindowGroupLimit .* Partial", journal_plan)


@pytest.mark.parametrize(
    "query",
    [
        vocabulary.vocabulary_coverage,
        vocabulary.distinctive_words,
        frequencies.bigram_collocations,
        metrics.accuracy_by_confidence,
        vectors.top_terms_per_record,
    ],
)
def test_totals_avoid_cross_joins_and_global_windows(spark, awkward_dir, query):
    plan = get_physical_plan(query(spark, awkward_dir))
    assert "NestedLoop" not in plan and "Cartesian" not in plan
    assert not re.search(r"(Window|Sort) .*\n.*Exchange SinglePartition", plan)


def test_partition_counts_change_only_for_small_tables(spark):
    cores = spark.sparkContext.defaultParallelism
    small_df = spark.range(50_000 * cores, numPartitions=1)
    large_df = spark.range(10**13)
    assert repartition_scan(small_df).rdd.getNumPartitions() == cores
    assert coalesce_scan(spark.range(1000, numPartitions=8)).rdd.getNumPartitions() == 1
    assert (
        repartition_scan(large_df) is large_df and coalesce_scan(large_df) is large_df
    )


def test_scratch_scope_uses_shared_folder_and_deletes_only_its_own_files(
    spark, setting, tmp_path
):
    setting("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    setting(scratch.SHARED_FOLDER_SETTING, str(tmp_path))
    (tmp_path / "of another job").touch()
    with scratch.scratch_scope():
        outer_df = scratch.materialize(spark.range(3, numPartitions=1), "outer")
        with scratch.scratch_scope():
            scratch.materialize(outer_df, "inner")
        (file,) = outer_df.inputFiles()
        assert Path(file.removeprefix("file://")).is_relative_to(tmp_path)
        assert outer_df.count() == 3 and len(list(tmp_path.iterdir())) == 2
    assert [path.name for path in tmp_path.iterdir()] == ["of another job"]


def test_shared_folder_setting_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.SHARED_FOLDER_SETTING):
        scratch.create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=context), "anything"
        )

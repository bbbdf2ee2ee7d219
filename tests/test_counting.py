"""Tests for counts, rankings and sketches on skewed data, checked against brute-force results."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.ml.feature import NGram
from pyspark.sql.functions import asc, col, explode

from mirqam.columns import HUMAN_TEXT, MACHINE_TEXT
from mirqam.operators import phrases
from mirqam.operators.frequencies import merge_count_lines
from mirqam.operators.ranking import with_running_totals
from mirqam.operators.skew import join_skewed
from mirqam.plans.statistics import count_raw_words, merge_partial_counts
from mirqam.queries.frequencies import approx_frequent_bigrams
from mirqam.queries.sql import load_sql
from mirqam.queries.stylometry import approx_stylometry_quantiles
from mirqam.queries.vocabulary import approx_journal_vocabulary
from tests import brute_force
from tests.support import assert_rows_equal, read_records, run_sql, collect_tuples


def generate_skewed_texts(num_texts, length_limit, vocab_size):
    rng = random.Random(5)
    words = [f"w{rank}" for rank in range(1, vocab_size)]
    weights = [1 / rank for rank in range(1, vocab_size)]
    return [
        rng.choices(words, weights, k=rng.randrange(length_limit))
        for _ in range(num_texts)
    ]


def read_cleaned_texts(data_dir, column):
    """Return ``(record, cleaned words)`` pairs for the given text column."""
    stop_words = {row["word"] for row in read_records(data_dir, "stop_words")}
    records = read_records(data_dir, "abstracts")
    return [
        (row, brute_force.cleaned_words(row[column], stop_words)) for row in records
    ]


def assert_frequent_bigrams(result_df, texts, support, error):
    counts = Counter(
        bigram for words in texts for bigram in brute_force.ngrams(words, 2)
    )
    total = counts.total()
    rows = collect_tuples(result_df)
    frequent = {bigram for bigram, count in counts.items() if count >= support * total}
    assert frequent <= {bigram for bigram, _, _ in rows}
    for bigram, estimate, reported_total in rows:
        assert reported_total == total
        assert counts[bigram] >= (support - error) * total
        assert abs(estimate - counts[bigram]) <= error * total


def test_ngram_counts_match_mllib(table):
    texts = table(
        [(words,) for words in generate_skewed_texts(50, 6, 10)], "words array<string>"
    )
    expected = NGram(n=3, inputCol="words", outputCol="ngrams").transform(texts)
    expected = (
        expected.select(explode("ngrams").alias("ngram")).groupBy("ngram").count()
    )
    assert_rows_equal(phrases.count_ngrams(texts, 3), expected)


@pytest.mark.parametrize(
    "max_common_bigrams", [1, 800, 10**6], ids=["none", "some", "all"]
)
def test_top_ngrams_are_exact_for_any_common_bigram_limit(table, max_common_bigrams):
    texts = [("many", words) for words in generate_skewed_texts(300, 40, 30)]
    texts += [("few", list("abcd")), ("few", ["w1"] * 30), ("few", [])]
    expected = []
    for label in ("many", "few"):
        for n in range(2, 6):
            ngrams = [
                brute_force.ngrams(words, n)
                for text_label, words in texts
                if text_label == label
            ]
            top = brute_force.sort_by_frequency(Counter(sum(ngrams, [])))[:3]
            expected += [(label, n, rank, *entry) for rank, entry in enumerate(top, 1)]
    df = table(texts, "label string, words array<string>")
    assert_rows_equal(
        phrases.top_ngrams(df, ["many", "few"], 5, 3, max_common_bigrams), expected
    )


def test_frequent_bigram_error_bounds_hold_when_sketches_overflow(table):
    texts = generate_skewed_texts(1500, 200, 5000)
    df = table([(words,) for words in texts], "words array<string>").repartition(6)
    assert_frequent_bigrams(
        phrases.frequent_bigrams(df, 0.004, 0.002), texts, 0.004, 0.002
    )


def test_frequent_bigram_error_bounds_hold_on_corpus(spark, data_dir):
    texts = read_cleaned_texts(data_dir, HUMAN_TEXT) + read_cleaned_texts(
        data_dir, MACHINE_TEXT
    )
    result_df = approx_frequent_bigrams(spark, data_dir)
    assert_frequent_bigrams(result_df, [words for _, words in texts], 2e-4, 1e-4)


def test_approx_journal_vocabulary_is_within_tolerance(spark, data_dir):
    words_by_journal = defaultdict(list)
    for record, words in read_cleaned_texts(data_dir, HUMAN_TEXT):
        words_by_journal[record["journal_id"]] += words
    rows = collect_tuples(approx_journal_vocabulary(spark, data_dir))
    assert len(rows) == len(words_by_journal)
    for journal, tokens, types, ratio in rows:
        assert tokens == len(words_by_journal[journal])
        assert types == pytest.approx(len(set(words_by_journal[journal])), rel=0.05)
        assert ratio == (types / tokens if tokens else 0)


def test_approx_stylometry_quantiles_are_within_rank_error(spark, data_dir):
    sql = f"""WITH {load_sql("with_style")}
        SELECT label, feature, list(value) FROM style_values WHERE in_corpus GROUP BY ALL"""
    exact = {
        (label, feature): values
        for label, feature, values in collect_tuples(run_sql(sql, data_dir))
    }
    rows = collect_tuples(approx_stylometry_quantiles(spark, data_dir))
    assert len(rows) == 5 * len(exact)
    for label, feature, percentile, num_texts, estimate in rows:
        values = exact[label, feature]
        assert num_texts == len(values) and estimate in values
        assert (
            sum(value < estimate for value in values)
            <= (percentile + 1) / 100 * num_texts
        )
        assert (
            sum(value <= estimate for value in values)
            >= (percentile - 1) / 100 * num_texts
        )


def test_running_totals_accumulate_across_partitions(table, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    sizes = {None: 90, "hot": 500, **{f"small{n}": n for n in range(20)}}
    rows = [
        (group, step) for group, size in sizes.items() for step in range(1, size + 1)
    ]
    steps = table(rows, "name string, step bigint")
    totals = with_running_totals(steps, [asc("step")], {"steps": col("step")}, ["name"])
    assert_rows_equal(
        totals,
        [
            (name, step, sum(range(step + 1)), sum(range(sizes[name] + 1)))
            for name, step in rows
        ],
    )


@pytest.mark.parametrize("max_hot_keys", [1, 10, 1000])
def test_skewed_join_returns_each_match_once(table, max_hot_keys):
    weights = {"hot": 100, "long" * 50: 60, "long" * 50 + "er": 1, "": 2, "rare": 1}
    keys = [*Counter(weights).elements(), "missing", None]
    df = table(list(enumerate(keys)), "id bigint, key string")
    lookup = table(weights.items(), "key string, weight bigint")
    joined = join_skewed(df, lookup, "key", "weight", max_hot_keys)
    expected = [
        (row_id, key, weights[key]) for row_id, key in enumerate(keys) if key in weights
    ]
    assert_rows_equal(joined.select("id", "key", "weight"), expected)

    joined = join_skewed(df, lookup, "key", "weight", max_hot_keys, keep_unmatched=True)
    expected = [(row_id, key, weights.get(key)) for row_id, key in enumerate(keys)]
    assert_rows_equal(joined.select("id", "key", "weight"), expected)


def test_merge_count_lines_handles_bigint_overflow(table):
    max_long = 2**63 - 1
    lines = [
        f"a\t{max_long}",
        f"a\t{max_long}",
        f"a\t-{max_long}",
        f"b\t{max_long}",
        "b\t1",
    ]
    merged = merge_count_lines(table([(line,) for line in lines], "line string"))
    assert_rows_equal(merged, [("a", max_long), ("b", None)])


def test_word_counts_round_trip_through_merge(spark, tmp_path):
    source, counts_dir, merged_dir = (
        tmp_path / name for name in ("lines.txt", "counted", "merged")
    )
    source.write_text("بحث\u00a0Word word,\n\n\tبحث  a\u200bb\n", encoding="utf-8")
    expected = [("بحث", 2), ("Word", 1), ("word,", 1), ("a\u200bb", 1)]
    assert_rows_equal(count_raw_words(spark, str(source), str(counts_dir)), expected)
    assert_rows_equal(
        merge_partial_counts(spark, str(counts_dir), str(merged_dir)), expected
    )
    written = "".join(
        file.read_text(encoding="utf-8") for file in merged_dir.glob("part-*")
    )
    assert sorted(written.splitlines()) == sorted(
        f"{word}\t{count}" for word, count in expected
    )

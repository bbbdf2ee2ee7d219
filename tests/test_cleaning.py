import re

import pytest

from mirqam.columns import CLEANED_TEXT, NORMALIZED_TEXT
from mirqam.functions.lexicon import DEFAULT_STOP_WORDS
from mirqam.functions.stylometry import STORED_TYPES
from mirqam.operators.cleaning import MAX_INLINE_STOP_WORDS, Cleaner
from mirqam.operators.corpus import find_text_column, filter_non_empty
from mirqam.operators.vocabulary import compare_stemmers
from mirqam.plans.corpus import ingest_exports, merge_sources, prepare_corpus
from mirqam.plans.detection import train_detector
from mirqam.plans.features import add_style_features, split_table
from mirqam.plans.statistics import count_raw_words, merge_partial_counts
from mirqam.queries.cleaning import full_affix_stem
from mirqam.sources.tables import store
from tests import brute_force
from tests.awkward_data import STOP_WORDS, TEXTS
from tests.support import assert_rows_equal, read_records, collect_tuples, write_parquet


@pytest.mark.parametrize("as_table", [False, True])
def test_inline_and_joined_stop_words_give_same_result(table, as_table):
    stop_words = (
        table([(word,) for word in STOP_WORDS], "word string")
        if as_table
        else STOP_WORDS
    )
    cleaner = Cleaner(stop_words)
    texts_df = table([(text,) for text in TEXTS], "text string")
    cleaned_df = cleaner.with_has_words(cleaner.with_words(texts_df, "text"), "text")
    expected = [(text, brute_force.cleaned_words(text, STOP_WORDS)) for text in TEXTS]
    assert_rows_equal(
        cleaned_df, [(text, words, bool(words)) for text, words in expected]
    )


def test_collects_stop_words_only_within_inline_limits(spark, table):
    oversized_df = spark.range(MAX_INLINE_STOP_WORDS + 1)
    assert Cleaner.from_table(oversized_df.selectExpr("'من'")).stop_words == ("من",)
    assert Cleaner.from_table(table([("من",), (None,)], "word string")).stop_words == (
        "من",
    )
    assert not isinstance(
        Cleaner.from_table(oversized_df.selectExpr("string(id)")).stop_words, tuple
    )
    assert not isinstance(
        Cleaner.from_table(table([("x" * 5000,)], "w string")).stop_words, tuple
    )


def test_stemmers_are_compared_on_the_same_tokens(table):
    texts_df = table(
        [("الكتاب كتاب في وبكتابهم",), ("كتاب ،",), ("في",), (None,)], "text string"
    )
    expected = [("none", 4, 3, 1.0), ("light", 3, 2, 4 / 3), ("full", 2, 1, 2.0)]
    assert_rows_equal(compare_stemmers(texts_df, "text", Cleaner()), expected)


def test_full_stemmer_returns_substring_of_each_non_stop_word(spark, data_dir):
    stop_words = {row["word"] for row in read_records(data_dir, "stop_words")}
    stemmed_by_id = dict(
        collect_tuples(full_affix_stem(spark, data_dir).drop("method"))
    )
    for record in read_records(data_dir, "abstracts"):
        tokens = [
            t
            for t in brute_force.tokens(record["original_abstract"])
            if t not in stop_words
        ]
        for token, stem in zip(
            tokens, stemmed_by_id.pop(record["record_id"]).split(), strict=True
        ):
            assert stem in token and len(stem) >= min(2, len(token))
    assert not stemmed_by_id


def test_default_stop_words_are_removed_unless_overridden(table):
    assert all(re.fullmatch("[\u0621-\u064a]+", word) for word in DEFAULT_STOP_WORDS)
    texts_df = table(
        [("كانت لديهم دراسة ليست منا ولا إليكم بحث عنهما",)], "text string"
    )
    default_result, custom_result = (
        cleaner.with_words(texts_df, "text").first().words
        for cleaner in (Cleaner(), Cleaner(["بحث"]))
    )
    assert default_result == ["دراس", "لا", "بحث"]
    assert len(custom_result) == 8 and "بحث" not in custom_result


def test_rejects_unknown_stemmer():
    with pytest.raises(ValueError, match="unknown stemmer"):
        Cleaner(stemmer="root")


@pytest.mark.parametrize(
    "columns, skip_derived, expected",
    [
        (["id", "Original_Abstract", "text"], False, "Original_Abstract"),
        (["id", "context", "text"], False, "context"),
        (["id", "body"], False, "id"),
        (["normalized_abstract", "text"], False, "normalized_abstract"),
        (["normalized_abstract", "cleaned_text", "text"], True, "text"),
    ],
)
def test_text_column_is_found_by_name(columns, skip_derived, expected):
    assert find_text_column(columns, skip_derived) == expected


def test_filter_non_empty_keeps_whitespace_only_text(table):
    texts_df = table([(None,), ("",), (" ",), ("a",)], "text string")
    assert_rows_equal(filter_non_empty(texts_df, "text"), [(" ",), ("a",)])


def test_cleaning_and_feature_extraction_preserve_csv_columns(spark, tmp_path):
    source_path, cleaned_path, features_path = (
        tmp_path / name for name in ("corpus.csv", "cleaned", "features")
    )
    source_path.write_text(
        'id,Paper.Text\n1,"فِي الكتاب\n""وذلك"""\n2,\n', encoding="utf-8"
    )
    for _ in range(2):
        cleaned_df = prepare_corpus(spark, str(source_path), str(cleaned_path))
    assert cleaned_df.columns == ["id", "Paper.Text", NORMALIZED_TEXT, CLEANED_TEXT]
    assert_rows_equal(
        cleaned_df,
        [
            (1, 'فِي الكتاب\n"وذلك"', 'في الكتاب\n"وذلك"', 'كتاب " ذلك "'),
            (2, None, "", ""),
        ],
    )

    features_df = add_style_features(spark, str(cleaned_path), str(features_path))
    assert features_df.dtypes == cleaned_df.dtypes + list(STORED_TYPES.items())
    letter_ratios = {row[0]: row[4] for row in collect_tuples(features_df)}
    assert letter_ratios == pytest.approx({1: 12 / 17, 2: 0})


@pytest.mark.parametrize("output", ["my corpus/part.parquet", "my corpus/", "."])
def test_job_rejects_overwriting_its_input(spark, tmp_path, output):
    input_path = tmp_path / "my corpus" / "part.parquet"
    write_parquet(input_path, [("نص",)], "text string")
    with pytest.raises(ValueError, match="holds the input"):
        prepare_corpus(spark, str(input_path), f"{tmp_path}/{output}")
    assert prepare_corpus(spark, str(input_path), str(tmp_path / "my")).count() == 1


@pytest.mark.parametrize(
    "job",
    [
        count_raw_words,
        merge_partial_counts,
        prepare_corpus,
        ingest_exports,
        add_style_features,
        split_table,
        train_detector,
        lambda spark, source, output: merge_sources(spark, {"title": source}, output),
    ],
)
@pytest.mark.parametrize("source", ["in/a.csv", "i*/*.csv"])
def test_text_and_csv_jobs_reject_overwriting_their_input(spark, tmp_path, job, source):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text("text\nword\n")
    with pytest.raises(ValueError, match="holds the input"):
        job(spark, f"{tmp_path}/{source}", f"file://{tmp_path}/in/")
    assert (tmp_path / "in" / "a.csv").exists()


def test_store_rejects_overwriting_one_of_many_input_files(spark, tmp_path):
    for i in range(600):
        (tmp_path / f"{i}.txt").write_text("word")
    lines_df = spark.read.text(str(tmp_path))
    for i in range(1, 600, 50):
        with pytest.raises(ValueError, match="holds the input"):
            store(lines_df, f"{tmp_path}/{i}.txt")

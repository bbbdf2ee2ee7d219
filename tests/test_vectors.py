import math

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import IDF, HashingTF, Tokenizer
from pyspark.ml.linalg import DenseVector, SparseVector

from mirqam.columns import CLEANED_TEXT, FEATURES, RECORD_ID, TERM_COUNTS
from mirqam.models.vectorizer import TextVectorizer
from mirqam.operators import tfidf
from mirqam.operators.cleaning import Cleaner
from mirqam.operators.corpus import filter_non_empty
from mirqam.operators.splits import Splitter, filter_by_split
from mirqam.plans.features import add_tfidf_features, fit_vectorizer
from mirqam.queries.inputs import materialize_cleaned_texts
from tests.support import assert_rows_equal


def get_vector_entries(vectors_df, column=FEATURES):
    return tfidf.explode_vector_entries(vectors_df, column, [RECORD_ID])


def test_terms_map_to_expected_murmur_hash_buckets(table):
    texts_df = table(
        enumerate(["a THE the", " بحث ", "", None]), "record_id bigint, text string"
    )
    counts_df = get_vector_entries(tfidf.hash_plain_text(texts_df, "text"), TERM_COUNTS)
    assert_rows_equal(
        counts_df, [(0, 1467, 1.0), (0, 1017, 2.0), (1, 3372, 1.0), (1, 156, 1.0)]
    )


def test_stored_vectors_match_mllib(spark, awkward_dir, tmp_path):
    cleaned_df = materialize_cleaned_texts(spark, awkward_dir, [RECORD_ID])
    stored_df = add_tfidf_features(spark, cleaned_df, str(tmp_path))
    assert stored_df.columns == [RECORD_ID, CLEANED_TEXT, FEATURES]
    assert (
        isinstance(vector := stored_df.first()[FEATURES], SparseVector)
        and vector.size == 5000
    )

    documents_df = filter_non_empty(cleaned_df, CLEANED_TEXT)
    stages = [
        Tokenizer(inputCol=CLEANED_TEXT, outputCol="terms"),
        HashingTF(inputCol="terms", outputCol=TERM_COUNTS, numFeatures=5000),
        IDF(inputCol=TERM_COUNTS, outputCol=FEATURES),
    ]
    expected_df = Pipeline(stages=stages).fit(documents_df).transform(documents_df)
    assert_rows_equal(get_vector_entries(stored_df), get_vector_entries(expected_df))


def test_idf_is_fitted_on_training_split_only(spark, table, tmp_path):
    ids_df = Splitter().assign(table([(n,) for n in range(60)], "record_id bigint"))
    cleaned_df = ids_df.selectExpr(
        RECORD_ID, f"if(split = 'train', 'the', 'a') AS {CLEANED_TEXT}"
    )
    model_path = str(tmp_path / "vectorizer")
    add_tfidf_features(
        spark, cleaned_df, str(tmp_path / "vectors"), model_path, splitter=Splitter()
    )
    idf = TextVectorizer.load(spark, model_path).idf
    assert idf[1017] == 0
    assert idf[1467] == pytest.approx(
        math.log(filter_by_split(ids_df, "train").count() + 1)
    )


@pytest.mark.parametrize("as_table", [False, True])
def test_vectorizer_save_and_load_preserves_cleaner(spark, table, tmp_path, as_table):
    stop_words = table([("نص",)], "word string") if as_table else ("نص",)
    texts_df = table(
        enumerate(["نص وبالمدرسة", "كتاب", "نص"]), "record_id bigint, text string"
    )
    fitted = fit_vectorizer(
        spark, texts_df, str(tmp_path), Cleaner(stop_words, "full"), "text"
    )
    loaded = TextVectorizer.load(spark, str(tmp_path))
    assert loaded.cleaner.stemmer == "full"
    entries_df = get_vector_entries(loaded.vectorize(texts_df, "text"))
    assert_rows_equal(
        entries_df, get_vector_entries(fitted.vectorize(texts_df, "text"))
    )
    assert_rows_equal(
        entries_df.drop("bucket"), [(0, math.log(3 / 2)), (1, math.log(3 / 2))]
    )


def test_as_vectors_converts_arrays_and_densifies_only_on_request(table):
    arrays_df = table([([1, 0],)], "values array<int>")
    assert tfidf.as_vectors(arrays_df, "values").first()[0] == DenseVector([1, 0])
    sparse_df = tfidf.hash_plain_text(table([("a",)], "text string"), "text").select(
        TERM_COUNTS
    )
    assert isinstance(tfidf.as_vectors(sparse_df, TERM_COUNTS).first()[0], SparseVector)
    dense_vector = tfidf.as_vectors(sparse_df, TERM_COUNTS, dense=True).first()[0]
    assert (
        isinstance(dense_vector, DenseVector) and dense_vector == sparse_df.first()[0]
    )


def test_hashing_is_locale_independent(spark, table):
    texts_df = table(
        [("TITLE",), ("title",), ("TITLE É",), ("title é",)], "text string"
    )
    locale = spark._jvm.java.util.Locale
    original_locale = locale.getDefault()
    locale.setDefault(locale.forLanguageTag("tr"))
    try:
        for hash_text in (tfidf.hash_plain_text, tfidf.hash_cleaned_text):
            counts = [row.term_counts for row in hash_text(texts_df, "text").collect()]
            assert counts[0] == counts[1] != counts[2] == counts[3]
    finally:
        locale.setDefault(original_locale)

import random
import zlib
from statistics import fmean

import numpy as np
import pytest

from mirqam.llm import queries
from mirqam.llm.language import (
    fit_language_model,
    load_language_model,
    save_language_model,
)
from tests.llm.corpus import DOCUMENTS_SCHEMA, evaluate_on_texts, with_clashing_columns
from tests.support import assert_rows_equal, collect_tuples, write_parquet


def is_held_out(doc):
    return zlib.crc32(str(doc["doc_id"]).encode()) % 4 == 2


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return fit_language_model(
        queries.read_table(spark, sample_dir).filter("doc_id < 600")
    )


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_dir, documents, tmp_path
):
    predictions = collect_tuples(queries.languages(spark, sample_dir))
    true_labels = {doc["doc_id"]: doc["lang"] for doc in documents if is_held_out(doc)}
    assert {row[0] for row in predictions if row[1]} == set(true_labels)
    assert (
        fmean(
            lang == true_labels[i]
            for i, held_out, lang, _, _ in predictions
            if held_out
        )
        > 0.98
    )
    assert fmean(rejected for *_, rejected in predictions) < 0.01

    mislabelled = [
        doc | {"lang": "xx"} if is_held_out(doc) else doc for doc in documents
    ]
    rows = [tuple(doc.values()) for doc in reversed(mislabelled)]
    write_parquet(tmp_path / "documents.parquet", rows, DOCUMENTS_SCHEMA)
    assert_rows_equal(queries.languages(spark, str(tmp_path)), predictions)


def test_single_word_scores_are_calibrated_and_rejection_improves_accuracy(
    spark, model, documents
):
    rng = random.Random(0)
    docs = documents[600:] * 5
    words = [rng.choice(doc["text"].split()) for doc in docs]
    prediction_doc_pairs = zip(
        evaluate_on_texts(spark, words, model.identify("text")), docs
    )
    outcomes = [
        (pred["lang"] == doc["lang"], pred)
        for pred, doc in prediction_doc_pairs
        if pred["lang"] != "und"
    ]
    accuracy = fmean(is_correct for is_correct, _ in outcomes)
    assert abs(accuracy - fmean(pred["score"] for _, pred in outcomes)) < 0.05
    assert (
        fmean(is_correct for is_correct, pred in outcomes if not pred["rejected"])
        > accuracy
    )


def test_texts_without_letters_or_in_an_unknown_script_are_rejected(spark, model):
    texts = [None, "", "12 + 3 = ½ \u0301", "Это предложение написано на другом языке."]
    *no_letters, unknown_script = evaluate_on_texts(
        spark, texts, model.identify("text")
    )
    assert no_letters == [{"lang": "und", "score": 0.0, "rejected": True}] * 3
    assert unknown_script["rejected"] and unknown_script["lang"] in model.languages


def test_reloaded_model_matches_original_and_scores_entire_long_text(
    spark, model, documents, tmp_path
):
    english, german = (
        " ".join(doc["text"] for doc in documents if doc["lang"] == lang)
        for lang in ("en", "de")
    )
    save_language_model(spark, model, f"{tmp_path}/model.json")
    loaded_model = load_language_model(spark, f"{tmp_path}/model.json")
    texts = [english[:100_000] + german * 3, "the"]
    predictions = evaluate_on_texts(spark, texts, loaded_model.identify("text"))
    assert predictions[0]["lang"] == "de" and predictions == evaluate_on_texts(
        spark, texts, model.identify("text")
    )


def test_capped_training_sample_includes_rare_language(table, documents):
    common = [(doc["text"], "en") for doc in documents if doc["lang"] == "en"]
    rare = [(doc["text"], "es") for doc in documents if doc["lang"] == "es"][:3]
    docs_df = with_clashing_columns(table(common + rare, "text string, lang string"))
    baseline_model, repartitioned_model = (
        fit_language_model(df, max_train_rows=20)
        for df in (docs_df, docs_df.repartition(5))
    )
    assert baseline_model.languages == ("en", "es")
    assert np.array_equal(baseline_model.embeddings, repartitioned_model.embeddings)


def test_model_without_training_rows_accepts_text_with_letters(spark, table):
    docs_df = table(
        [("words", None), (None, "en"), ("123", "en")], "text string, lang string"
    )
    predictions = evaluate_on_texts(
        spark, ["words", None], fit_language_model(docs_df).identify("text")
    )
    assert [(pred["lang"], pred["rejected"]) for pred in predictions] == [
        ("und", False),
        ("und", True),
    ]

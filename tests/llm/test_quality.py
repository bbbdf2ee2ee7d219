import zlib

import numpy as np
import pyarrow.parquet as pq

from mirqam.llm import queries
from mirqam.llm.additive_model import fit_additive_model
from mirqam.llm.quality import (
    FEATURES,
    QualityModel,
    fit_quality_model,
    quality_features,
)
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    evaluate_on_texts,
    odd_documents,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, read_records, collect_tuples, write_parquet


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_classifies_held_out_documents_accurately_without_label_leakage(
    spark, sample_dir, tmp_path
):
    labels = {
        row["doc_id"]: row["quality"] for row in read_records(sample_dir, "labels")
    }
    scored = collect_tuples(queries.quality_scores(spark, sample_dir))
    assert all(
        held_out == is_held_out(doc_id) and pred == (score >= 0.3)
        for doc_id, held_out, score, pred in scored
    )
    for quality in (0, 1):
        predictions = [
            pred
            for doc_id, held_out, _, pred in scored
            if held_out and labels.get(doc_id) == quality
        ]
        assert predictions.count(quality) >= 0.9 * len(predictions) > 0

    flipped_labels = [
        (doc_id, quality ^ is_held_out(doc_id)) for doc_id, quality in labels.items()
    ]
    write_parquet(
        tmp_path / "labels.parquet", flipped_labels, "doc_id long, quality int"
    )
    docs = pq.read_table(f"{sample_dir}/documents.parquet")
    pq.write_table(docs.sort_by("text"), tmp_path / "documents.parquet")
    assert_rows_equal(queries.quality_scores(spark, str(tmp_path)), scored)


def test_learning_xor_requires_pairwise_interaction():
    features = np.random.default_rng(0).random((4000, 4))
    targets = ((features[:, 1] > 0.5) ^ (features[:, 3] > 0.5)).astype(float)

    def compute_accuracy(model):
        return np.mean((model.probability(features[3000:]) > 0.5) == targets[3000:])

    pairwise_model = fit_additive_model(
        features[:3000], targets[:3000], pairs=1, max_cycles=60
    )
    assert (
        pairwise_model.terms[-1].features == (1, 3)
        and compute_accuracy(pairwise_model) > 0.95
    )
    assert (
        compute_accuracy(fit_additive_model(features[:3000], targets[:3000], 0, 60))
        < 0.6
    )


def test_learns_nonlinear_effect_from_noisy_labels():
    rng = np.random.default_rng(1)
    features = rng.random((20_000, 2))
    true_probs = 0.5 + 0.4 * np.sin(9 * features[:, 0])
    model = fit_additive_model(
        features, (rng.random(20_000) < true_probs).astype(float), 1, 100
    )
    assert np.abs(model.probability(features) - true_probs).mean() < 0.04


def test_features_cover_the_whole_text(spark):
    texts = [
        None,
        "",
        "go go GO 12\ngo go GO 12\nStop.",
        "word " * 100_000 + "#" * 500_000,
    ]
    null, empty, short, long = evaluate_on_texts(spark, texts, quality_features("text"))
    assert null == empty == [0] * len(FEATURES)
    short, long = (dict(zip(FEATURES, values)) for values in (short, long))
    names = [
        "stuttered_word_share",
        "distinct_line_share",
        "sentence_line_share",
        "digit_share",
    ]
    assert np.allclose([short[name] for name in names], [2 / 9, 2 / 3, 1 / 3, 4 / 29])
    assert long["punctuation_share"] == 0.5


def test_model_fit_on_capped_sample_scores_identically_after_reload(
    spark, sample_dir, documents, tmp_path
):
    docs_df, labels_df = (
        with_clashing_columns(queries.read_table(spark, sample_dir, name))
        for name in ("documents", "labels")
    )
    model = fit_quality_model(docs_df, labels_df, max_train_rows=100)
    positive_count = 102 / (1 + np.exp(-model.tables.intercept)) - 1
    assert np.isclose(positive_count, round(positive_count)) and model.effects()
    model.save(spark, f"{tmp_path}/model.json")
    loaded = QualityModel.load(spark, f"{tmp_path}/model.json")
    texts = [None, *(doc["text"] for doc in documents[:50])]
    original_scores, loaded_scores = (
        evaluate_on_texts(spark, texts, m.score("text")) for m in (model, loaded)
    )
    assert original_scores == loaded_scores


def test_scores_default_to_half_without_valid_labels(table):
    docs_df = table(odd_documents(), DOCUMENTS_SCHEMA)
    labels_df = table(
        [(1, None), (None, 1), (2, 7), (999, 1)], "doc_id long, quality int"
    )
    assert set(
        collect_tuples(
            docs_df.select(fit_quality_model(docs_df, labels_df).score("text"))
        )
    ) == {(0.5,)}

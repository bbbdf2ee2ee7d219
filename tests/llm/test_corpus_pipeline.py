from collections import Counter

import pytest

import corpus_pipeline
from mirqam.sources.scratch import materialize
from tests.llm.corpus import DOCUMENTS_SCHEMA, odd_documents, with_clashing_columns
from tests.support import collect_tuples


def test_each_stage_transforms_previous_stage_output(spark, table, documents):
    clean_docs = [
        doc
        for doc in documents
        if 500 < doc["n_chars"] < 3000 and doc["text"].isascii()
    ]
    original = clean_docs[0]
    # The email address is synthetic.
    pii_text = " ".join(reversed(clean_docs[1]["text"].split())) + " jane@example.org"
    injected_texts = {
        5001: "1234 5678 !!!",
        5002: "Это предложение написано на другом языке.",
        5003: original["text"],
        5004: original["text"].upper(),
        5005: pii_text,
    }
    rows = [tuple(doc.values()) for doc in documents]
    rows += [
        (doc_id, text, "en" if doc_id > 5002 else None, "rare", len(text))
        for doc_id, text in injected_texts.items()
    ]
    docs_df = table(rows, DOCUMENTS_SCHEMA)
    outputs = []
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, "unused"), name)
        outputs.append(docs_df.toArrow().to_pylist())
    identified, deduplicated, redacted = (
        {d["doc_id"]: d for d in rows} for rows in outputs[:3]
    )
    mixed, encoded = (Counter(doc["doc_id"] for doc in rows) for rows in outputs[3:])

    assert not {5001, 5002} & set(identified) and len(identified) > 0.99 * len(
        documents
    )
    assert {5003, 5004} <= set(identified) - set(deduplicated) and original[
        "doc_id"
    ] in deduplicated
    assert len({doc["text"] for doc in deduplicated.values()}) == len(deduplicated)
    assert set(redacted) == set(deduplicated) and redacted[5005]["text"].endswith(
        " [EMAIL]"
    )
    assert all(doc["n_chars"] == len(doc["text"]) for doc in redacted.values())
    pii_free_ids = [
        i
        for i, doc in deduplicated.items()
        if not set(doc["text"]) & set("@0123456789")
    ]
    assert all(redacted[i] == deduplicated[i] for i in pii_free_ids)
    assert mixed[5005] == max(mixed.values()) == 3 and set(mixed) < set(redacted)
    assert encoded == mixed
    assert all(
        doc["n_tokens"] == len(doc["ids"]) == len(doc["offsets"]) - 1
        for doc in outputs[4]
    )


@pytest.mark.parametrize("position", range(len(corpus_pipeline.STAGES)))
def test_each_stage_handles_edge_case_rows_and_extra_columns(spark, table, position):
    docs_df = with_clashing_columns(table(odd_documents(), DOCUMENTS_SCHEMA))
    result_df = corpus_pipeline.STAGES[position][1](spark, docs_df, "unused")
    rows = collect_tuples(result_df)
    if position + 1 == len(corpus_pipeline.STAGES):
        assert len(rows) == len(odd_documents())
    else:
        assert result_df.dtypes == docs_df.dtypes
        assert {row[5:] for row in rows} == {tuple(docs_df.columns[5:])}


def test_empty_input_produces_empty_output(spark, no_documents_dir):
    assert collect_tuples(corpus_pipeline.run(spark, no_documents_dir)) == []

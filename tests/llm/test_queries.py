from datetime import datetime

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit

from mirqam.llm import queries
from mirqam.llm.__main__ import main
from mirqam.llm.pii import detect_pii, redact
from mirqam.streaming.folder import WatchedFolder
from tests.llm.corpus import odd_documents
from tests.support import collect_tuples, write_parquet


@pytest.mark.parametrize(
    "query",
    [
        queries.quality_scores,
        queries.languages,
        queries.piece_digests,
        queries.simhash_groups,
        queries.personal_data_spans,
        queries.source_mix,
        queries.document_licenses,
        queries.embedding_groups,
    ],
)
def test_empty_input_returns_no_rows(spark, no_documents_dir, query):
    assert collect_tuples(query(spark, no_documents_dir)) == []


@pytest.mark.parametrize("query", [queries.quality_scores, queries.languages])
def test_classifiers_score_all_edge_case_rows(spark, odd_dir, query):
    rows = query(spark, odd_dir).collect()
    assert len(rows) == len(odd_documents())
    assert all(0 <= row.score <= 1 and None not in row[1:] for row in rows)


def test_malformed_utf8_does_not_fail_a_task(spark):
    # The leading byte is deliberately invalid UTF-8.
    text = lit(b"\xff a@b.example").cast("string")
    (spans,) = spark.range(1).select(detect_pii(text)).first()
    assert [tuple(span) for span in spans] == [("email", 2, 13)]


def test_column_operators_work_on_streams(spark, tmp_path):
    # The email address is synthetic test data.
    write_parquet(
        tmp_path / "landing" / "0.parquet", [("to jane@example.org",)], "text string"
    )
    folder = WatchedFolder(f"{tmp_path}/landing", f"{tmp_path}/checkpoint", drain=True)
    redacted_df = folder.read(spark, "text string").select(redact("text").alias("text"))
    folder.append(redacted_df, f"{tmp_path}/output").awaitTermination()
    assert collect_tuples(spark.read.parquet(f"{tmp_path}/output")) == [("to [EMAIL]",)]


def test_cli_writes_output_without_overwriting(spark, tmp_path):
    captures = [("http://a.example/", datetime(2025, month, 1)) for month in (1, 3)]
    entries = [("a.example", "block", "spam", datetime(2025, 2, 1))]
    entry_schema = "pattern string, action string, category string, listed_at timestamp"
    write_parquet(
        tmp_path / "captures.parquet", captures, "url string, fetched_at timestamp"
    )
    write_parquet(tmp_path / "url_list.parquet", entries, entry_schema)
    write_parquet(
        tmp_path / "documents.parquet", [(1, "text")], "doc_id long, text string"
    )

    main(["url-filter", str(tmp_path), f"{tmp_path}/verdicts"])
    result_df = spark.read.parquet(f"{tmp_path}/verdicts").orderBy("fetched_at")
    assert collect_tuples(result_df.select("blocked")) == [(False,), (True,)]
    main(["minhash", str(tmp_path), f"{tmp_path}/fingerprints"])
    assert len(spark.read.parquet(f"{tmp_path}/fingerprints").first().fingerprint) == 16
    with pytest.raises(AnalysisException, match="already exists"):
        main(["minhash", str(tmp_path), str(tmp_path)])

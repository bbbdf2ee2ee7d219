"""Check that streaming jobs match batch results with out-of-order input, a crash and a restart."""

import os
import random
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from mirqam.models.classifier import TextClassifier
from mirqam.models.detector import predict_texts
from mirqam.operators.cleaning import (
    MAX_INLINE_STOP_WORDS,
    MAX_INLINE_WORD_LENGTH,
    Cleaner,
)
from mirqam.operators.corpus import stack_texts
from mirqam.plans.detection import train_detector
from mirqam.queries import streams
from mirqam.queries.inputs import load_corpus_cleaner
from mirqam.queries.sql import load_sql
from mirqam.sources.catalog import MESSAGE_SCHEMA, SCHEMAS, read_table, table_path
from mirqam.sources.incremental import IncrementalTable
from mirqam.streaming import arrivals, monitors, scoring
from mirqam.streaming.folder import BATCH_COLUMN, WatchedFolder
from tests.awkward_data import STOP_WORDS
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    collect_tuples,
    write_parquet,
)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def cleaner(spark, awkward_dir):
    return load_corpus_cleaner(spark, awkward_dir)


@pytest.fixture(params=["short list", "many entries", "one long entry"])
def any_cleaner(request, table):
    """Build a Cleaner, optionally padding its stop words with unused ones to force a table join."""
    padding = {
        "short list": [],
        "many entries": [f"filler{i}" for i in range(MAX_INLINE_STOP_WORDS + 1)],
        "one long entry": ["q" * (MAX_INLINE_WORD_LENGTH + 1)],
    }
    return Cleaner.from_table(
        table(zip([*STOP_WORDS, *padding[request.param]]), "word string")
    )


@pytest.fixture
def run_with_crash(awkward_dir, tmp_path):
    """Return a runner that streams a table to a job as three files of randomly ordered rows.

    After two files, it simulates a crash between writing the output and committing the batch.
    The third file arrives before the restart, with a modification time years in the past.
    """
    landing_dir = tmp_path / "landing"
    checkpoint_dir = tmp_path / "checkpoint"
    landing_dir.mkdir()
    folder = WatchedFolder(
        str(landing_dir), str(checkpoint_dir), drain=True, files_per_batch=1
    )

    def run(start_query, source_path=table_path(awkward_dir, "incoming_abstracts")):
        rows = pq.read_table(source_path)
        indices = random.Random(3).sample(range(len(rows)), len(rows))
        for file_index in (0, 1):
            pq.write_table(
                rows.take(indices[file_index::3]), landing_dir / f"{file_index}.parquet"
            )
        start_query(folder).awaitTermination()
        for commit_file in ("1", ".1.crc"):
            (checkpoint_dir / "commits" / commit_file).unlink()
        pq.write_table(rows.take(indices[2::3]), landing_dir / "2.parquet")
        os.utime(landing_dir / "2.parquet", (10**9, 10**9))
        start_query(folder).awaitTermination()

    return run


def test_ingest_files(spark, awkward_dir, run_with_crash, output):
    run_with_crash(lambda folder: arrivals.ingest_files(spark, folder, output))
    assert_matches_sql(
        spark.read.parquet(output), load_sql("stream_ingest_files"), awkward_dir
    )


def test_clean_and_measure(spark, awkward_dir, run_with_crash, output, any_cleaner):
    original_conf = spark.conf.getAll
    run_with_crash(
        lambda folder: arrivals.clean_and_measure(spark, folder, output, any_cleaner)
    )
    result_df = spark.read.parquet(output).drop(BATCH_COLUMN)
    assert_matches_sql(result_df, load_sql("stream_clean_and_measure"), awkward_dir)
    assert spark.conf.getAll == original_conf


def test_skewed_duplicates_are_reduced_before_stateful_deduplication(
    spark, tmp_path, output
):
    duplicates = [(1, 1, None, "نص", None, None, None, None)] * 20_000
    write_parquet(tmp_path / "landing" / "flood.parquet", duplicates, MESSAGE_SCHEMA)
    folder = WatchedFolder(
        str(tmp_path / "landing"), str(tmp_path / "checkpoint"), drain=True
    )
    query = arrivals.clean_and_measure(spark, folder, output)
    query.awaitTermination()
    (dedup_state,) = query.lastProgress.stateOperators
    assert dedup_state.numRowsTotal == spark.read.parquet(output).count() == 1
    assert dedup_state.customMetrics["numDroppedDuplicateRows"] < 10


def test_backlog_uses_bounded_batches_and_new_checkpoint_cannot_duplicate_output(
    spark, tmp_path, output
):
    for i in range(3):
        write_parquet(tmp_path / "landing" / f"{i}.parquet", [(i,)], "id bigint")

    def run_stream(checkpoint_dir):
        folder = WatchedFolder(
            f"{tmp_path}/landing", checkpoint_dir, drain=True, bytes_per_batch=1
        )
        stream_df = folder.read(spark, "id bigint")
        folder.append_batches(
            stream_df, lambda batch_df: batch_df, output
        ).awaitTermination()

    run_stream(f"{tmp_path}/first")
    with pytest.raises(StreamingQueryException, match="reset together"):
        run_stream(f"{tmp_path}/second")
    ids, batch_ids = zip(*collect_tuples(spark.read.parquet(output)))
    assert (sorted(ids), sorted(batch_ids)) == ([0, 1, 2], [1, 2, 3])


def test_writes_to_console_when_output_is_none(spark, tmp_path, capsys):
    message = (4711, 1, None, "الكتاب", None, None, None, None)
    write_parquet(tmp_path / "landing" / "0.parquet", [message] * 2, MESSAGE_SCHEMA)
    folder = WatchedFolder(f"{tmp_path}/landing", f"{tmp_path}/features", drain=True)
    arrivals.clean_and_measure(spark, folder, None).awaitTermination()
    stdout = capsys.readouterr().out
    assert stdout.count("4711") == 1 and " كتاب|" in stdout

    query = arrivals.ingest_files(
        spark, replace(folder, checkpoint=f"{tmp_path}/ingest"), None
    )
    query.awaitTermination()
    sink = query.lastProgress.sink
    assert "Console" in sink.description and sink.numOutputRows == 2


def test_upsert_corpus(spark, awkward_dir, run_with_crash, output, cleaner):
    corpus = table_path(awkward_dir, "abstracts")
    run_with_crash(
        lambda folder: arrivals.upsert_corpus(spark, folder, corpus, output, cleaner)
    )
    result_df = arrivals.corpus_table(spark, output).read().drop("edited_at")
    assert_matches_sql(result_df, load_sql("stream_upsert_corpus"), awkward_dir)


def test_upsert_cleans_only_latest_versions(spark, table, tmp_path, output):
    cleaned_row_counts = []

    class CountingCleaner(Cleaner):
        def with_cleaned_text(self, df, text):
            cleaned_row_counts.append(df.count())
            return super().with_cleaned_text(df, text)

    versions = [(i, 1, None, "نص", None, None, None, None) for i in range(50)]
    write_parquet(tmp_path / "landing" / "0.parquet", versions, MESSAGE_SCHEMA)
    folder = WatchedFolder(f"{tmp_path}/landing", f"{tmp_path}/checkpoint", drain=True)
    corpus_df = table([], SCHEMAS["abstracts"])
    arrivals.upsert_corpus(
        spark, folder, corpus_df, output, CountingCleaner()
    ).awaitTermination()
    assert cleaned_row_counts == [0, 1]


def test_track_word_counts(spark, awkward_dir, run_with_crash, output, cleaner):
    run_with_crash(
        lambda folder: monitors.track_word_counts(spark, folder, output, cleaner)
    )
    result_df = monitors.word_count_table(spark, output).read()
    assert_matches_sql(result_df, load_sql("stream_word_counts"), awkward_dir)


def test_track_daily_style(spark, awkward_dir, run_with_crash, output):
    run_with_crash(lambda folder: monitors.track_daily_style(spark, folder, output))
    result_df = IncrementalTable(spark, output).read()
    assert_matches_sql(result_df, load_sql("stream_daily_style"), awkward_dir)


def test_track_idf(spark, awkward_dir, run_with_crash, output, cleaner):
    corpus = table_path(awkward_dir, "abstracts")
    run_with_crash(
        lambda folder: monitors.track_idf(spark, folder, corpus, output, cleaner)
    )
    result_df = IncrementalTable(spark, output).read()
    assert_matches_sql(result_df, load_sql("stream_idf_refresh"), awkward_dir)


def test_track_metrics_does_not_read_previous_batches(
    spark, awkward_dir, run_with_crash, output, monkeypatch
):
    predictions = table_path(awkward_dir, "prediction_log")
    with monkeypatch.context() as patch:
        patch.delattr(IncrementalTable, "_merged")
        run_with_crash(
            lambda folder: monitors.track_metrics(spark, folder, output), predictions
        )
    result_df = monitors.metrics_table(spark, output).read()
    assert_matches_sql(result_df, load_sql("stream_running_metrics"), awkward_dir)


def test_detect_generated(
    spark, awkward_dir, run_with_crash, output, tmp_path, any_cleaner
):
    model_path = str(tmp_path / "model")
    train_detector(spark, table_path(awkward_dir, "abstracts"), model_path, any_cleaner)
    run_with_crash(
        lambda folder: scoring.detect_generated(spark, folder, model_path, output)
    )
    texts_df = stack_texts(
        read_table(spark, awkward_dir, "incoming_abstracts"), ["message_id"]
    )
    streamed_df = spark.read.parquet(output).drop(BATCH_COLUMN)
    batch_df = predict_texts(TextClassifier.load(spark, model_path), texts_df, "text")
    assert_rows_equal(streamed_df, batch_df.select(*streamed_df.columns))


def test_query_runs_until_stopped(spark, tmp_path, output):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    folder = WatchedFolder(str(landing_dir), str(tmp_path / "checkpoint"))
    query = arrivals.ingest_files(spark, folder, output, "id bigint")
    try:
        for i in range(2):
            write_parquet(landing_dir / "_unfinished", [(i,)], "id bigint")
            (landing_dir / "_unfinished").rename(landing_dir / f"{i}.parquet")
            query.processAllAvailable()
            assert query.isActive and spark.read.parquet(output).count() == i + 1
    finally:
        query.stop()


def test_streaming_forest_accuracy_on_new_rows(spark, sample_dir):
    scored_df = streams.stream_score_forest(spark, sample_dir)
    assert (
        scored_df.filter("predicted_method = method").count()
        >= scored_df.count() / 2
        > 0
    )


def test_streaming_detector_accuracy_on_new_rows(spark, sample_dir):
    predictions_df = streams.stream_detect_generated(spark, sample_dir)
    ((accuracy,),) = collect_tuples(
        predictions_df.selectExpr("avg(int(prediction = label))")
    )
    assert accuracy >= 0.7

"""End-to-end tests for the pipeline, run as one resumable job and as individual CLI commands."""

import csv

import pytest

from mirqam.cli import main
from mirqam.columns import GENERATION_METHODS
from mirqam.models.classifier import TextClassifier
from mirqam.operators.cleaning import Cleaner
from mirqam.plans import end_to_end
from mirqam.queries.classifiers import merged_csv_to_evaluated_models
from mirqam.sources.catalog import MESSAGE_SCHEMA, table_path, table_pattern
from mirqam.sources.tables import split_path
from tests.awkward_data import HEADER
from tests.support import assert_rows_equal, read_records, collect_tuples, write_parquet


def build_sample_text(method):
    return "في\n" + "، ".join(f"الكلمة{method}{n}" for n in range(150))


@pytest.fixture
def exports(tmp_path):
    """Write 60 easily classified records sharing an ID, one without text and one invalid record."""
    records = [
        (7, 1, build_sample_text(method), "نص", method)
        for method in GENERATION_METHODS * 20
    ]
    (tmp_path / "exports").mkdir()
    with open(
        tmp_path / "exports" / "a.csv", "w", encoding="utf-8", newline=""
    ) as file:
        csv.writer(file).writerows(
            [HEADER.split(","), *records, (8, 1, "", "", ""), (9,)]
        )
    return str(tmp_path / "exports")


def get_modification_times(folder):
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


def test_interrupted_run_resumes_without_rerunning_completed_stages(
    spark, table, exports, tmp_path, monkeypatch
):
    def fail_after_partial_write(spark, source, path, text):
        write_parquet(f"{path}/part.parquet", [(1,)], "unfinished bigint")
        raise OSError("stopped")

    output = tmp_path / "output"
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(end_to_end, "add_style_features", fail_after_partial_write)
        end_to_end.run_all_stages(spark, exports, str(output))
    completed_mtimes = get_modification_times(
        output / "records"
    ) | get_modification_times(output / "cleaned")

    resumed = collect_tuples(end_to_end.run_all_stages(spark, exports, str(output)))
    assert completed_mtimes.items() <= get_modification_times(output).items()
    assert_rows_equal(
        resumed, end_to_end.run_all_stages(spark, exports, str(tmp_path / "unbroken"))
    )
    assert spark.read.parquet(str(output / "quarantine")).count() == 1
    assert len(list((output / "top_words").glob("*.csv"))) == 1
    for model, records, documents, *split_sizes, accuracy, f1 in resumed:
        assert (records, documents, sum(split_sizes), accuracy, f1) == (
            61,
            60,
            60,
            1,
            1,
        )
        assert min(split_sizes) > 0
        classifier = TextClassifier.load(spark, str(output / "models" / model))
        scored = classifier.score_texts(
            table([(build_sample_text("title"),)], "text string"), "text"
        )
        assert scored.first().predicted_label == "title"

    all_mtimes = get_modification_times(output)
    assert_rows_equal(end_to_end.run_all_stages(spark, exports, str(output)), resumed)
    assert get_modification_times(output) == all_mtimes


def test_stage_rerun_invalidates_downstream_and_empty_input_yields_null_scores(
    spark, tmp_path
):
    exports = tmp_path / "a.csv"
    output = tmp_path / "output"
    exports.write_text(HEADER)
    result = end_to_end.run_all_stages(spark, str(exports), str(output))
    assert collect_tuples(result.drop("model")) == [(0, 0, 0, 0, 0, None, None)] * 3

    def run_and_get_changed_outputs(cleaner):
        mtimes_before = get_modification_times(output)
        end_to_end.run_all_stages(spark, str(exports), str(output), cleaner)
        changed = dict(get_modification_times(output).items() - mtimes_before.items())
        return {path.relative_to(output).parts[0] for path in changed}

    (output / "vectors" / end_to_end.FINISHED_MARKER).unlink()
    vector_rerun_outputs = {"vectors", "vectorizer", "splits"}
    assert run_and_get_changed_outputs(Cleaner()) == vector_rerun_outputs
    cleaning_rerun_outputs = vector_rerun_outputs | {
        "cleaned",
        "statistics",
        "top_words",
        "features",
    }
    assert (
        run_and_get_changed_outputs(Cleaner(stemmer="full")) == cleaning_rerun_outputs
    )


def test_new_files_and_changed_stop_words_trigger_rerun(
    spark, table, tmp_path, monkeypatch
):
    exports = tmp_path / "exports"
    output = tmp_path / "output"
    exports.mkdir()
    monkeypatch.setattr(end_to_end, "_validation_scores", lambda *_: (None, None))

    def run_and_get_counts(stop_word):
        cleaner = Cleaner(table([(stop_word,)], "word string"))
        row = end_to_end.run_all_stages(
            spark, str(exports), str(output), cleaner
        ).first()
        return row.records, row.documents

    (exports / "a.csv").write_text(f"{HEADER}\n1,1,one,x,title")
    assert run_and_get_counts("other") == (1, 1)
    (exports / "b.csv").write_text(f"{HEADER}\n2,1,two,x,title\n3,1,two,x,title")
    assert run_and_get_counts("other") == (3, 3)
    assert run_and_get_counts("two") == (3, 1)


def test_run_all_trains_three_models_from_merged_sources(spark, tmp_path, caplog):
    schema = "`paper.id` string, abstract string, file_name string, label string, prediction string"
    for method in GENERATION_METHODS:
        rows = [
            (f"00{index}", build_sample_text(method), "a", "b", "c")
            for index in range(20)
        ]
        write_parquet(tmp_path / method / "0.parquet", rows, schema)
    sources = " ".join(f"{method}={tmp_path}/{method}" for method in GENERATION_METHODS)
    main(f"merge {sources} {tmp_path}/merged".split())
    main(f"run-all {tmp_path}/merged {tmp_path}".split())
    assert "no record could be read" in caplog.text

    main(f"run-all {tmp_path}/merged {tmp_path} --infer-schema".split())
    rows = spark.read.parquet(f"{tmp_path}/splits")
    assert rows.filter("`paper.id` = '007'").count() == 3
    for model_type in ("logistic", "forest", "svm"):
        model = TextClassifier.load(spark, f"{tmp_path}/models/{model_type}")
        assert model.evaluate(rows, "method") == (1, 1)


@pytest.mark.parametrize("folder", ["sample_dir", "empty_dir"])
def test_per_method_report_matches_sources_and_is_consistent(spark, request, folder):
    folder = request.getfixturevalue(folder)
    rows = merged_csv_to_evaluated_models(spark, folder).collect()
    assert len({row[:2] for row in rows}) == len(rows) == 9
    for row in rows:
        model_rows = [other for other in rows if other.model == row.model]
        validation_size = sum(other.validation_rows for other in model_rows)
        assert row.records == len(read_records(folder, f"source_{row.method}"))
        assert row.train_rows + row.validation_rows + row.test_rows == row.documents
        assert 0.8 * row.records <= row.documents <= row.records
        assert sum(other.predicted for other in model_rows) == validation_size
        accuracy = (
            sum(other.hits for other in model_rows) / validation_size
            if validation_size
            else None
        )
        assert row.accuracy == pytest.approx(accuracy)


def test_cli_pipeline_runs_from_csv_ingest_to_stream_scoring(
    spark, exports, tmp_path, capsys
):
    def run_cli(command):
        main(command.replace("@", f"{tmp_path}/").split())

    run_cli(f"ingest {exports} @records @quarantine")
    run_cli("prepare @records @cleaned --stemmer full")
    run_cli("statistics @cleaned @top_words")
    assert "bigram" in capsys.readouterr().out
    run_cli("style @cleaned @features")
    run_cli("tfidf @features @vectors --vectorizer @weights --stemmer full")
    run_cli("split @vectors @splits --key record_number --shares 6 2 2")
    run_cli("train forest @splits @forest --vectorizer @weights")
    run_cli("select @splits @best --vectorizer @weights --max-train-rows 30")
    assert capsys.readouterr().out.count("|true ") == 1
    run_cli("tune @splits @tuned --vectorizer @weights")
    assert capsys.readouterr().out.count("|false ") == 3
    run_cli("retrain @records @tuned --key record_number --shares 6 2 2")
    run_cli("score @records forest=@forest best=@best tuned=@tuned @predictions")
    test_split = split_path("@splits", "test")
    run_cli(
        f"stream-score {test_split} @log @forest {test_split} --output @live --drain"
    )

    for output in ("predictions", "live"):
        scored = spark.read.parquet(str(tmp_path / output))
        assert scored.filter("predicted_label <=> method").count() == scored.count() > 0


def test_cli_supports_corpus_with_custom_columns_and_no_ids(spark, tmp_path, capsys):
    source, model, output = (
        tmp_path / name for name in ("corpus.csv", "model", "output")
    )
    records = "".join(f"بشر {n},آلة {n},title\n" for n in range(40))
    source.write_text(f"abstract,model.v2,method\n{records}", encoding="utf-8")
    column_args = "--human abstract --machine model.v2"

    main(f"describe {source} {column_args}".split())
    assert "|human|40 " in capsys.readouterr().out
    main(f"train-detector {source} {model} {column_args}".split())
    main(f"score {source} detector={model} {output} --text model.v2".split())
    assert (
        collect_tuples(spark.read.parquet(str(output)).select("predicted_label"))
        == [("ai",)] * 40
    )

    message = (1, 1, None, "بشر", "آلة", None, None, None)
    write_parquet(tmp_path / "landing" / "0.parquet", [message], MESSAGE_SCHEMA)
    main(f"stream-detect {tmp_path}/landing {tmp_path}/log {model} --drain".split())
    stdout = capsys.readouterr().out.replace(" ", "")
    assert "|1|human|human|" in stdout and "|1|ai|ai|" in stdout


@pytest.mark.parametrize(
    "line",
    [
        "merge title={source_title} content={source_content} {output}",
        "count-words {text_lines} {output}",
        "merge-counts {count_lines} {output}",
        "refresh-counts {abstracts} {incoming_abstracts} {output} --stop-words {stop_words}",
        "train-detector {abstracts} {output}",
        "query frequencies.top_words {data_dir} --output {output}",
        "stream-ingest {messages} {checkpoint} --output {output} --drain",
        "stream-features {messages} {checkpoint} --output {output} --drain",
        "stream-upsert {messages} {checkpoint} {abstracts} {output} --drain",
        "stream-words {messages} {checkpoint} {output} --drain",
        "stream-style {messages} {checkpoint} {output} --drain",
        "stream-idf {messages} {checkpoint} {abstracts} {output} --drain",
        "stream-metrics {predictions} {checkpoint} {output} --drain",
    ],
    ids=lambda command: command.split()[0],
)
def test_cli_command_writes_output(spark, awkward_dir, tmp_path, line):
    tables = "source_title source_content text_lines count_lines abstracts incoming_abstracts"
    paths = {
        name: table_path(awkward_dir, name) for name in [*tables.split(), "stop_words"]
    }
    paths["data_dir"] = awkward_dir
    paths["messages"] = table_pattern(awkward_dir, "incoming_abstracts")
    paths["predictions"] = table_pattern(awkward_dir, "prediction_log")
    main(
        line.format(
            output=tmp_path / "output", checkpoint=tmp_path / "log", **paths
        ).split()
    )
    assert list((tmp_path / "output").rglob("part-*"))

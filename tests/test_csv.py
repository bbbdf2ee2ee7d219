import csv
import gzip
import io
import random

import pytest

from mirqam.operators.corpus import union_tagged_sources
from mirqam.plans.corpus import describe_corpus, ingest_exports, merge_sources
from mirqam.plans.statistics import export_top_words
from mirqam.sources.csv_exports import read_export_chunks
from mirqam.sources.csv_files import write_csv
from mirqam.sources.csv_records import split_records
from mirqam.sources.tables import load
from tests.awkward_data import HEADER
from tests.support import assert_rows_equal, count_shuffles, collect_tuples

CELL_FRAGMENTS = [*'ab نص""",,\\\n\n#\t\0\ufeff\x85\u2028📈', "\r\n", "\r"]


def generate_random_rows(num_rows, num_columns, seed):
    rng = random.Random(seed)

    def generate_cell():
        return (
            "".join(rng.choices(CELL_FRAGMENTS, k=rng.choice([0, 1, 2, 5, 60]))) or None
        )

    return [[generate_cell() for _ in range(num_columns)] for _ in range(num_rows)]


def format_as_csv(rows):
    """Serialize rows as CSV with a header, mixed line endings and blank lines."""
    rng = random.Random(0)
    text = "\nfirst,second,third\n"
    for row in rows:
        buffer = io.StringIO()
        csv.writer(buffer).writerow(row)
        text += buffer.getvalue()[:-2] + rng.choice(["\n", "\r\n", "\n\n", "\r\n\r\n"])
    return text


def collect_csv_records(chunks):
    return sorted(
        collect_tuples(
            split_records(chunks).select("file_name", "record_number", "cells")
        )
    )


def test_csv_round_trip_preserves_arbitrary_text(table, tmp_path):
    rows = [
        (row_id, *row)
        for row_id, row in enumerate(generate_random_rows(2000, 2, seed=1))
    ]
    assert_rows_equal(
        write_csv(table(rows, "id bigint, a string, b string"), str(tmp_path)), rows
    )


@pytest.mark.parametrize("whole_file_bytes", [1 << 20, 0], ids=["whole", "in blocks"])
def test_exports_are_parsed_into_original_records(
    spark, setting, tmp_path, whole_file_bytes
):
    setting("spark.sql.files.maxPartitionBytes", 700)
    multi_block_row = ["x", "line\n" * 600, None]
    files = {
        "a b+c.csv": generate_random_rows(150, 3, seed=2),
        "d.csv": generate_random_rows(20, 3, seed=3),
    }
    files["d.csv"].insert(5, multi_block_row)
    for name, rows in files.items():
        (tmp_path / name).write_bytes(format_as_csv(rows).encode())

    records = collect_csv_records(
        read_export_chunks(spark, str(tmp_path), whole_file_bytes)
    )
    header = ["first", "second", "third"]
    assert [(name, cells) for name, _, cells in records] == [
        (name, row) for name, rows in files.items() for row in [header, *rows]
    ]
    assert [cells for _, record_number, cells in records if record_number == 0] == [
        header,
        header,
    ]
    assert len({record[:2] for record in records}) == len(records)


@pytest.mark.parametrize("whole_file_bytes", [1 << 20, 0], ids=["whole", "in blocks"])
def test_unclosed_quote_does_not_affect_other_files(spark, tmp_path, whole_file_bytes):
    # Synthetic data: one truncated export and one valid gzipped export.
    (tmp_path / "a.csv").write_bytes(b'h\n1,"broken\noff')
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress(b"h\n2,sound"))
    records = collect_csv_records(
        read_export_chunks(spark, str(tmp_path), whole_file_bytes)
    )
    assert [cells for *_, cells in records] == [
        ["h"],
        ["1", "broken\noff"],
        ["h"],
        ["2", "sound"],
    ]


@pytest.mark.parametrize("block_bytes", [90, 700, 1 << 20])
def test_parsed_records_are_independent_of_block_size(
    spark, setting, tmp_path, block_bytes
):
    # Synthetic data: files with many stray and unclosed quotes and mixed line endings.
    rng = random.Random(block_bytes)
    fragments = [*'aaنص"",,\n\n\r', "\r\n", "\r\n", '5" disk', ',"', '"\r\n']
    for index, ending in enumerate(["", "\n", "\r", "\r\n", ',"open\n', "\n\r"] * 2):
        body = "\ufeff" * (index > 5) + "".join(rng.choices(fragments, k=500)) + ending
        (tmp_path / f"{index}.csv").write_bytes(body.encode())
    whole_file_records = split_records(
        read_export_chunks(spark, str(tmp_path))
    ).toArrow()
    setting("spark.sql.files.maxPartitionBytes", block_bytes)
    block_chunks = read_export_chunks(
        spark, str(tmp_path), whole_file_bytes=0
    ).toArrow()
    assert len(block_chunks) == len(whole_file_records) > 500
    assert_rows_equal(
        split_records(spark.createDataFrame(block_chunks)),
        collect_tuples(whole_file_records),
    )


def test_stray_quote_in_large_file_does_not_corrupt_later_records(
    spark, setting, tmp_path
):
    setting("spark.sql.files.maxPartitionBytes", 1000)
    valid_csv = "".join(f'{row_id},"two\r\nlines"\r\n' for row_id in range(300))
    (tmp_path / "a.csv").write_bytes(f'id,text\r\n-1,5" disk\r\n{valid_csv}'.encode())
    records = collect_csv_records(
        read_export_chunks(spark, str(tmp_path), whole_file_bytes=0)
    )
    assert records[2:] == [
        ("a.csv", n + 2, [str(n), "two\r\nlines"]) for n in range(300)
    ]


def test_split_records_handles_long_cells_and_stray_quotes(table):
    body = 'h\n1,5" disk\n2,"' + 'say ""hi""\n' * 100_000 + '"\n3' + ",x" * 50_000
    records = split_records(table([(body,)], "body string")).selectExpr("size(cells)")
    assert collect_tuples(records) == [(1,), (2,), (2,), (50_001,)]


def test_invalid_records_are_quarantined_with_file_and_reason(spark, tmp_path):
    exports = tmp_path / "exports"
    quarantine = str(tmp_path / "quarantine")
    exports.mkdir()
    # Synthetic data: one valid record and three malformed records.
    (exports / "a.csv").write_text(
        f'{HEADER}\n1,,"x\ny",z,title\n2,3\n,1,a,b,c\n4,n/a,a,b,c\n'
    )
    (exports / "empty.csv").touch()

    valid_df = ingest_exports(spark, str(exports), quarantine)
    assert_rows_equal(valid_df, [(1, None, "x\ny", "z", "title", "a.csv", 1)])
    assert count_shuffles(read_export_chunks(spark, str(exports))) == 0
    assert_rows_equal(
        spark.read.parquet(quarantine),
        [
            ("a.csv", 2, "wrong_cell_count", "2,3"),
            ("a.csv", 3, "bad_value", ",1,a,b,c"),
            ("a.csv", 4, "bad_value", "4,n/a,a,b,c"),
        ],
    )

    overview = describe_corpus(spark, valid_df)
    assert overview.schema == valid_df.schema and overview.sample == valid_df.collect()
    assert_rows_equal(
        overview.labelled_texts, [("x\ny", "title", "human"), ("z", "title", "ai")]
    )
    assert_rows_equal(overview.label_counts, [("human", 1), ("ai", 1)])


def test_types_are_inferred_without_a_schema(spark, tmp_path):
    exports = tmp_path / "a.csv"
    exports.write_text(
        "id,score,ok,at,text,none\n1,1,true,2025-01-01,7,\n,2.5,false,,x,\ny\n"
    )
    records = ingest_exports(
        spark, str(exports), str(tmp_path / "quarantine"), schema=None
    )
    dtypes = [dtype for _, dtype in records.dtypes[:6]]
    assert dtypes == ["bigint", "double", "boolean", "timestamp", "string", "string"]
    assert records.count() == 2


def test_schema_inference_is_lossless(spark, tmp_path):
    cells = [
        "007",
        "12345678901234567890",
        "+1",
        "1.10",
        "1e3",
        "1d",
        "y",
        "2025-1",
        " 1",
    ]
    header = ",".join(f"c{n}" for n in range(len(cells) + 1))
    (tmp_path / "a.csv").write_text(
        f"{header}\n{','.join(cells)},0.30000000000000004\n"
    )
    assert collect_tuples(load(spark, str(tmp_path))) == [(*cells, 0.1 + 0.2)]


def test_inferred_columns_are_matched_by_name(spark, tmp_path):
    exports = tmp_path / "exports"
    quarantine = str(tmp_path / "quarantine")
    exports.mkdir()
    bodies = [
        "human,ai\nh,m",
        "\ufeffhuman,ai\nh,m",
        "ai,human\nm,h\nshort",
        "human,other\nh,m",
    ]
    for index, body in enumerate(bodies):
        (exports / f"{index}.csv").write_bytes(body.encode())
    valid_df = ingest_exports(spark, str(exports), quarantine, schema=None)
    assert_rows_equal(valid_df.select("human", "ai"), [("h", "m")] * 3)
    rejected = [
        ("2.csv", 2, "wrong_cell_count", "short"),
        ("3.csv", 1, "other_header", "h,m"),
    ]
    assert_rows_equal(spark.read.parquet(quarantine), rejected)


def test_load_preserves_spreadsheet_export_and_rejects_malformed_csv(spark, tmp_path):
    file = tmp_path / "corpus.csv"
    file.write_bytes('\ufeffmethod,human,model.v2\r\ntitle,"a\r\nb\nc",7\r\n'.encode())
    corpus = load(spark, str(file))
    assert corpus.dtypes == [
        ("method", "string"),
        ("human", "string"),
        ("model.v2", "bigint"),
    ]
    assert_rows_equal(corpus, [("title", "a\r\nb\nc", 7)])

    file.write_text("a,b\n1,2\n3\n")
    with pytest.raises(ValueError, match="wrong_cell_count"):
        load(spark, str(file))


def test_merge_sources_unions_by_name_and_overwrites_output(spark, table, tmp_path):
    sources = {
        "title": table([(1, "a"), (1, "a")], "id bigint, text string"),
        "content": table([("b", 2, "")], "text string, id bigint, note string"),
    }
    for _ in range(2):
        merged = merge_sources(spark, sources, str(tmp_path))
    assert merged.columns == ["id", "text", "note", "method"]
    assert_rows_equal(
        merged, [(1, "a", None, "title")] * 2 + [(2, "b", None, "content")]
    )
    with pytest.raises(ValueError, match="no sources"):
        union_tagged_sources({})


def test_export_top_words_writes_single_sorted_file(table, tmp_path):
    counts = [(f"word{n:03}", n // 2) for n in range(150)] + [
        (",", 500),
        ('"', 400),
        ("\\", 300),
    ]
    export_top_words(
        table(counts, "word string, count bigint").repartition(5), str(tmp_path)
    )
    (file,) = tmp_path.glob("*.csv")
    header, *rows = csv.reader(file.read_text().splitlines())
    expected = sorted(counts, key=lambda row: (-row[1], row[0]))[:100]
    assert header == ["word", "count"]
    assert [(word, int(count)) for word, count in rows] == expected

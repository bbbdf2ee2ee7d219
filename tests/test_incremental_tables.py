from collections import Counter
from datetime import datetime, timezone

import pytest

from mirqam.operators.cleaning import Cleaner
from mirqam.operators.frequencies import add_counts, sum_counts
from mirqam.plans.word_table import WordCountTable
from mirqam.sources.incremental import IncrementalTable
from tests.support import assert_rows_equal, get_physical_plan, write_parquet

WORD_COUNT_SCHEMA = "word string, count bigint"
MESSAGE_SCHEMA = (
    "message_id bigint, record_id bigint, original_abstract string, edited_at timestamp"
)


def day(day_of_month):
    return datetime(2025, 1, day_of_month, tzinfo=timezone.utc)


@pytest.fixture
def open_counts(spark, tmp_path):
    merge_args = ["word"], sum_counts, add_counts
    return lambda: IncrementalTable(spark, str(tmp_path), *merge_args, max_folders=3)


@pytest.fixture
def open_words(spark, table, tmp_path):
    corpus = table(
        [(1, "a a b"), (2, "b c")], "record_id bigint, original_abstract string"
    )
    return lambda: WordCountTable(spark, str(tmp_path), corpus, Cleaner())


def test_compaction_preserves_counts_without_rewriting_large_base(
    table, open_counts, tmp_path
):
    counts = open_counts()
    expected = Counter({f"word{n}": 1 for n in range(5000)} | {None: 1})
    counts.create(table(expected.items(), WORD_COUNT_SCHEMA))
    for version in range(1, 7):
        changes = {"word1": version, f"new{version % 2}": 1, None: 1}
        counts.append(version, table(changes.items(), WORD_COUNT_SCHEMA))
        expected.update(changes)
        assert_rows_equal(counts.read(), expected.items())
    folders = sorted(folder.name for folder in tmp_path.iterdir())
    assert folders[0] == "versions-00000000-00000000" and len(folders) <= 5


def test_read_scans_base_and_changes_once(table, open_counts):
    counts = open_counts()
    counts.create(table([("a", 1)], WORD_COUNT_SCHEMA))
    counts.append(1, table([("a", 1), ("b", 1)], WORD_COUNT_SCHEMA))
    assert get_physical_plan(counts.read()).count("FileScan") == 2


def test_replayed_and_partially_written_batches_are_ignored(
    table, open_counts, tmp_path
):
    batch = table([("a", 1)], WORD_COUNT_SCHEMA)
    open_counts().create(batch)
    write_parquet(
        tmp_path / "versions-00000001-00000001" / "part.parquet",
        [("a", 99)],
        WORD_COUNT_SCHEMA,
    )
    assert_rows_equal(open_counts().read(), [("a", 1)])
    for _ in range(2):
        open_counts().create(batch)
        open_counts().append(1, batch)
    assert_rows_equal(open_counts().read(), [("a", 2)])


def test_out_of_sequence_versions_are_rejected(table, open_counts):
    counts = open_counts()
    batch = table([("a", 1)], WORD_COUNT_SCHEMA)
    with pytest.raises(FileNotFoundError):
        counts.read()
    counts.create(batch)
    counts.append(1, batch)
    for version in (0, 3):
        with pytest.raises(ValueError, match="reset together"):
            counts.append(version, batch)


def test_superseded_folders_from_previous_run_are_listed_not_deleted(
    table, open_counts, tmp_path
):
    open_counts().create(table([("a", 0)], WORD_COUNT_SCHEMA))
    counts = open_counts()
    for version in (1, 2, 3):
        counts.replace(version, table([("a", version)], WORD_COUNT_SCHEMA))
    assert_rows_equal(counts.read(), [("a", 3)])
    assert counts.superseded_folders() == [
        f"{tmp_path}/versions-00000000-00000000",
        f"{tmp_path}/versions-00000000-00000002",
    ]


def test_word_counts_reflect_latest_record_versions_across_merges(table, open_words):
    open_words().create()
    first_batch = table(
        [(10, 1, "d", day(5)), (10, 1, "d", day(5)), (11, 3, "c e", None)],
        MESSAGE_SCHEMA,
    )
    for _ in range(2):
        open_words().merge(first_batch)
        assert_rows_equal(open_words().read(), [("b", 1), ("c", 2), ("d", 1), ("e", 1)])

    stale_update = (12, 1, "x", day(4))
    null_update = (13, 2, None, None)
    newer_update = (9, 3, "e e", day(1))
    open_words().merge(table([stale_update, null_update, newer_update], MESSAGE_SCHEMA))
    assert_rows_equal(open_words().read(), [("d", 1), ("e", 2)])


def test_interrupted_merge_is_applied_exactly_once_on_retry(
    table, open_words, monkeypatch
):
    original_append = IncrementalTable.append

    def fail_on_counts(self, version, changes):
        if self.path.endswith("counts"):
            raise OSError("stopped between the journal and the counts")
        original_append(self, version, changes)

    messages = table([(10, 1, "d", day(5))], MESSAGE_SCHEMA)
    open_words().create()
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(IncrementalTable, "append", fail_on_counts)
        open_words().merge(messages)
    assert_rows_equal(open_words().read(), [("a", 2), ("b", 2), ("c", 1)])

    open_words().merge(messages)
    assert_rows_equal(open_words().read(), [("b", 1), ("c", 1), ("d", 1)])

import math
from collections import Counter

import pytest
from pyspark.sql.functions import desc, lit

from mirqam.functions.sampling import DEFAULT_SHARES, SPLITS, assign_fold
from mirqam.operators.splits import Splitter, bounded_sample
from mirqam.plans.features import split_table
from mirqam.queries.corpus import rows_per_split, split_by_text, split_dataset
from mirqam.sources.tables import split_path
from tests.support import assert_rows_equal, read_records, collect_tuples


def assert_split_proportions(splits):
    total, counts = len(splits), Counter(splits)
    for split, share in zip(SPLITS, DEFAULT_SHARES):
        assert (
            abs(counts[split] - total * share)
            <= 5 * math.sqrt(total * share * (1 - share)) + 1
        )


def test_splits_cover_all_records_and_are_proportional_across_subsets(spark, data_dir):
    rows = sorted(collect_tuples(split_dataset(spark, data_dir)))
    records = read_records(data_dir, "abstracts")
    assert_rows_equal(
        [row[:2] for row in rows],
        [(row["record_id"], row["method"]) for row in records],
    )
    halves = [rows[: len(rows) // 2], rows[len(rows) // 2 :]]
    by_method = [
        [row for row in rows if row[1] == method] for method in {row[1] for row in rows}
    ]
    for subset in [rows, *halves, *by_method]:
        assert_split_proportions([split for _, _, split in subset])

    counts = Counter(split for _, _, split in rows)
    expected_sizes = [
        ("total", len(rows)),
        *((split, counts[split]) for split in SPLITS),
    ]
    assert_rows_equal(rows_per_split(spark, data_dir), expected_sizes)


def test_duplicate_texts_are_assigned_to_same_split(spark, data_dir):
    records = read_records(data_dir, "abstracts")
    splits = dict(collect_tuples(split_by_text(spark, data_dir)))
    assignments = {
        (row["original_abstract"] or "", splits[row["record_id"]]) for row in records
    }
    assert len(assignments) == len(dict(assignments))
    assert_split_proportions([split for _, split in assignments])


def test_split_assignment_depends_on_seed_but_not_on_other_rows(spark):
    def assign_splits(df, seed=42):
        return set(collect_tuples(Splitter(["id"], seed=seed).assign(df)))

    baseline = assign_splits(spark.range(5000, numPartitions=1))
    assert_split_proportions([split for _, split in baseline])
    assert baseline < assign_splits(
        spark.range(9000).repartition(7).orderBy(desc("id"))
    )
    assert len(baseline & assign_splits(spark.range(5000), seed=43)) < 3000


def test_folds_are_balanced_within_split(spark):
    df = (
        Splitter()
        .assign(spark.range(20_000))
        .withColumn("fold", assign_fold(["id"], 5))
    )
    fold_counts = dict(
        collect_tuples(df.filter("split = 'test'").groupBy("fold").count())
    )
    assert fold_counts == pytest.approx(dict.fromkeys(range(5), 600), rel=0.15)


def test_split_table_overwrites_all_partitions_and_keeps_empty_splits_readable(
    spark, setting, tmp_path
):
    setting("spark.sql.sources.partitionOverwriteMode", "dynamic")
    df = spark.range(100).withColumn("text", lit("x"))
    split_table(spark, df, str(tmp_path))
    splits = split_table(spark, df, str(tmp_path), Splitter(shares=(3, 0, 0)))
    assert splits.sizes == {"total": 100, "train": 100, "validation": 0, "test": 0}
    assert spark.read.parquet(split_path(str(tmp_path), "test")).columns == [
        "id",
        "text",
    ]


@pytest.mark.parametrize("shares", [(0.5, 0.5), (0, 0, 0), (1.2, -0.1, -0.1)])
def test_splitter_rejects_invalid_shares(spark, shares):
    with pytest.raises(ValueError, match="shares"):
        Splitter(shares=shares).assign(spark.range(1))


def test_bounded_sample_is_partition_independent_and_keeps_size_with_duplicate_keys(
    spark,
):
    df = spark.range(5000)
    assert bounded_sample(df, ["id"], 5000) is df
    assert_rows_equal(
        bounded_sample(df, ["id"], 40), bounded_sample(df.repartition(7), ["id"], 40)
    )
    assert bounded_sample(df, [df.id % 2], 40).count() == 40

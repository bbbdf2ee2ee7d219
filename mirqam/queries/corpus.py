"""Queries that assemble, inspect and split the corpus."""

from pyspark.sql import DataFrame, SparkSession

from mirqam.columns import (
    GENERATION_METHODS,
    HUMAN_TEXT,
    MACHINE_TEXT,
    METHOD,
    RECORD_ID,
    SPLIT,
)
from mirqam.operators.corpus import label_distribution, preview, stack_texts
from mirqam.operators.splits import Splitter, count_rows_by_split
from mirqam.plans.corpus import EXPORT_SCHEMA, merge_sources
from mirqam.plans.features import split_table
from mirqam.sources.catalog import read_table, read_texts
from mirqam.sources.csv_records import (
    BAD_VALUE,
    validate_records,
    count_by_outcome,
    split_records,
)
from mirqam.sources.scratch import create_scratch_folder


def merge_sources_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag the three source tables by method, write them as one CSV corpus and read it back."""
    sources = {
        name: read_table(spark, data_dir, f"source_{name}")
        for name in GENERATION_METHODS
    }
    merged = merge_sources(spark, sources, create_scratch_folder(spark, "merged"))
    return merged.select(
        "paper_id", "journal_id", "title", HUMAN_TEXT, MACHINE_TEXT, METHOD
    )


def csv_rejects_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid records and rejects by reason for each archived CSV export."""
    records = split_records(read_texts(spark, data_dir, "csv_exports"))
    counts = count_by_outcome(validate_records(records, EXPORT_SCHEMA), ["file_id"])
    files = read_table(spark, data_dir, "csv_exports").select("file_id", "file_name")
    # IDs are the only non-string columns in an export, so any bad value is an invalid ID.
    return (
        files.join(counts, "file_id", "left")
        .fillna(0)
        .withColumnRenamed(BAD_VALUE, "bad_id")
    )


def stack_human_ai(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the corpus to one row per text, labelled ``human`` or ``ai``."""
    texts = stack_texts(read_table(spark, data_dir, "abstracts"), [RECORD_ID, METHOD])
    return texts.select(RECORD_ID, "text", METHOD, "label")


def label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the human and machine texts in the corpus, including null texts."""
    return label_distribution(stack_human_ai(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three records with the lowest IDs, truncating values to 40 characters."""
    return preview(read_table(spark, data_dir, "abstracts"), order=RECORD_ID)


def split_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write 70/15/15 splits by record ID hash and read back each record's assignment."""
    corpus = read_table(spark, data_dir, "abstracts")
    splits = split_table(spark, corpus, create_scratch_folder(spark, "splits"))
    return splits.rows.select(RECORD_ID, METHOD, SPLIT)


def split_by_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign splits by hashing the human text, so duplicates stay in the same split."""
    corpus = read_table(spark, data_dir, "abstracts")
    return Splitter(key=[HUMAN_TEXT]).assign(corpus).select(RECORD_ID, SPLIT)


def rows_per_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records in the corpus and in each split of ``split_dataset``."""
    return count_rows_by_split(
        Splitter().assign(read_table(spark, data_dir, "abstracts"))
    )

"""Streaming jobs that ingest incoming messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from mirqam.columns import CLEANED_TEXT, HUMAN_TEXT, METHOD, RECORD_ID
from mirqam.operators.cleaning import Cleaner
from mirqam.operators.stylometry import with_style_features
from mirqam.operators.versions import (
    VERSION_COLUMNS,
    with_initial_version,
    deduplicate_messages,
    latest_versions,
    newer_of,
)
from mirqam.sources.catalog import MESSAGE_SCHEMA
from mirqam.sources.incremental import IncrementalTable
from mirqam.sources.tables import Source, load
from mirqam.streaming.folder import WatchedFolder


def ingest_files(
    spark: SparkSession,
    folder: WatchedFolder,
    output_path: str | None,
    schema: StructType | str = MESSAGE_SCHEMA,
) -> StreamingQuery:
    """Append every incoming row to a table, unchanged."""
    return folder.append(folder.read(spark, schema), output_path)


def clean_and_measure(
    spark: SparkSession,
    folder: WatchedFolder,
    output_path: str | None,
    cleaner: Cleaner = Cleaner(),
) -> StreamingQuery:
    """Deduplicate incoming messages and append their cleaned text and style features."""

    def extract_features(batch_df: DataFrame) -> DataFrame:
        cleaned_df = cleaner.with_cleaned_text(batch_df, HUMAN_TEXT)
        return with_style_features(cleaned_df, HUMAN_TEXT).drop(HUMAN_TEXT)

    messages_df = deduplicate_messages(
        folder.read(spark, MESSAGE_SCHEMA), [RECORD_ID, HUMAN_TEXT]
    )
    return folder.append_batches(messages_df, extract_features, output_path)


def corpus_table(spark: SparkSession, path: str) -> IncrementalTable:
    """Return the ``upsert_corpus`` target table, holding each record's latest version, cleaned."""
    return IncrementalTable(spark, path, [RECORD_ID], latest_versions, newer_of)


def upsert_corpus(
    spark: SparkSession,
    folder: WatchedFolder,
    corpus: Source,
    table_path: str,
    cleaner: Cleaner = Cleaner(),
) -> StreamingQuery:
    """Upsert new and corrected records into a cleaned copy of ``corpus``.

    Every stored row includes its version, so late-arriving older versions are ignored.
    """

    def clean_records(versions_df: DataFrame) -> DataFrame:
        columns = [RECORD_ID, *VERSION_COLUMNS, "journal_id", METHOD, CLEANED_TEXT]
        return cleaner.with_cleaned_text(versions_df, HUMAN_TEXT).select(*columns)

    table = corpus_table(spark, table_path)
    if table.version() is None:
        table.create(clean_records(with_initial_version(load(spark, corpus))))
    return folder.for_each_batch(
        folder.read(spark, MESSAGE_SCHEMA).drop("generated_abstract", "received_at"),
        lambda version, batch_df: table.append(
            version, clean_records(latest_versions(batch_df))
        ),
    )

"""Jobs that merge, ingest and clean a corpus."""

import logging
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, when
from pyspark.sql.types import LongType, StringType, StructField, StructType

from mirqam.columns import HUMAN_TEXT, MACHINE_TEXT, METHOD, RECORD_ID
from mirqam.operators.cleaning import Cleaner, clean_corpus
from mirqam.operators.corpus import (
    find_text_column,
    label_distribution,
    union_tagged_sources,
    preview,
    quoted,
    stack_texts,
)
from mirqam.sources.csv_exports import read_export_chunks
from mirqam.sources.csv_files import write_csv
from mirqam.sources.csv_records import ORIGIN_COLUMNS, validate_records, split_records
from mirqam.sources.filesystem import check_input_not_overwritten
from mirqam.sources.scratch import materialize, create_scratch_folder, scratch_scope
from mirqam.sources.tables import Source, load, store

EXPORT_SCHEMA = StructType(
    [
        StructField(RECORD_ID, LongType(), nullable=False),
        StructField("journal_id", LongType()),
        StructField(HUMAN_TEXT, StringType()),
        StructField(MACHINE_TEXT, StringType()),
        StructField(METHOD, StringType()),
    ]
)

logger = logging.getLogger(__name__)


class CorpusOverview(NamedTuple):
    """Schema, sample rows, labelled texts and label counts of a merged corpus."""

    schema: StructType
    sample: list[Row]
    labelled_texts: DataFrame
    label_counts: DataFrame


def merge_sources(
    spark: SparkSession, sources: Mapping[str, Source], output_folder: str
) -> DataFrame:
    """Union sources, keyed by generation method, into one CSV corpus and read it back."""
    tables = {
        method: load(spark, source, output_folder) for method, source in sources.items()
    }
    return write_csv(union_tagged_sources(tables), output_folder)


def ingest_exports(
    spark: SparkSession,
    input_folder: str,
    quarantine_path: str,
    schema: StructType | None = EXPORT_SCHEMA,
    checked_path: str | None = None,
) -> DataFrame:
    """Parse a folder of CSV files with headers into typed records and quarantine invalid ones.

    Returns the valid records with their ``file_name`` and ``record_number``. Invalid records are
    written verbatim to ``quarantine_path``, with the same two columns and a ``reason``.
    The schema is inferred if ``schema`` is None. All records are parsed and written once, as a
    table at ``checked_path`` or in scratch space, which ``select_valid_records`` then filters.
    """
    check_input_not_overwritten(spark, input_folder, quarantine_path, checked_path)
    checked_path = checked_path or create_scratch_folder(spark, "checked-records")
    with scratch_scope():
        records = split_records(read_export_chunks(spark, input_folder))
        validated_df = validate_records(
            records if schema else materialize(records, "csv"), schema
        )
        invalid_record = when(isnotnull("reason"), col("record")).alias("record")
        validated_df = store(
            validated_df.select(*ORIGIN_COLUMNS, "reason", invalid_record, "row"),
            checked_path,
        )
    store(validated_df.filter(isnotnull("reason")).drop("row"), quarantine_path)
    return select_valid_records(validated_df)


def select_valid_records(validated_df: DataFrame) -> DataFrame:
    """Return the typed columns and origin columns of the records that passed validation."""
    return validated_df.filter(isnull("reason")).select("row.*", *ORIGIN_COLUMNS)


def describe_corpus(
    spark: SparkSession,
    source: Source,
    human_col: str = HUMAN_TEXT,
    machine_col: str = MACHINE_TEXT,
) -> CorpusOverview:
    """Log a corpus's schema and three sample rows, and count its human and machine texts."""
    corpus = load(spark, source)
    sample = preview(corpus).collect()
    logger.info("schema: %s", corpus.schema.simpleString())
    for row in sample:
        logger.info("sample: %s", row.asDict())
    texts = stack_texts(corpus, [METHOD], human_col, machine_col).select(
        "text", METHOD, "label"
    )
    return CorpusOverview(corpus.schema, sample, texts, label_distribution(texts))


def prepare_corpus(
    spark: SparkSession,
    source: Source,
    output_path: str,
    cleaner: Cleaner = Cleaner(),
    text: str | None = None,
) -> DataFrame:
    """Add normalized and cleaned text columns to a CSV or Parquet corpus and write the result.

    ``text`` defaults to the first column whose name suggests an abstract or text.
    """
    corpus = load(spark, source, output_path)
    text = quoted(text or find_text_column(corpus.columns))
    return store(clean_corpus(corpus, text, cleaner), output_path)

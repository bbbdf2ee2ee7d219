"""Catalog of tables in a data directory. Each is a file or directory named ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from mirqam.sources.parallelism import repartition_scan

_TEXT_COLUMNS_DDL = "original_abstract string, generated_abstract string"

# Each message contains a full version of a new or corrected record.
MESSAGE_SCHEMA = (
    f"message_id bigint, record_id bigint, journal_id bigint, {_TEXT_COLUMNS_DDL}, method string, "
    "edited_at timestamp, received_at timestamp"
)
# Predictions logged by classifier evaluation runs.
PREDICTION_SCHEMA = (
    "run_id bigint, item_id bigint, label double, prediction double, confidence double"
)

SCHEMAS = {
    # The working corpus: one human-written and one machine-generated abstract per record.
    "abstracts": f"record_id bigint, journal_id bigint, {_TEXT_COLUMNS_DDL}, method string",
    # Source tables before merging, one per generation method.
    "source_polishing": f"paper_id bigint, journal_id bigint, {_TEXT_COLUMNS_DDL}",
    "source_title": f"paper_id bigint, journal_id bigint, title string, {_TEXT_COLUMNS_DDL}",
    "source_content": f"paper_id bigint, title string, {_TEXT_COLUMNS_DDL}",
    # Archived CSV files, one per row.
    "csv_exports": "file_id bigint, file_name string, body string",
    # Texts in any language.
    "documents": "doc_id bigint, text string",
    # Plain text lines and tab-separated word/count lines.
    "text_lines": "line string",
    "count_lines": "line string",
    "incoming_abstracts": MESSAGE_SCHEMA,
    "prediction_log": PREDICTION_SCHEMA,
    "stop_words": "word string",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a catalog table."""
    return f"{data_dir}/{name}.parquet"


def table_pattern(data_dir: str, name: str) -> str:
    """Return a glob for a catalog table, so even a single file can be a streaming source."""
    return f"{data_dir}/{{{name}.parquet}}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a catalog table with its declared schema to avoid schema inference."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_texts(
    spark: SparkSession, data_dir: str, name: str = "abstracts"
) -> DataFrame:
    """Read a catalog table and repartition it to parallelize expensive text processing."""
    return repartition_scan(read_table(spark, data_dir, name))

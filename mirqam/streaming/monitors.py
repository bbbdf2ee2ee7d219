"""Streaming jobs that maintain running aggregates in a table readable after each micro-batch.

No job uses a watermark, so late rows are always included.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count
from pyspark.sql.streaming import StreamingQuery

from mirqam.columns import HUMAN_TEXT
from mirqam.functions.expressions import utc_date
from mirqam.functions.stylometry import FORMALITY, LEXICAL_DENSITY
from mirqam.operators.cleaning import Cleaner
from mirqam.operators.corpus import stack_texts
from mirqam.operators.frequencies import add_counts, count_cleaned_words, sum_counts
from mirqam.operators.metrics import compute_confusion_counts, overall_metrics
from mirqam.operators.stylometry import measure_texts
from mirqam.operators.tfidf import (
    bucket_frequencies,
    extend_idf_table,
    hash_documents,
    build_idf_table,
)
from mirqam.operators.versions import deduplicate_messages
from mirqam.sources.catalog import MESSAGE_SCHEMA, PREDICTION_SCHEMA
from mirqam.sources.incremental import IncrementalTable
from mirqam.sources.tables import Source, load, create_small_dataframe
from mirqam.streaming.folder import WatchedFolder, discard_batch

_RUN_COLUMNS = ["run_id"]
_CONFUSION_KEY_COLUMNS = [*_RUN_COLUMNS, "label", "prediction"]


def word_count_table(spark: SparkSession, path: str) -> IncrementalTable:
    """Return the ``(word, count)`` table maintained by ``track_word_counts``."""
    return IncrementalTable(spark, path, ["word"], sum_counts, add_counts)


def track_word_counts(
    spark: SparkSession,
    folder: WatchedFolder,
    table_path: str,
    cleaner: Cleaner = Cleaner(),
) -> StreamingQuery:
    """Maintain running counts of the cleaned words in all incoming human-written texts.

    Each batch writes only its own counts, so its cost does not grow with the vocabulary.
    """
    count_words = partial(count_cleaned_words, text=HUMAN_TEXT, cleaner=cleaner)
    table = word_count_table(spark, table_path)
    table.create(create_small_dataframe(spark, [], "word string, count bigint"))
    return folder.for_each_batch(
        folder.read(spark, MESSAGE_SCHEMA).select(HUMAN_TEXT),
        lambda version, batch_df: table.append(version, count_words(batch_df)),
    )


def daily_style(messages_df: DataFrame) -> DataFrame:
    """Compute text count, mean lexical density and mean formality per UTC edit date and label.

    Texts with no words are excluded.
    """
    dated_df = messages_df.withColumn("day", utc_date("edited_at")).dropna(
        subset=["day"]
    )
    texts_df = stack_texts(dated_df, ["day"])
    return (
        measure_texts(texts_df, "text", ["day", "label"], [LEXICAL_DENSITY, FORMALITY])
        .groupBy("day", "label")
        .agg(
            count("*").alias("texts"),
            avg(LEXICAL_DENSITY).alias("mean_lexical_density"),
            avg(FORMALITY).alias("mean_formality"),
        )
    )


def track_daily_style(
    spark: SparkSession, folder: WatchedFolder, table_path: str
) -> StreamingQuery:
    """Maintain ``daily_style`` in an ``IncrementalTable``, updating a day when late rows arrive.

    The state is only two rows per calendar day, so it is retained and written in full each batch.
    """
    table = IncrementalTable(spark, table_path)
    table.create(daily_style(create_small_dataframe(spark, [], MESSAGE_SCHEMA)))

    def write_batch(version: int, batch_df: DataFrame) -> None:
        if table.expects(version):
            table.replace(version, batch_df)
        else:
            discard_batch(batch_df)

    daily_stats_df = daily_style(folder.read(spark, MESSAGE_SCHEMA))
    return folder.for_each_batch(daily_stats_df, write_batch, mode="complete")


def track_idf(
    spark: SparkSession,
    folder: WatchedFolder,
    corpus: Source,
    table_path: str,
    cleaner: Cleaner = Cleaner(),
) -> StreamingQuery:
    """Maintain the IDF table for ``corpus`` and all distinct messages in an ``IncrementalTable``.

    The corpus is read once. Each batch adds its document frequencies to the stored totals.
    """

    def compute_doc_frequencies(df: DataFrame) -> DataFrame:
        return bucket_frequencies(hash_documents(df, HUMAN_TEXT, cleaner))

    def write_batch(version: int, batch_df: DataFrame) -> None:
        if table.expects(version):
            table.replace(
                version,
                extend_idf_table(table.read(), compute_doc_frequencies(batch_df)),
            )
        else:
            discard_batch(batch_df)

    table = IncrementalTable(spark, table_path)
    if table.version() is None:
        table.create(build_idf_table(compute_doc_frequencies(load(spark, corpus))))
    messages_df = deduplicate_messages(folder.read(spark, MESSAGE_SCHEMA), [HUMAN_TEXT])
    return folder.for_each_batch(messages_df, write_batch)


class MetricsTable(IncrementalTable):
    """Accuracy and weighted F1 per classifier run, derived from stored confusion counts.

    Per-batch metrics cannot be averaged, but confusion counts are additive and need few rows per run.
    """

    def read(self) -> DataFrame:
        """Return ``(run_id, pairs, accuracy, weighted_f1)`` as of the latest completed batch."""
        return overall_metrics(super().read(), _RUN_COLUMNS)


def metrics_table(spark: SparkSession, path: str) -> MetricsTable:
    """Return the table maintained by ``track_metrics``."""
    return MetricsTable(
        spark,
        f"{path}/cells",
        _CONFUSION_KEY_COLUMNS,
        partial(sum_counts, keys=_CONFUSION_KEY_COLUMNS),
        add_counts,
    )


def track_metrics(
    spark: SparkSession, folder: WatchedFolder, table_path: str
) -> StreamingQuery:
    """Maintain cumulative accuracy and weighted F1 for each classifier run.

    Each batch writes only its own counts, so its cost does not grow with the number of runs.
    """
    table = metrics_table(spark, table_path)
    table.create(
        compute_confusion_counts(
            create_small_dataframe(spark, [], PREDICTION_SCHEMA), _RUN_COLUMNS
        )
    )
    return folder.for_each_batch(
        folder.read(spark, PREDICTION_SCHEMA).select(*_CONFUSION_KEY_COLUMNS),
        lambda version, batch_df: table.append(
            version, compute_confusion_counts(batch_df, _RUN_COLUMNS)
        ),
    )

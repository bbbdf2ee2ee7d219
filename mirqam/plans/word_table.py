"""A persisted word-frequency table that is updated incrementally as records change."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, create_map, explode, lit, when

from mirqam.columns import HUMAN_TEXT, RECORD_ID
from mirqam.operators.cleaning import Cleaner
from mirqam.operators.frequencies import add_counts, count_cleaned_words, sum_counts
from mirqam.operators.versions import (
    VERSION_COLUMNS,
    with_initial_version,
    latest_versions,
    newer_of,
    version,
)
from mirqam.sources.incremental import IncrementalTable


class WordCountTable:
    """Cleaned-word counts for a corpus, maintained incrementally from upsert messages.

    A write-ahead journal stores each applied record version with the text it replaced. A merge
    writes its journal entry first and derives the count deltas from that entry alone, so an
    interrupted merge is completed by the next one. Merges are idempotent: a replayed message is
    not newer than its record and has no effect.

    ``corpus`` and ``cleaner`` must be the same whenever a table is opened.
    """

    def __init__(
        self, spark: SparkSession, path: str, corpus: DataFrame, cleaner: Cleaner
    ):
        self._corpus = corpus.select(RECORD_ID, col(HUMAN_TEXT).alias("text"))
        self._cleaner = cleaner
        journal_path = f"{path}/journal"
        counts_path = f"{path}/counts"
        self._journal = IncrementalTable(
            spark, journal_path, [RECORD_ID], latest_versions, newer_of
        )
        self._counts = IncrementalTable(
            spark, counts_path, ["word"], _nonzero_totals, add_counts
        )

    def create(self) -> None:
        """Initialize the journal and the corpus word counts if they do not exist."""
        empty_journal = (
            with_initial_version(self._corpus)
            .withColumn("replaced", col("text"))
            .limit(0)
        )
        self._journal.create(empty_journal)
        if self._counts.version() is None:
            self._counts.create(
                count_cleaned_words(self._corpus, "text", self._cleaner)
            )

    def read(self) -> DataFrame:
        """Return the current ``(word, count)`` rows, excluding words whose count dropped to 0."""
        return self._counts.read()

    def merge(self, messages: DataFrame) -> None:
        """Apply each record's latest message if it is newer than the version already counted."""
        self._count_latest_entry()
        self._journal.append(self._journal.version() + 1, self._journal_entry(messages))
        self._count_latest_entry()

    def _journal_entry(self, messages: DataFrame) -> DataFrame:
        incoming_df = messages.select(
            RECORD_ID, col(HUMAN_TEXT).alias("text"), *VERSION_COLUMNS
        )
        applied_df = self._journal.read().select(
            RECORD_ID,
            version().alias("applied_version"),
            col("text").alias("applied_text"),
        )
        is_first_update = col("applied_version").isNull()
        previous_text = when(is_first_update, col("corpus_text")).otherwise(
            col("applied_text")
        )
        # An inner join lets Spark broadcast a small batch of IDs and avoid shuffling the corpus.
        matched_df = self._corpus.join(
            incoming_df.select(RECORD_ID).distinct(), RECORD_ID
        )
        return (
            latest_versions(incoming_df)
            .join(applied_df, RECORD_ID, "left")
            .filter(is_first_update | (version() > col("applied_version")))
            .join(
                matched_df.withColumnRenamed("text", "corpus_text"), RECORD_ID, "left"
            )
            .select(*incoming_df.columns, previous_text.alias("replaced"))
        )

    def _count_latest_entry(self) -> None:
        journal_version = self._journal.version()
        if not self._counts.expects(journal_version):
            return
        signed_texts = create_map(lit(1), "text", lit(-1), "replaced")
        texts = self._journal.latest_changes().select(
            explode(signed_texts).alias("sign", "text")
        )
        counts = count_cleaned_words(texts, "text", self._cleaner, ["sign"])
        deltas = counts.withColumn("count", col("count") * col("sign"))
        self._counts.append(journal_version, _nonzero_totals(deltas))


def _nonzero_totals(counts: DataFrame) -> DataFrame:
    return sum_counts(counts).filter(col("count") != 0)

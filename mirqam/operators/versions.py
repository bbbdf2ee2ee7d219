"""Deduplicate upsert messages and resolve the latest version of each record.

Versions are ordered by ``edited_at`` (null is oldest), and ties go to the greater ``message_id``.
Both are null for initially loaded records, so any message supersedes them.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, max_by, struct, when

from mirqam.columns import RECORD_ID

MESSAGE_ID = "message_id"
VERSION_COLUMNS = ("edited_at", MESSAGE_ID)


def version() -> Column:
    """Return a sort key that orders a record's versions from oldest to newest."""
    return struct(*VERSION_COLUMNS)


def deduplicate_messages(messages: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``message_id`` and ``columns``, deduplicated by message ID.

    Streams keep every ID in state, without a watermark, since a duplicate may arrive at any time.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(pc.unique(batch[0]), batch[0]))

    messages = messages.select(MESSAGE_ID, *columns)
    if messages.isStreaming:
        # Unlike batch queries, streams are not partially deduplicated before the shuffle, so a hot
        # key would overload one task. No Spark operator does this without a second state store.
        messages = messages.mapInArrow(deduplicate_batches, messages.schema)
    return messages.dropDuplicates([MESSAGE_ID])


def with_initial_version(corpus: DataFrame) -> DataFrame:
    """Add null version columns so that corpus records sort before every message."""
    return corpus.withColumns(
        {"edited_at": lit(None).cast("timestamp"), MESSAGE_ID: lit(None).cast("bigint")}
    )


def latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest row for each record. Map-side aggregation limits skew from hot keys."""
    payload = struct(*versions.drop(RECORD_ID).columns)
    latest_df = versions.groupBy(RECORD_ID).agg(
        max_by(payload, version()).alias("_winner")
    )
    return latest_df.select(RECORD_ID, "_winner.*").select(*versions.columns)


def newer_of(left: Column, right: Column) -> Column:
    """Return the newer of two versions of a record, each given as a struct."""
    left_version, right_version = (
        struct(*[row[name] for name in VERSION_COLUMNS]) for row in (left, right)
    )
    return when(right_version > left_version, right).otherwise(left)

"""Read externally produced CSV files.

Spark's CSV reader processes a file with multi-line cells in a single task, assumes one line ending
style per file, normalizes line breaks inside cells, and does not report why a record is invalid.
This module therefore reads the files as text chunks, which ``csv_records`` splits into records.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    last,
    lead,
    left,
    length,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    octet_length,
    replace,
    sort_array,
    struct,
    substr,
    substring_index,
    url_decode,
    when,
)

from mirqam.functions.expressions import with_pushdown_barrier
from mirqam.sources.csv_records import (
    validate_records,
    ends_in_quoted_cell,
    split_records,
)
from mirqam.sources.scratch import materialize

MAX_WHOLE_FILE_BYTES = 32 << 20

_BLOCK_COLUMNS = ["file", "block"]
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_COMPRESSED_SUFFIX_PATTERN = r"\.(?:gz|bz2|deflate|lz4|snappy|zst|zstd)$"


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file or folder with headers, inferring the schema. Raise on invalid records."""
    records_df = materialize(
        split_records(read_export_chunks(spark, path)).drop("record"), "csv"
    )
    validated_df = validate_records(records_df)
    if (
        invalid_row := validated_df.filter(col("reason").isNotNull())
        .drop("row")
        .first()
    ):
        raise ValueError(
            f"{path} has invalid records, such as {invalid_row.asDict()}; "
            "ingest it first to set them aside"
        )
    return validated_df.select("row.*")


def read_export_chunks(
    spark: SparkSession, folder: str, whole_file_bytes: int = MAX_WHOLE_FILE_BYTES
) -> DataFrame:
    """Read a folder of UTF-8 files as ``(file, file_name, first_record, body)`` chunks.

    Files up to ``whole_file_bytes`` are read as one chunk, without a shuffle. Larger or compressed
    files are read line by line, in parallel blocks, with one chunk per record. ``first_record`` is
    the index of the chunk's first record within its file. Both paths yield the same records.
    """
    file_size = col("_metadata.file_size")
    file_path = col("_metadata.file_path")
    is_small = (file_size <= whole_file_bytes) & ~file_path.rlike(
        _COMPRESSED_SUFFIX_PATTERN
    )
    has_bom = col("value").startswith(_BYTE_ORDER_MARK)
    body = when(has_bom, substr("value", lit(2))).otherwise(col("value"))
    chunks_df = (
        spark.read.text(folder, wholetext=True)
        .filter(is_small)
        .select(file_path, lit(0).cast("bigint"), body)
        .toDF("file", "first_record", "body")
    )
    lines_df = (
        spark.read.text(folder, lineSep="\n")
        .filter(~is_small)
        .select(
            file_path.alias("file"),
            file_size.alias("file_size"),
            col("_metadata.file_block_start").alias("block"),
            # Blocks are read sequentially, so these IDs are deterministic across task retries.
            monotonically_increasing_id().alias("order"),
            col("value").alias("body"),
        )
    )
    if not lines_df.isEmpty():
        chunks_df = chunks_df.unionByName(
            _assemble_records(materialize(_build_segments(lines_df), "csv-segments"))
        )
    file_name = url_decode(
        replace(substring_index("file", "/", -1), lit("+"), lit("%2B"))
    )
    return chunks_df.select(
        "file", file_name.alias("file_name"), "first_record", "body"
    )


def _build_segments(lines_df: DataFrame) -> DataFrame:
    """Concatenate each block's lines into segments, splitting at every possible record boundary.

    A task cannot know whether its block starts outside (0) or inside (1) a quoted cell, so it
    tracks both cases. For each case, a segment stores its quote states (``starts`` and ``ends``)
    and the number of records started earlier in the block (``begun``). The cases converge quickly,
    so nearly all segments are complete records.
    """
    block_window = Window.partitionBy(*_BLOCK_COLUMNS).orderBy("order")
    preceding_window = block_window.rowsBetween(Window.unboundedPreceding, -1)
    end_states = [
        ends_in_quoted_cell(col("body"), in_quotes).cast("int")
        for in_quotes in (False, True)
    ]
    lines_df = _with_start_states(
        lines_df.withColumn("ends", with_pushdown_barrier(array(*end_states))),
        block_window,
    )
    start_states = [col("starts")[case] for case in (0, 1)]
    may_start_record = (start_states[0] == 0) | (start_states[1] == 0)
    lines_df = lines_df.withColumns(
        {
            "body": concat("body", lit("\n")),
            "filled": ~col("body").isin("", "\r"),
            "ends": array(*[col("ends")[state] for state in start_states]),
        }
    )
    prior_record_counts = [
        count_if(col("filled") & (state == 0)).over(preceding_window)
        for state in start_states
    ]
    segment_id = count_if(may_start_record).over(block_window)
    return (
        lines_df.withColumns(
            {"begun": array(*prior_record_counts), "segment": segment_id}
        )
        .groupBy(*_BLOCK_COLUMNS, "file_size", "segment")
        .agg(
            *[
                min_by(name, "order").alias(name)
                for name in ("starts", "begun", "filled")
            ],
            max_by("ends", "order").alias("ends"),
            F.sum(octet_length("body")).alias("bytes"),
            _concat_ordered("order"),
        )
    )


def _assemble_records(segments_df: DataFrame) -> DataFrame:
    """Build numbered records using the resolved block states. Only partial records are shuffled."""
    case, body = col("case"), col("body")
    starts_in_quotes = col("starts")[case] == 1
    ends_in_quotes = col("ends")[case] == 1
    # The text reader does not report a trailing newline. For uncompressed files, infer it from the
    # file size. For compressed files, assume one unless the record ends inside a quoted cell.
    has_trailing_newline = when(
        col("file").rlike(_COMPRESSED_SUFFIX_PATTERN), ~ends_in_quotes
    ).otherwise(col("unread_bytes").isin(0, len(_BYTE_ORDER_MARK.encode())))
    is_unterminated = (col("segment") == col("last_segment")) & ~has_trailing_newline
    record_number = (
        col("earlier_records") + col("begun")[case] - starts_in_quotes.cast("int")
    )
    numbered_df = segments_df.join(
        _resolve_block_states(segments_df), _BLOCK_COLUMNS
    ).withColumns(
        {
            "first_record": record_number,
            "body": when(is_unterminated, left(body, length(body) - 1)).otherwise(body),
        }
    )
    complete_df = numbered_df.filter(
        ~starts_in_quotes & ~ends_in_quotes & ~body.isin("", "\n", "\r\n")
    )
    reassembled_df = numbered_df.filter(starts_in_quotes | ends_in_quotes).groupBy(
        "file", "first_record"
    )
    reassembled_df = reassembled_df.agg(_concat_ordered("block", "segment"))
    return reassembled_df.unionByName(complete_df.select(*reassembled_df.columns))


def _resolve_block_states(segments_df: DataFrame) -> DataFrame:
    """Return each block's actual start state (``case``), record offset and end-of-file metadata."""
    record_counts = [
        count_if(col("filled") & (col("starts")[case] == 0)) for case in (0, 1)
    ]
    blocks_df = segments_df.groupBy(*_BLOCK_COLUMNS, "file_size").agg(
        max_by("ends", "segment").alias("ends"),
        array(*record_counts).alias("records"),
        F.sum("bytes").alias("bytes"),
        F.max("segment").alias("segment"),
    )
    file_window = Window.partitionBy("file").orderBy("block")
    blocks_df = _with_start_states(blocks_df, file_window).withColumn(
        "case", col("starts")[0]
    )
    block_record_count = col("records")[col("case")]
    block_states_df = blocks_df.select(
        *_BLOCK_COLUMNS,
        "case",
        (F.sum(block_record_count).over(file_window) - block_record_count).alias(
            "earlier_records"
        ),
        (col("file_size") - F.sum("bytes").over(file_window)).alias("unread_bytes"),
        when(lead("block").over(file_window).isNull(), col("segment")).alias(
            "last_segment"
        ),
    )
    # Materialize so Spark knows the table is small and broadcasts it instead of shuffling segments.
    return materialize(block_states_df, "csv-blocks")


def _with_start_states(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Add ``starts``: each row's starting quote state, for window initial states 0 and 1.

    ``ends`` holds the row's end state for start states 0 and 1. Each row preserves, toggles or
    resets the state, so its start state depends only on the last reset and the toggles since.
    """
    end_if_outside = col("ends")[0]
    end_if_inside = col("ends")[1]
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    df = df.withColumn(
        "flips", count_if(end_if_outside > end_if_inside).over(preceding_window)
    )
    reset_offset = when(end_if_outside == end_if_inside, end_if_outside - col("flips"))
    df = df.withColumn("setting", last(reset_offset, True).over(preceding_window))
    start_states = [
        (coalesce("setting", lit(case)) + col("flips")) % 2 for case in (0, 1)
    ]
    return df.withColumn("starts", array(*start_states).cast("array<int>")).drop(
        "flips", "setting"
    )


def _concat_ordered(*order_columns: str) -> Column:
    sorted_bodies = sort_array(collect_list(struct(*order_columns, "body")))["body"]
    return array_join(sorted_bodies, "").alias("body")

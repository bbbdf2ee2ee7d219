"""Parse CSV text into records and validate them against a schema.

Cells are comma-delimited and records end with LF or CRLF. A quoted cell may contain commas, line
breaks and doubled quotes; an unterminated one extends to the end of the text. Backslashes are
literal, whitespace is preserved, and empty cells are null whether quoted or not.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    bool_and,
    col,
    concat,
    count_if,
    desc,
    get,
    isnull,
    lit,
    octet_length,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from mirqam.functions.expressions import any_of, with_pushdown_barrier
from mirqam.functions.text import strict_integer
from mirqam.sources.scratch import materialize

WRONG_CELL_COUNT = "wrong_cell_count"
BAD_VALUE = "bad_value"
HEADER_MISMATCH = "other_header"

# Composite key that uniquely identifies an ingested record, even when its ID is duplicated.
ORIGIN_COLUMNS = ("file_name", "record_number")

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long cells.
_QUOTED_CONTENT_PATTERN = '[^"]*+(?:""[^"]*+)*+'
_QUOTED_PART_PATTERN = f'(?:"{_QUOTED_CONTENT_PATTERN}"?+)?+'
_CELL_PATTERN = rf"{_QUOTED_PART_PATTERN}(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD_PATTERN = rf"({_CELL_PATTERN}(?:,{_CELL_PATTERN})*+)(?:\r?\n|\z)"
_CELL_AFTER_COMMA_PATTERN = f",({_QUOTED_PART_PATTERN}[^,]*+)"
_CLOSED_CELL_PATTERN = f'(?>"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^,]*+'
_CLOSED_LINE_PATTERN = rf"\A{_CLOSED_CELL_PATTERN}(?:,{_CLOSED_CELL_PATTERN})*+\z"

# Candidate types for schema inference, narrowest first. Each pattern matches values that cast
# losslessly even if they format differently when cast back. A double is exact to 15 digits.
_INFERRED_TYPES = {
    LongType(): "0",
    DoubleType(): r"-?(?=.{1,15}\z)(?:0|[1-9]\d*)(?:\.\d*[1-9]|\.0)?",
    BooleanType(): "(?i)true|false",
    TimestampType(): r"\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z|[+-]\d\d:\d\d)?)?",
}


def split_records(chunks_df: DataFrame) -> DataFrame:
    """Explode each ``body`` into one ``(record_number, record, cells)`` row per record.

    Other columns pass through and empty lines are skipped. A file's header is record 0. For chunks
    that cover only part of a file, ``first_record`` gives the starting record number.
    """
    if "first_record" not in chunks_df.columns:
        chunks_df = chunks_df.withColumn("first_record", lit(0).cast("bigint"))
    passthrough_columns = chunks_df.drop("body", "first_record").columns
    records = array_remove(regexp_extract_all("body", lit(_RECORD_PATTERN), 1), "")
    raw_cells = regexp_extract_all(
        concat(lit(","), "record"), lit(_CELL_AFTER_COMMA_PATTERN), 1
    )
    return chunks_df.select(
        "*", posexplode(records).alias("position", "record")
    ).select(
        *passthrough_columns,
        (col("first_record") + col("position")).alias("record_number"),
        "record",
        with_pushdown_barrier(transform(raw_cells, _parse_cell)).alias("cells"),
    )


def ends_in_quoted_cell(line: Column, starts_in_quotes: bool) -> Column:
    """Return whether a line ends inside a quoted cell, so its record continues on the next line."""
    normalized_line = concat(lit('"'), line) if starts_in_quotes else line
    return when(
        line.contains('"'), ~normalized_line.rlike(_CLOSED_LINE_PATTERN)
    ).otherwise(starts_in_quotes)


def validate_records(
    records_df: DataFrame, schema: StructType | None = None
) -> DataFrame:
    """Drop header rows and replace ``cells`` with a typed ``row`` and a rejection ``reason``.

    Cells map to schema fields by position. ``reason`` is null for a valid record,
    ``wrong_cell_count`` for one with too few or too many cells, and ``bad_value`` if a cell cannot
    be cast to its type or a non-nullable field is empty.

    Without a schema, column names come from the most common header and each column gets the
    narrowest lossless type (``007`` stays a string). The cells of each ``file`` then map by name,
    and files with different column names are rejected as ``other_header``. Names that are
    duplicated or collide with ``ORIGIN_COLUMNS`` are suffixed with their position.
    """
    has_header_mismatch = lit(False)
    if schema is None:
        records_df, header = _align_by_header(records_df)
        schema = _infer_schema(records_df, header)
        has_header_mismatch = isnull("cells")
    values, invalid_conditions = [], []
    for position, field in enumerate(schema):
        cell = get("cells", position)
        value = _cast_cell(cell, field.dataType)
        values.append(value.alias(field.name))
        invalid_conditions.append(
            value.isNull() & cell.isNotNull() if field.nullable else value.isNull()
        )
    reason = (
        when(has_header_mismatch, HEADER_MISMATCH)
        .when(size("cells") != len(schema), WRONG_CELL_COUNT)
        .when(any_of(invalid_conditions), BAD_VALUE)
    )
    data_df = records_df.filter(col("record_number") > 0)
    return data_df.withColumns({"row": struct(*values), "reason": reason}).drop("cells")


def count_by_outcome(validated_df: DataFrame, keys: list[str]) -> DataFrame:
    """Count the ``valid``, ``wrong_cell_count`` and ``bad_value`` records in each group."""
    reasons = (WRONG_CELL_COUNT, BAD_VALUE)
    return validated_df.groupBy(*keys).agg(
        count_if(col("reason").isNull()).alias("valid"),
        *[count_if(col("reason") == reason).alias(reason) for reason in reasons],
    )


def _align_by_header(records_df: DataFrame) -> tuple[DataFrame, list[str | None]]:
    """Reorder cells to match the most common header, and return the records and that header.

    ``cells`` is null for files whose header cannot be aligned.
    """
    headers_df = records_df.filter(col("record_number") == 0).select("file", "cells")
    top_headers = (
        headers_df.groupBy("cells").count().orderBy(desc("count"), "cells").take(2)
    )
    if not top_headers:
        raise ValueError("cannot infer a schema: no file has a header")
    header = top_headers[0]["cells"]
    if len(top_headers) == 1:
        return records_df, header
    expected_header = lit(header).cast("array<string>")
    file_header = col("header")
    other_headers_df = headers_df.withColumnRenamed("cells", "header").filter(
        file_header != expected_header
    )
    has_unique_names = None not in header and len(set(header)) == len(header)
    is_reordered = (sort_array(file_header) == sort_array(expected_header)) & lit(
        has_unique_names
    )
    reordered_cells = transform(
        expected_header,
        lambda name: col("cells")[array_position(file_header, name) - 1],
    )
    skip_reorder = file_header.isNull() | (
        is_reordered & (size("cells") != len(header))
    )
    cells = when(skip_reorder, col("cells")).when(is_reordered, reordered_cells)
    joined_df = records_df.join(
        materialize(other_headers_df, "csv-headers"), "file", "left"
    )
    return (
        joined_df.withColumn("cells", with_pushdown_barrier(cells)).drop("header"),
        header,
    )


def _infer_schema(records_df: DataFrame, header: list[str | None]) -> StructType:
    names = []
    for position, name in enumerate(header):
        name = name or f"column_{position}"
        while name.lower() in (*ORIGIN_COLUMNS, *map(str.lower, names)):
            name += f"_{position}"
        names.append(name)
    complete_df = records_df.filter(
        (col("record_number") > 0) & (size("cells") == len(names))
    )
    type_checks = complete_df.agg(
        *[_check_candidate_types(get("cells", i)) for i in range(len(names))]
    ).first()
    data_types = [
        next(
            (
                data_type
                for data_type, is_lossless in zip(_INFERRED_TYPES, column_checks)
                if is_lossless
            ),
            StringType(),
        )
        for column_checks in type_checks
    ]
    return StructType(
        [StructField(name, data_type) for name, data_type in zip(names, data_types)]
    )


def _parse_cell(written: Column) -> Column:
    content = regexp_replace(written, rf'\A"({_QUOTED_CONTENT_PATTERN})"?', "$1")
    unescaped = replace(content, lit('""'), lit('"'))
    is_non_empty = ~written.isin("", '"', '""')
    return when(
        is_non_empty, when(written.startswith('"'), unescaped).otherwise(written)
    )


def _cast_cell(cell: Column, data_type: DataType) -> Column:
    return (
        strict_integer(cell) if isinstance(data_type, IntegralType) else cell
    ).try_cast(data_type)


def _check_candidate_types(cell: Column) -> Column:
    """Check that non-null cells cast losslessly to each candidate type; null if there are none."""
    type_checks = []
    for data_type, pattern in _INFERRED_TYPES.items():
        round_tripped = when(
            octet_length(cell) < 64, _cast_cell(cell, data_type).cast("string")
        )
        is_lossless = round_tripped.isNotNull() & (
            (round_tripped == cell) | cell.rlike(rf"\A(?:{pattern})\z")
        )
        type_checks.append(bool_and(when(cell.isNotNull(), is_lossless)))
    return array(*type_checks)

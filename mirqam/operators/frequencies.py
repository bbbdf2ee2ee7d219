"""Frequency tables of words and tokens.

All counts use map-side partial aggregation, so even a very frequent word shuffles only one row
per task.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, get, split, when

from mirqam.functions.text import split_on_spaces, strict_integer, trim_whitespace
from mirqam.operators.cleaning import Cleaner


def count_words(
    rows: DataFrame, words: Column | str, group: Sequence[str] = ()
) -> DataFrame:
    """Count the words in an array column, returning ``(*group, word, count)``."""
    return (
        rows.select(*group, explode(words).alias("word"))
        .groupBy(*group, "word")
        .count()
    )


def sum_counts(counts: DataFrame, keys: Sequence[str] = ("word",)) -> DataFrame:
    """Sum partial counts by key."""
    return counts.groupBy(*keys).agg(F.sum("count").alias("count"))


def add_counts(left: Column, right: Column) -> Column:
    """Merge two structs with the same key by summing ``count``. Return null if the sum is 0."""
    total = left["count"] + right["count"]
    return when(total != 0, left.withField("count", total))


def count_space_delimited_chunks(
    rows: DataFrame, text: str, group: Sequence[str] = ()
) -> DataFrame:
    """Count the space-delimited chunks of raw text, returning ``(*group, piece, count)``.

    Splitting on spaces is cheap, and no word or token spans one. Order-independent counts can
    therefore run the expensive text processing once per distinct chunk instead of per occurrence.
    """
    return count_words(rows, split_on_spaces(text), group).withColumnRenamed(
        "word", "piece"
    )


def count_terms(
    rows: DataFrame, text: str, tokenizer: Callable[[str], Column]
) -> DataFrame:
    """Return ``(word, count)`` using a ``tokenizer`` such as ``raw_words`` or ``tokenize``."""
    chunks_df = count_space_delimited_chunks(rows, text)
    return sum_counts(
        chunks_df.select(explode(tokenizer("piece")).alias("word"), "count")
    )


def count_cleaned_words(
    rows: DataFrame, text: str, cleaner: Cleaner, group: Sequence[str] = ()
) -> DataFrame:
    """Clean raw texts and count their words, returning ``(*group, word, count)``."""
    chunks_df = cleaner.with_words(
        count_space_delimited_chunks(rows, text, group), "piece"
    )
    words_df = chunks_df.select(*group, explode("words").alias("word"), "count")
    return sum_counts(words_df, [*group, "word"])


def merge_count_lines(lines_df: DataFrame) -> DataFrame:
    """Parse ``word<TAB>count`` lines and sum the counts per word, skipping malformed lines.

    Each line is trimmed and split on its first tab; the trimmed remainder must be an integer.
    Duplicate lines are common, so each is parsed once and weighted by its frequency. Sums use
    decimals so that an oversized count cannot fail the job; totals that overflow bigint are null.
    """
    distinct_df = lines_df.groupBy("line").agg(F.count("*").alias("copies"))
    fields_df = distinct_df.select(
        split(trim_whitespace("line"), "\t", 2).alias("halves"), "copies"
    )
    count = strict_integer(trim_whitespace(get("halves", 1))).cast("decimal(38, 0)")
    subtotals_df = fields_df.select(get("halves", 0), count * col("copies")).toDF(
        "word", "count"
    )
    totals_df = sum_counts(subtotals_df).filter(col("count").isNotNull())
    return totals_df.withColumn("count", col("count").try_cast("bigint"))

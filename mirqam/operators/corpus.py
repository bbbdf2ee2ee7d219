"""Operators for assembling a corpus and reshaping it into labelled texts."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from mirqam.columns import HUMAN, HUMAN_TEXT, MACHINE, MACHINE_TEXT, METHOD
from mirqam.functions.text import truncate_text

# Column name substrings that identify text columns and the derived columns added by cleaning.
_TEXT_MARKERS = ("abstract", "text")
_DERIVED_MARKERS = ("normalized", "cleaned")


def find_text_column(columns: Sequence[str], skip_derived: bool = False) -> str:
    """Return the first column whose name contains "abstract" or "text", ignoring case.

    Falls back to the first column. With ``skip_derived``, columns added by cleaning do not match.
    """
    text_cols = [
        name
        for name in columns
        if any(marker in name.lower() for marker in _TEXT_MARKERS)
    ]
    if skip_derived:
        text_cols = [
            name
            for name in text_cols
            if not any(marker in name for marker in _DERIVED_MARKERS)
        ]
    return (text_cols or columns)[0]


def quoted(name: str) -> str:
    """Backtick-quote a column name so that dots are not parsed as nested field access."""
    return "`" + name.replace("`", "``") + "`"


def columns_except(df: DataFrame, *excluded: str) -> list[str]:
    """Return the quoted names of all columns not in ``excluded``."""
    return [quoted(name) for name in df.columns if name not in excluded]


def union_tagged_sources(
    sources: Mapping[str, DataFrame], tag_col: str = METHOD
) -> DataFrame:
    """Union all sources, tagging each row with its source's key.

    Columns are matched by name and missing ones are filled with nulls. The tag column comes last.
    """
    if not sources:
        raise ValueError("there are no sources to merge")
    tagged_dfs = [df.withColumn(tag_col, lit(name)) for name, df in sources.items()]
    merged_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        tagged_dfs,
    )
    return merged_df.select(*columns_except(merged_df, tag_col), tag_col)


def stack_texts(
    corpus_df: DataFrame,
    keep: Sequence[str] = (),
    human_col: str = HUMAN_TEXT,
    machine_col: str = MACHINE_TEXT,
) -> DataFrame:
    """Unpivot each record into two ``(*keep, label, text)`` rows in one scan, keeping nulls."""
    wide_df = corpus_df.select(*keep, quoted(human_col), quoted(machine_col)).toDF(
        *keep, HUMAN, MACHINE
    )
    return wide_df.unpivot(list(keep), [HUMAN, MACHINE], "label", "text")


def label_distribution(texts_df: DataFrame) -> DataFrame:
    """Count the rows per ``label``."""
    return texts_df.groupBy("label").count()


def filter_non_empty(df: DataFrame, column: str) -> DataFrame:
    """Drop rows where ``column`` is null or ``''``. Whitespace-only values are kept."""
    return df.filter(col(column) != "")


def preview(
    df: DataFrame, order: str | None = None, num_rows: int = 3, max_width: int = 40
) -> DataFrame:
    """Return up to ``num_rows`` rows, the first by ``order`` if given, truncating long strings."""
    if order:
        # Computing the cutoff first scans one column and lets Parquet skip most of the other data.
        cutoff = (
            df.select(order).orderBy(order).limit(num_rows).agg(F.max(order)).scalar()
        )
        df = df.filter(col(order).isNull() | (col(order) <= cutoff)).orderBy(order)
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    truncated_cols = {
        name: truncate_text(col(quoted(name)), max_width) for name in string_cols
    }
    return df.limit(num_rows).withColumns(truncated_cols)

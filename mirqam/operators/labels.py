"""Label encoding for a target column.

Values are indexed from 0 by descending frequency, with ties broken by code point. Null and unseen
values share the next available index.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    from_json,
    get,
    lit,
    nullif,
)

from mirqam.operators.ranking import (
    frequency_sort_order,
    most_frequent,
    with_running_totals,
)
from mirqam.operators.skew import join_skewed
from mirqam.sources.scratch import materialize

# Maximum number of labels to inline in the query plan; larger sets use a lookup join.
MAX_INLINE_LABELS = 1_000


@dataclass(frozen=True)
class LabelIndex:
    """Label mapping: an ordered list of values, or a ``(value, number)`` DataFrame if large."""

    values: Sequence[str] | DataFrame

    @classmethod
    def fit(
        cls, df: DataFrame, target_col: str, inline_limit: int = MAX_INLINE_LABELS
    ) -> LabelIndex:
        """Index all target values, collecting at most ``inline_limit + 1`` to the driver."""
        counts_df = _count_values(df, target_col)
        top_rows = most_frequent(counts_df, "value", inline_limit + 1).collect()
        if len(top_rows) <= inline_limit:
            return cls([row["value"] for row in top_rows])
        ranked_df = with_running_totals(
            counts_df, frequency_sort_order("value"), {"values": lit(1)}
        )
        index = (col("values_so_far") - 1).cast("double").alias("number")
        return cls(materialize(ranked_df.select("value", index), "labels"))

    def with_label(self, df: DataFrame, target_col: str) -> DataFrame:
        """Add a ``label`` column with the index of each row's target value."""
        value = col(target_col).cast("string")
        if not isinstance(self.values, DataFrame):
            return df.withColumn("label", index_of(value, self.values, "string"))
        unknown_index = lit(float(self.values.count()))
        indexed_counts_df = _count_values(df, target_col).join(
            self.values, "value", "left"
        )
        lookup_df = indexed_counts_df.select(
            "value", "count", coalesce("number", unknown_index)
        )
        lookup_df = materialize(
            lookup_df.toDF("_value", "_count", "_number"), "label-lookup"
        )
        non_null_df = join_skewed(
            df.withColumn("_value", value), lookup_df, "_value", weight="_count"
        )
        null_df = df.filter(value.isNull()).withColumn("label", unknown_index)
        non_null_df = non_null_df.withColumn("label", col("_number")).drop(
            *lookup_df.columns
        )
        return null_df.unionByName(non_null_df)


def index_labels(
    df: DataFrame,
    train_df: DataFrame,
    target_col: str,
    inline_limit: int = MAX_INLINE_LABELS,
) -> DataFrame:
    """Fit a label index on ``train_df`` and use it to add a ``label`` column to ``df``."""
    return LabelIndex.fit(train_df, target_col, inline_limit).with_label(df, target_col)


def index_of(value: Column, values: Sequence, element_type: str) -> Column:
    """Return the 0-based index of ``value`` as a double, or ``len(values)`` if it is not found."""
    position = nullif(
        array_position(_array_literal(values, element_type), value), lit(0)
    )
    return coalesce(position - 1, lit(len(values))).cast("double")


def value_at(index: Column, values: Sequence, element_type: str) -> Column:
    """Return the list element at ``index``, or null if it is out of bounds."""
    return get(_array_literal(values, element_type), index.cast("int"))


def _count_values(df: DataFrame, target_col: str) -> DataFrame:
    values_df = df.select(col(target_col).cast("string").alias("value"))
    return values_df.dropna().groupBy("value").count()


def _array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array from one JSON literal, since ``lit`` would make a JVM call per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")

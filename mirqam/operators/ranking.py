"""Rankings and running totals that avoid processing an entire group in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    inline,
    lit,
    row_number,
    spark_partition_id,
    struct,
)

from mirqam.sources.scratch import materialize


def frequency_sort_order(term_col: str) -> list[Column]:
    """Return the sort order for frequency reports: count descending, then term by code point."""
    return [desc("count"), asc(term_col)]


def most_frequent(counts_df: DataFrame, term_col: str, k: int) -> DataFrame:
    """Return the top ``k`` rows of a frequency table, most frequent first."""
    return counts_df.orderBy(*frequency_sort_order(term_col)).limit(k)


def top_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group with a 1-based ``rank``.

    Spark applies the limit within each partition before the shuffle, so even the largest group
    shuffles at most ``k`` rows per partition.
    """
    rank = row_number().over(Window.partitionBy(*group).orderBy(*order))
    return df.withColumn("rank", rank).filter(col("rank") <= k)


def with_running_totals(
    df: DataFrame,
    order: Sequence[Column],
    value_exprs: Mapping[str, Column],
    group: Sequence[str] = (),
) -> DataFrame:
    """Add a running total ``<name>_so_far`` and a group total ``<name>_total`` per expression.

    ``order`` must have no ties within a group. A plain window would sort each group in one task,
    so rows are range-partitioned into evenly sized slices and a large group can span several. Each
    slice computes local sums, then adds offsets for the same group's rows in other slices.
    """
    keyed_df = df.withColumn("_group", struct(lit(0), *group))
    partitioned_df = keyed_df.repartitionByRange(*group, *order).withColumn(
        "_slice", spark_partition_id()
    )
    # Range boundaries are randomly sampled, so materialize to give both reads the same slices.
    sliced_df = materialize(partitioned_df, "sliced").withColumns(
        {f"_{name}": expr for name, expr in value_exprs.items()}
    )
    slice_window = Window.partitionBy("_slice", "_group").orderBy(*order)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total_cols = []
    for name in value_exprs:
        running_offset, total_offset = (
            coalesce(f"_{name}_{suffix}", lit(0)) for suffix in ("before", "elsewhere")
        )
        total_cols.append(
            (F.sum(f"_{name}").over(running_window) + running_offset).alias(
                f"{name}_so_far"
            )
        )
        total_cols.append(
            (F.sum(f"_{name}").over(total_window) + total_offset).alias(f"{name}_total")
        )
    offsets_df = broadcast(_compute_slice_offsets(sliced_df, list(value_exprs)))
    return sliced_df.join(offsets_df, ["_slice", "_group"], "left").select(
        *df.columns, *total_cols
    )


def _compute_slice_offsets(sliced_df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Compute offsets for each slice's first and last group, the only ones that can span slices."""
    subtotals_df = sliced_df.groupBy("_slice", "_group").agg(
        *[F.sum(f"_{n}").alias(n) for n in names]
    )
    subtotal = struct("_group", *names)
    boundary_groups_df = (
        subtotals_df.groupBy("_slice")
        .agg(array_distinct(array(F.min(subtotal), F.max(subtotal))).alias("edges"))
        .select("_slice", inline("edges"))
    )
    total_window = Window.partitionBy("_group")
    running_window = total_window.orderBy("_slice")
    return boundary_groups_df.select(
        "_slice",
        "_group",
        *[
            (F.sum(n).over(running_window) - col(n)).alias(f"_{n}_before")
            for n in names
        ],
        *[
            (F.sum(n).over(total_window) - col(n)).alias(f"_{n}_elsewhere")
            for n in names
        ],
    )

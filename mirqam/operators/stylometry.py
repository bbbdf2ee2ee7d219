"""Stylometric feature columns and their distributions over a corpus."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    map_from_arrays,
    stddev_samp,
)

from mirqam.functions.stylometry import (
    STORED_TYPES,
    STYLE_MEASURES,
    is_noun,
    is_verb,
    style_measures,
)
from mirqam.functions.text import has_raw_word, raw_words
from mirqam.operators.frequencies import count_terms
from mirqam.operators.skew import merge_group

# Differences smaller than this are floating-point noise, not a change of style.
_SHIFT_TOLERANCE = 1e-9
# A KLL sketch of this size has a normalized rank error of at most about 0.1%.
_QUANTILE_SKETCH_SIZE = 3_000


def with_style_features(df: DataFrame, text: str) -> DataFrame:
    """Append the six style measures in their storage types: floats for ratios, ints for counts."""
    measures_df = df.withColumn("_style", style_measures(col(text).cast("string")))
    feature_cols = {
        name: col("_style")[name].cast(dtype) for name, dtype in STORED_TYPES.items()
    }
    return measures_df.withColumns(feature_cols).drop("_style")


def measure_texts(
    df: DataFrame,
    text: str,
    keep: Sequence[str],
    measures: Sequence[str] = STYLE_MEASURES,
) -> DataFrame:
    """Return the ``keep`` columns and style measures as doubles, skipping texts with no words."""
    style = style_measures(text, measures).alias("_style")
    return df.filter(has_raw_word(text)).select(*keep, style).select(*keep, "_style.*")


def tag_words(df: DataFrame, text: str) -> DataFrame:
    """Return ``(word, is_noun, is_verb, count)`` for every distinct raw word."""
    word = col("word")
    return count_terms(df, text, raw_words).select(
        word, is_noun(word).alias("is_noun"), is_verb(word).alias("is_verb"), "count"
    )


def style_profile(df: DataFrame, text: str, group: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample standard deviation, min and max per group and ``feature``."""
    values_df = _unpivot_measures(measure_texts(df, text, group), group)
    return values_df.groupBy(*group, "feature").agg(
        count("*").alias("texts"),
        avg("value").alias("mean"),
        stddev_samp("value").alias("stddev"),
        F.min("value").alias("minimum"),
        F.max("value").alias("maximum"),
    )


def style_quantiles(
    df: DataFrame,
    text: str,
    group: Sequence[str],
    percentiles: Sequence[int] = (5, 25, 50, 75, 95),
) -> DataFrame:
    """Compute the text count and approximate quantile per group, ``feature`` and ``percent``.

    Uses mergeable KLL sketches to avoid sorting or collecting a group's values. The sketches are
    merged in two stages so that no single task receives all of them.
    """
    sketches_df = (
        _unpivot_measures(measure_texts(df, text, group), group)
        .withColumn("merge_group", merge_group())
        .groupBy(*group, "feature", "merge_group")
        .agg(kll_sketch_agg_double("value", _QUANTILE_SKETCH_SIZE).alias("sketch"))
    )
    merged_sketch = kll_merge_agg_double("sketch", _QUANTILE_SKETCH_SIZE)
    probabilities = lit([percentile / 100 for percentile in percentiles])
    estimates_df = sketches_df.groupBy(*group, "feature").agg(
        kll_sketch_get_n_double(merged_sketch).alias("texts"),
        kll_sketch_get_quantile_double(merged_sketch, probabilities).alias("values"),
    )
    quantiles = explode(map_from_arrays(lit(list(percentiles)), "values"))
    exploded_df = estimates_df.select(
        *group, "feature", "texts", quantiles.alias("percent", "value")
    )
    return exploded_df.select(*group, "feature", "percent", "texts", "value")


def style_shifts(
    df: DataFrame, before_col: str, after_col: str, group: Sequence[str]
) -> DataFrame:
    """Summarize the change in style between two text columns, per group and ``feature``.

    Only rows where both texts contain at least one word count towards ``pairs``.
    """
    pairs_df = df.filter(has_raw_word(before_col) & has_raw_word(after_col)).select(
        *group,
        style_measures(before_col).alias("_before"),
        style_measures(after_col).alias("_after"),
    )
    deltas_df = pairs_df.select(*group, *map(_measure_delta, STYLE_MEASURES))
    return (
        _unpivot_measures(deltas_df, group)
        .groupBy(*group, "feature")
        .agg(
            count("*").alias("pairs"),
            count_if(col("value") > _SHIFT_TOLERANCE).alias("raised"),
            count_if(col("value") < -_SHIFT_TOLERANCE).alias("lowered"),
            avg("value").alias("mean_shift"),
        )
    )


def _measure_delta(measure: str) -> Column:
    return (col("_after")[measure] - col("_before")[measure]).alias(measure)


def _unpivot_measures(measures_df: DataFrame, group: Sequence[str]) -> DataFrame:
    return measures_df.unpivot(list(group), list(STYLE_MEASURES), "feature", "value")

"""Stylometric features computed on the raw texts."""

from pyspark.sql import DataFrame, SparkSession

from mirqam.columns import HUMAN_TEXT, MACHINE_TEXT, METHOD, RECORD_ID
from mirqam.functions.stylometry import STYLE_MEASURES
from mirqam.operators.corpus import stack_texts
from mirqam.operators.stylometry import (
    style_profile,
    style_quantiles,
    style_shifts,
    tag_words,
)
from mirqam.plans.features import add_style_features
from mirqam.sources.catalog import read_texts
from mirqam.sources.scratch import create_scratch_folder


def stylometric_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feature table and return the six style features of each record's human text."""
    corpus = read_texts(spark, data_dir)
    features = add_style_features(
        spark, corpus, create_scratch_folder(spark, "features")
    )
    return features.select(RECORD_ID, *STYLE_MEASURES)


def tag_nouns_verbs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return noun and verb flags and the frequency of each distinct raw word in human texts."""
    return tag_words(read_texts(spark, data_dir), HUMAN_TEXT)


def stylometry_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each style feature's mean, spread and range by generation method and label."""
    texts = stack_texts(read_texts(spark, data_dir), [METHOD])
    return style_profile(texts, "text", [METHOD, "label"])


def stylometry_pair_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize paired style feature differences between machine and human text by method."""
    return style_shifts(read_texts(spark, data_dir), HUMAN_TEXT, MACHINE_TEXT, [METHOD])


def approx_stylometry_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five approximate quantiles of each style feature for human and for machine text."""
    return style_quantiles(stack_texts(read_texts(spark, data_dir)), "text", ["label"])

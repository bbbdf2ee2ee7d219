"""Interpretable text quality classifier based on additive lookup tables."""

import math
import unicodedata
from collections import Counter
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, avg, broadcast, col

from mirqam.functions.sampling import DEFAULT_SEED, uniform
from mirqam.llm.additive_model import AdditiveModel, Term, fit_additive_model
from mirqam.llm.batches import map_values, sanitize_text
from mirqam.operators.splits import bounded_sample
from mirqam.sources import filesystem
from mirqam.sources.scratch import materialize, scratch_scope

MAX_TRAIN_ROWS = 50_000

# Text features, all independent of language and script.
FEATURES = (
    "log_characters",
    "character_entropy",
    "letter_share",
    "uppercase_share",
    "digit_share",
    "punctuation_share",
    "symbol_share",
    "space_share",
    "mean_word_length",
    "distinct_word_share",
    "top_word_share",
    "stuttered_word_share",
    "plain_word_share",
    "log_words_per_line",
    "distinct_line_share",
    "sentence_line_share",
)
# Sentence-ending punctuation in Latin, Arabic, Devanagari and East Asian scripts.
_SENTENCE_ENDS = (".", "!", "?", '"', "؟", "।", "。")


@dataclass(frozen=True)
class QualityModel:
    """An additive model over the ``FEATURES`` of a text."""

    tables: AdditiveModel

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is high quality. Null is scored as empty."""
        model = self.tables

        @arrow_udf("double")
        def predict_probability(features: pa.Array) -> pa.Array:
            return pa.array(model.probability(_to_feature_matrix(features)))

        return predict_probability(quality_features(text))

    def effects(self) -> dict[tuple[str, ...], float]:
        """Return the log-odds range of each feature or feature pair, in descending order."""
        effect_ranges = {
            tuple(FEATURES[index] for index in term.features): float(np.ptp(term.table))
            for term in self.tables.terms
        }
        return dict(sorted(effect_ranges.items(), key=lambda item: -item[1]))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a single JSON file."""
        terms = [
            [
                term.features,
                [edges.tolist() for edges in term.borders],
                term.table.tolist(),
            ]
            for term in self.tables.terms
        ]
        filesystem.write_json(
            spark, path, {"intercept": self.tables.intercept, "terms": terms}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        """Load a saved model."""
        payload = filesystem.read_json(spark, path)
        terms = tuple(
            Term(tuple(features), tuple(map(np.array, bin_edges)), np.array(table))
            for features, bin_edges, table in payload["terms"]
        )
        return cls(AdditiveModel(payload["intercept"], terms))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    max_train_rows: int = MAX_TRAIN_ROWS,
    max_interactions: int = 6,
    max_cycles: int = 100,
    seed: int = DEFAULT_SEED,
) -> QualityModel:
    """Fit a quality model on a seeded sample of at most ``max_train_rows`` labelled documents.

    ``labels`` maps ids to 1 (good) or 0 (bad); other labels and null ids are ignored. Multiple
    labels for an id are averaged, and duplicate documents count once. If no documents are labelled,
    every score is 0.5. Features are collected to the driver, but the text is not.
    """
    valid_labels = labels.select(
        col(doc_id).alias("id"), col(label).cast("double").alias("target")
    )
    valid_labels = valid_labels.filter(col("target").isin(0, 1))
    docs = docs.select(col(doc_id).alias("id"), col(text).alias("text"))
    targets = valid_labels.groupBy("id").agg(avg("target").alias("target"))
    with scratch_scope():
        targets = materialize(
            targets.join(docs.select("id").distinct(), "id"), "quality-labels"
        )
        sampled_targets = bounded_sample(targets, ["id"], max_train_rows, seed)
        examples = docs.join(broadcast(sampled_targets), "id").select(
            uniform(["id"], "order", seed).alias("order"),
            quality_features("text").alias("features"),
            "target",
        )
        sample = (
            examples.distinct()
            .orderBy("order", "features")
            .limit(max_train_rows)
            .toArrow()
        )
    feature_matrix = _to_feature_matrix(sample["features"])
    targets = sample["target"].to_numpy()
    return QualityModel(
        fit_additive_model(feature_matrix, targets, max_interactions, max_cycles)
    )


def quality_features(text: Column | str) -> Column:
    """Return the ``FEATURES`` of the full text as an array. All are 0 for null or empty text."""
    return map_values(sanitize_text(text), _compute_features, "array<float>")


def _compute_features(text: str) -> list[float]:
    words = text.split()
    features = (
        _character_features(text)
        | _word_features(words)
        | _line_features(text, len(words))
    )
    return [features[name] for name in FEATURES]


def _character_features(text: str) -> dict[str, float]:
    code_points, counts = np.unique(
        np.frombuffer(text.encode("utf-32-le"), "<u4"), return_counts=True
    )
    shares = counts / max(len(text), 1)
    category_shares = Counter()
    for code_point, share in zip(code_points.tolist(), shares.tolist()):
        category_shares[unicodedata.category(chr(code_point))] += share

    def sum_shares(*prefixes: str) -> float:
        return sum(
            share
            for name, share in category_shares.items()
            if name.startswith(prefixes)
        )

    return {
        "log_characters": math.log1p(len(text)),
        "character_entropy": float(-shares @ np.log2(shares)),
        "letter_share": sum_shares("L", "M"),
        "uppercase_share": sum_shares("Lu"),
        "digit_share": sum_shares("N"),
        "punctuation_share": sum_shares("P"),
        "symbol_share": sum_shares("S"),
        "space_share": sum_shares("Z", "Cc"),
    }


def _word_features(words: list[str]) -> dict[str, float]:
    counts, total = Counter(words), max(len(words), 1)
    return {
        "mean_word_length": sum(map(len, words)) / total,
        "distinct_word_share": len(counts) / total,
        "top_word_share": (max(counts.values(), default=1) - 1) / total,
        "stuttered_word_share": sum(map(eq, words, words[1:])) / total,
        "plain_word_share": sum(map(str.isalpha, words)) / total,
    }


def _line_features(text: str, word_count: int) -> dict[str, float]:
    lines = [line for line in map(str.strip, text.splitlines()) if line]
    total = max(len(lines), 1)
    return {
        "log_words_per_line": math.log1p(word_count / total),
        "distinct_line_share": len(set(lines)) / total,
        "sentence_line_share": sum(line.endswith(_SENTENCE_ENDS) for line in lines)
        / total,
    }


def _to_feature_matrix(features: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return (
        pc.list_flatten(features)
        .to_numpy()
        .astype(np.float64)
        .reshape(-1, len(FEATURES))
    )

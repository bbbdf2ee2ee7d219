"""Sampling and partitioning of training examples for reproducible model fitting."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    col,
    floor,
    posexplode,
    unwrap_udt,
    xxhash64,
)

from mirqam.columns import FEATURES
from mirqam.functions.sampling import uniform
from mirqam.models.reducers import one_reducer_per_core
from mirqam.operators.labels import LabelIndex, index_of
from mirqam.operators.splits import bounded_sample, default_key
from mirqam.operators.tfidf import as_vectors
from mirqam.sources.parallelism import coalesce_scan
from mirqam.sources.scratch import materialize

# MLlib's random forest caches 20 kB per row, and its SVM makes dozens of passes per class.
MAX_TRAIN_ROWS = 200_000

_FOREST_ROWS_PER_TASK = 1_000


@dataclass(frozen=True)
class TrainingExamples:
    """A training set of ``count`` labelled feature vectors, with its class mapping.

    Class ``i`` is named ``names[i]`` and maps to ``numbers[i]`` in the label ``index`` of the full
    training data. This equals ``i`` unless the index is too large to collect, in which case only
    classes present in these rows are included. A class index past ``names`` denotes null targets.
    """

    rows: DataFrame
    count: int
    index: LabelIndex
    names: Sequence[str]
    numbers: Sequence[int]

    @classmethod
    def draw(
        cls,
        train_df: DataFrame,
        target_col: str,
        labels: Sequence[str] | None = None,
        max_rows: int | None = MAX_TRAIN_ROWS,
    ) -> TrainingExamples:
        """Build training examples, downsampling by row hash if there are more than ``max_rows``.

        Unless ``labels`` is given, targets are indexed by frequency across all training rows.
        """
        index = LabelIndex(labels) if labels else LabelIndex.fit(train_df, target_col)
        train_df = as_vectors(train_df, FEATURES)
        key = xxhash64(*default_key(train_df), target_col, unwrap_udt(FEATURES)).alias(
            "key"
        )
        df = train_df.select(
            FEATURES, col(target_col).cast("string").alias("name"), key
        )
        count = df.count()
        if max_rows is not None and count > max_rows:
            df = _downsample(df, count, max_rows)
            count = max_rows
        if not count:
            raise ValueError("there are no rows to train on")
        df = index.with_label(df, "name")
        if not isinstance(index.values, DataFrame):
            return cls(df, count, index, index.values, range(len(index.values) + 1))
        classes = sorted(df.select("label", "name").distinct().collect())
        indices = [int(label) for label, _ in classes]
        df = df.withColumn("label", index_of(col("label"), indices, "double"))
        return cls(
            df, count, index, [name for _, name in classes if name is not None], indices
        )

    def fit(self, estimator: Estimator) -> Model:
        """Fit the estimator on these examples.

        At each level of a random forest, every task sends every reducer metadata for all features
        along with its counts. Capping reducers at the core count keeps this shuffle linear in the
        row count. The counts are integers, so aggregation order does not affect the model.
        """
        df = self.laid_out_for(estimator)
        if not isinstance(estimator, RandomForestClassifier):
            return estimator.fit(df)
        with one_reducer_per_core(df.sparkSession, self._forest_tasks()):
            return estimator.fit(df)

    def laid_out_for(self, estimator: Estimator) -> DataFrame:
        """Return features and ``label``, deterministically partitioned and sorted for a forest.

        Random forests bootstrap per partition, so even a seeded fit would otherwise depend on the
        file layout and core count. The other models only sum over rows.
        """
        if not isinstance(estimator, RandomForestClassifier):
            return coalesce_scan(self.rows.select(FEATURES, "label"))
        return self._forest_rows()

    @contextmanager
    def cached_for(self, estimators: Iterable[Estimator]) -> Iterator[None]:
        """Cache the shared random forest input in this context to avoid three shuffles per fit."""
        if not any(
            isinstance(estimator, RandomForestClassifier) for estimator in estimators
        ):
            yield
            return
        cached_df = self._forest_rows().persist()
        try:
            yield
        finally:
            cached_df.unpersist()

    def _forest_rows(self) -> DataFrame:
        partitioned = self.rows.repartition(self._forest_tasks(), "key")
        df = partitioned.sortWithinPartitions("key").select(FEATURES, "label")
        # Without this metadata, MLlib takes an extra pass to count classes and rejects a single one.
        label_metadata = {"type": "nominal", "num_vals": max(2, len(self.numbers))}
        return df.withMetadata("label", {"ml_attr": label_metadata})

    def _forest_tasks(self) -> int:
        return math.ceil(self.count / _FOREST_ROWS_PER_TASK)


def _downsample(df: DataFrame, count: int, limit: int) -> DataFrame:
    """Sample ``limit`` of ``count`` rows. Duplicates share a ``key`` and keep their proportion."""
    candidate_rate = min(1.0, (2 * limit + 100) / count)
    copies = floor(col("count") * candidate_rate + uniform(["key"], "copies")).cast(
        "int"
    )
    candidates = (
        df.groupBy("key").count().select(posexplode(array_repeat("key", copies)))
    )
    candidates = materialize(candidates.toDF("copy", "key"), "sample-candidates")
    sampled_keys = broadcast(
        bounded_sample(candidates, ["key", "copy"], limit).select("key")
    )
    deduplicated = df.join(sampled_keys, "key", "left_semi").dropDuplicates(["key"])
    return materialize(deduplicated.join(sampled_keys, "key"), "sample")

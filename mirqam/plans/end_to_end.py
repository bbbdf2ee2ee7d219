"""End-to-end pipeline from raw CSV files to three saved and evaluated models.

Each stage writes a subfolder of the output folder, then a completion marker recording its lineage.
A rerun skips stages whose marker is still valid, so it resumes where the previous run stopped,
overwrites partial output and recomputes everything downstream of an invalidated stage. Stages are
invalidated by a different stop word list or stemmer, or by any added, removed or rewritten input file.
"""

import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce
from json import JSONDecodeError

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, when
from pyspark.sql.types import StructType

from mirqam.columns import METHOD, SPLIT
from mirqam.functions.expressions import sum_or_zero
from mirqam.functions.sampling import SPLITS, TRAIN, VALIDATION
from mirqam.models.classifier import Scores, TextClassifier
from mirqam.models.concurrency import map_concurrently
from mirqam.models.estimators import ESTIMATORS
from mirqam.models.examples import MAX_TRAIN_ROWS
from mirqam.models.selection import TrainingData
from mirqam.operators.cleaning import Cleaner
from mirqam.operators.splits import TOTAL_LABEL, Splitter, count_rows_by_split
from mirqam.plans.corpus import (
    EXPORT_SCHEMA,
    ingest_exports,
    prepare_corpus,
    select_valid_records,
)
from mirqam.plans.features import add_style_features, add_tfidf_features, split_table
from mirqam.plans.statistics import report_statistics
from mirqam.plans.training import read_training_data, train_model
from mirqam.sources import filesystem
from mirqam.sources.parallelism import repartition_scan
from mirqam.sources.scratch import scratch_scope
from mirqam.sources.tables import create_small_dataframe, store

FINISHED_MARKER = "_FINISHED"
_SCORES = "validation_scores.json"
_OUTPUTS = (
    "records quarantine cleaned statistics top_words features vectors vectorizer splits models"
).split()

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class _StageRunner:
    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.folder}/{name}"

    def run(
        self,
        name: str,
        write_fn: Callable[[str], object],
        after: str | None,
        settings: str = "",
    ) -> str:
        """Call ``write_fn`` with the stage's path unless it is up to date, and return that path.

        ``after`` is the path of the upstream stage; ``settings`` captures everything else that
        affects this stage's output.
        """
        path = self.path(name)
        lineage = [self._marker(after)["id"] if after else None, settings]
        if self._marker(path).get("made_from") == lineage:
            logger.info("stage %s is already finished", name)
            return path
        logger.info("running stage %s", name)
        with scratch_scope():
            write_fn(path)
        marker = {"id": uuid.uuid4().hex, "made_from": lineage}
        filesystem.write_json(self.spark, f"{path}/{FINISHED_MARKER}", marker)
        return path

    def _marker(self, path: str) -> dict:
        try:
            return filesystem.read_json(self.spark, f"{path}/{FINISHED_MARKER}")
        except (FileNotFoundError, JSONDecodeError):
            return {}


def run_all_stages(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    cleaner: Cleaner = Cleaner(),
    schema: StructType | None = EXPORT_SCHEMA,
    text: str | None = None,
    max_train_rows: int | None = MAX_TRAIN_ROWS,
) -> DataFrame:
    """Run or resume all stages and return the row counts and validation scores of each model.

    If ``schema`` is None, the files only need a ``method`` column and the ``text`` column, which
    defaults to the first whose name suggests an abstract or text. If the train split is empty, no
    model is fitted and the scores are null.
    """
    stages = _StageRunner(spark, output_folder)
    filesystem.check_input_not_overwritten(
        spark, input_folder, *map(stages.path, _OUTPUTS)
    )
    splits_path = _prepare_data(stages, input_folder, cleaner, schema, text)
    data = read_training_data(
        spark, splits_path, stages.path("vectorizer"), METHOD, max_train_rows
    )
    record_count = _read_valid_records(stages).count()
    if not record_count:
        logger.warning(
            "no record could be read from %s; see %s, and infer the schema if the columns differ",
            input_folder,
            stages.path("quarantine"),
        )
    split_sizes = dict(count_rows_by_split(data.rows).collect())
    row_counts = [record_count, *(split_sizes[key] for key in (TOTAL_LABEL, *SPLITS))]

    def build_summary_row(kind: str) -> tuple:
        scores = (
            _validation_scores(stages, kind, data)
            if split_sizes[TRAIN]
            else Scores(None, None)
        )
        return kind, *row_counts, *scores

    return create_small_dataframe(
        spark,
        map_concurrently(spark, build_summary_row, ESTIMATORS),
        "model string, records bigint, documents bigint, train_rows bigint, "
        "validation_rows bigint, test_rows bigint, accuracy double, weighted_f1 double",
    )


def summarize_by_method(
    spark: SparkSession, output_folder: str, summary: DataFrame
) -> DataFrame:
    """Break down the row counts of a completed run's ``summary`` by model and method.

    Also returns ``predicted``, the number of validation rows the model assigns to the method, and
    ``hits``, the number of true positives among them.
    """
    stages = _StageRunner(spark, output_folder)
    documents = spark.read.parquet(stages.path("splits"))
    method = col(METHOD).cast("string")
    count_inputs = [
        _read_valid_records(stages).select(method, lit("records"), lit(False)),
        documents.select(method, SPLIT, lit(False)),
    ]
    for (kind,) in summary.dropna(subset="accuracy").select("model").collect():
        classifier = TextClassifier.load(spark, stages.path(f"models/{kind}"))
        scored_df = classifier.score_vectors(documents.filter(col(SPLIT) == VALIDATION))
        prediction = col("predicted_label")
        count_inputs.append(
            scored_df.select(prediction, lit(kind), prediction == method)
        )
    combined_df = reduce(DataFrame.union, count_inputs).toDF(METHOD, "what", "is_hit")

    def count_rows_where(condition: Column) -> Column:
        return sum_or_zero(when(condition, col("count")))

    category = col("what")
    is_model_prediction = col("what") == col("model")
    return (
        combined_df.groupBy(METHOD, "what", "is_hit")
        .count()
        .withColumn("model", explode(lit(list(ESTIMATORS))))
        .groupBy("model", METHOD)
        .agg(
            count_rows_where(category == "records").alias("records"),
            count_rows_where(category.isin(*SPLITS)).alias("documents"),
            *[
                count_rows_where(category == split).alias(f"{split}_rows")
                for split in SPLITS
            ],
            count_rows_where(is_model_prediction).alias("predicted"),
            count_rows_where(is_model_prediction & col("is_hit")).alias("hits"),
        )
    )


def _read_valid_records(stages: _StageRunner) -> DataFrame:
    return select_valid_records(stages.spark.read.parquet(stages.path("records")))


def _prepare_data(
    stages: _StageRunner,
    exports: str,
    cleaner: Cleaner,
    schema: StructType | None,
    text: str | None,
) -> str:
    """Run the stages from ingestion through splitting, and return the path of the splits."""
    spark = stages.spark
    quarantine_path, top_words_path, vectorizer_path = map(
        stages.path, ("quarantine", "top_words", "vectorizer")
    )

    def write_cleaned(path: str) -> None:
        prepare_corpus(
            spark, repartition_scan(_read_valid_records(stages)), path, cleaner, text
        )

    def write_statistics(path: str) -> None:
        store(report_statistics(spark, cleaned_path, top_words_path), path)

    def write_vectors(path: str) -> None:
        add_tfidf_features(
            spark, features_path, path, vectorizer_path, cleaner, splitter
        )

    write_records = partial(ingest_exports, spark, exports, quarantine_path, schema)
    input_digest = filesystem.listing_digest(spark, exports)
    records_path = stages.run(
        "records", write_records, after=None, settings=f"{input_digest} {schema}"
    )
    # IDs and entire records may be duplicated, and files may be redelivered under other names, so
    # the split key is the row's content plus its position in its file.
    splitter = Splitter(key=_read_valid_records(stages).drop("file_name").columns)
    cleaned_path = stages.run(
        "cleaned",
        write_cleaned,
        after=records_path,
        settings=f"{cleaner.digest()} {text}",
    )
    stages.run("statistics", write_statistics, after=cleaned_path)
    write_features = partial(add_style_features, spark, cleaned_path, text=text)
    features_path = stages.run("features", write_features, after=cleaned_path)
    vectors_path = stages.run("vectors", write_vectors, after=features_path)
    write_split_tables = partial(split_table, spark, vectors_path, splitter=splitter)
    return stages.run("splits", write_split_tables, after=vectors_path)


def _validation_scores(stages: _StageRunner, kind: str, data: TrainingData) -> Scores:
    """Run one model's training stage and return its validation scores.

    The scores are saved with the model so they are available to runs that skip the stage.
    """
    spark = stages.spark

    def train(path: str) -> None:
        scores = train_model(spark, kind, data, path).scores
        filesystem.write_json(spark, f"{path}/{_SCORES}", scores._asdict())

    model_path = stages.run(
        f"models/{kind}", train, stages.path("splits"), str(data.max_train_rows)
    )
    return Scores(**filesystem.read_json(spark, f"{model_path}/{_SCORES}"))

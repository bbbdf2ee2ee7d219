"""Convert raw documents into a weighted mix of token ids for training.

    python corpus_pipeline.py TABLES OUTPUT

``TABLES`` contains ``documents.parquet`` with ``doc_id``, ``text``, ``lang``, ``source`` and
``n_chars``. Each stage consumes the full output of the previous one. All but the last preserve
their input columns, including any extra ones, and every stage returns no rows for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from mirqam.llm.language import fit_language_model
from mirqam.llm.mixing import Mixer
from mirqam.llm.pii import redact
from mirqam.llm.queries import cyclic_weights, tokenized
from mirqam.llm.simhash import drop_near_duplicates
from mirqam.sources.catalog import table_path
from mirqam.sources.parallelism import repartition_scan
from mirqam.sources.scratch import materialize


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the labeled documents and drop the documents it rejects.

    Null texts and texts without letters are always dropped. A missing ``lang`` or id does not
    exclude a row, and duplicate rows are kept or dropped together.
    """
    docs = repartition_scan(docs)
    return docs.filter(~fit_language_model(docs).identify("text")["rejected"])


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate each SimHash group to one row with the smallest id, even if that row repeats.

    Null texts and texts without words form one group.
    """
    return drop_near_duplicates(repartition_scan(docs))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with tags and update ``n_chars``. Rows without PII are unchanged."""
    redacted = redact("text")
    length = when(redacted != col("text"), F.length(redacted)).otherwise(col("n_chars"))
    return repartition_scan(docs).withColumns({"text": redacted, "n_chars": length})


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to three times to weight the sources 1, 2, 3, 1, 2, ... by word count.

    Repeated rows keep their id. Null is a separate source, and a null text counts as zero words.
    """
    return Mixer().mix(repartition_scan(docs), cyclic_weights(docs))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as token ids, byte offsets and digests. A null text yields no tokens."""
    return tokenized(repartition_scan(docs))


STAGES = [
    ("language_id", keep_identified_languages),
    ("simhash_near_dedup", keep_one_per_group),
    ("pii_redaction", redact_personal_data),
    ("source_mixing", mix_sources),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each intermediate result as Parquet."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    *upstream_stages, (_, final_stage) = STAGES
    for name, stage in upstream_stages:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return final_stage(spark, docs, sf_dir)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into a mix of token ids."
    )
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args()
    builder = SparkSession.builder.appName("corpus-pipeline").config(
        "spark.ui.enabled", "false"
    )
    run(builder.getOrCreate(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()

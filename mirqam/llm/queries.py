"""Queries that apply the training-data operators to a directory of ``<name>.parquet`` tables.

* ``documents``: ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``
* ``labels``: ``doc_id``, ``quality``
* ``embeddings``: ``vec_id``, ``embedding``
* ``captures``: ``url``, ``fetched_at``
* ``url_list``: the rules described in ``url_filter``
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    concat_ws,
    crc32,
    element_at,
    lit,
    sha2,
    size,
    transform,
)

from mirqam.llm.embeddings import find_near_duplicate_vectors
from mirqam.llm.language import fit_language_model
from mirqam.llm.licenses import scan_licenses
from mirqam.llm.minhash import MinHasher, as_hex
from mirqam.llm.mixing import Mixer
from mirqam.llm.pieces import PieceTokenizer
from mirqam.llm.pii import BASE_KINDS, detect_pii
from mirqam.llm.quality import fit_quality_model
from mirqam.llm.simhash import find_near_duplicate_groups
from mirqam.llm.url_filter import apply_url_rules
from mirqam.operators.ranking import with_running_totals
from mirqam.sources.catalog import table_path
from mirqam.sources.parallelism import repartition_scan

MIN_QUALITY = 0.3


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a table from ``data_dir``, repartitioning it across the cores if it has few files."""
    return repartition_scan(spark.read.parquet(table_path(data_dir, name)))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality using a model trained with one of five folds held out."""
    docs = read_table(spark, data_dir)
    held_out = _assign_fold(5) == 0
    model = fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = docs.select(
        "doc_id", _held_out_flag(held_out), model.score("text").alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= MIN_QUALITY).cast("int"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained with one of four folds held out."""
    docs = read_table(spark, data_dir)
    held_out = _assign_fold(4) == 2
    model = fit_language_model(docs.filter(~held_out))
    predictions = docs.select(
        "doc_id", _held_out_flag(held_out), model.identify("text").alias("found")
    )
    return predictions.select("doc_id", "held_out", "found.*").withColumnRenamed(
        "lang", "lang_pred"
    )


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token ids and their byte offsets in the text."""
    return tokenized(read_table(spark, data_dir))


def piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return document_pieces(spark, data_dir).drop("ids", "offsets")


def tokenized(docs: DataFrame) -> DataFrame:
    """Tokenize each row, returning token ids, byte offsets and digests for auditing."""
    tokenizer = PieceTokenizer.load(docs.sparkSession)
    encoded = docs.select("doc_id", tokenizer.round_trip("text").alias("pieces"))
    ids = col("pieces.ids")
    offsets = col("pieces.offsets")
    return encoded.select(
        "doc_id",
        size(ids).cast("long").alias("n_tokens"),
        sha2(array_join(ids.cast("array<string>"), ","), 256).alias("ids_sha256"),
        sha2("pieces.decoded", 256).alias("decoded_sha256"),
        (element_at(offsets, -1) - offsets[0]).alias("aligned_bytes"),
        ids,
        offsets,
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir))
    return groups.withColumn("fingerprint", as_hex("fingerprint"))


def minhash_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's packed MinHash fingerprint."""
    fingerprint = MinHasher().fingerprint("text").alias("fingerprint")
    return read_table(spark, data_dir).select("doc_id", fingerprint)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each capture with its verdict under the URL rules in effect at fetch time."""
    captures, rules = (
        read_table(spark, data_dir, name) for name in ("captures", "url_list")
    )
    return apply_url_rules(captures, rules)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans for each document, plus counts and a digest for the base kinds."""
    doc_spans = read_table(spark, data_dir).select(
        "doc_id", detect_pii("text").alias("spans")
    )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(span_strings, ",")

    return doc_spans.select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ],
        sha2(serialize_spans(filter_by_kind(*BASE_KINDS)), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a corpus-sized data mix."""
    docs = read_table(spark, data_dir)
    plan = Mixer().plan(docs, cyclic_weights(docs))
    sampled_words = (col("size") * col("repeats")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "repeats"
    )


def cyclic_weights(docs: DataFrame) -> DataFrame:
    """Assign weights 1, 2, 3, 1, 2, ... to the sources in code point order, nulls last."""
    sources = docs.select("source").distinct()
    ranked = with_running_totals(
        sources, [asc_nulls_last("source")], {"sources": lit(1)}
    )
    return ranked.select(
        "source", ((col("sources_so_far") - 1) % 3 + 1).alias("weight")
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licenses by full-text match or declaration."""
    return scan_licenses(read_table(spark, data_dir))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count and the smallest id in its group."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def _assign_fold(num_folds: int) -> Column:
    """Assign a fold by CRC32 of the id, so other tools can reproduce it. Null ids yield null."""
    return crc32(col("doc_id").cast("string")) % num_folds


def _held_out_flag(held_out: Column) -> Column:
    """Build the ``held_out`` column. Rows with a null id are neither trained on nor flagged."""
    return coalesce(held_out, lit(False)).alias("held_out")

"""Hashed term counts and their TF-IDF weights.

Feature hashing fixes the vector size, so no vocabulary is collected and the fitted weights have the
same small size for any corpus. Vectors stay sparse throughout.
"""

import string
from collections.abc import Sequence

from pyspark.ml.feature import ElementwiseProduct, HashingTF
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_repeat,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    map_from_arrays,
    map_from_entries,
    map_zip_with,
    rtrim,
    sequence,
    size,
    split,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from mirqam.columns import FEATURES, TERM_COUNTS
from mirqam.functions.expressions import with_pushdown_barrier
from mirqam.functions.text import lower_case, null_to_empty, split_on_spaces
from mirqam.functions.vectors import (
    buckets,
    cosine,
    entries,
    inverse_document_frequency,
)
from mirqam.operators.cleaning import Cleaner
from mirqam.operators.frequencies import sum_counts
from mirqam.sources.scratch import materialize

WIDTH = 5000

# Sentinel bucket appended to every document, so its frequency equals the document count.
_DOCUMENT_COUNT_BUCKET = -1


def hash_terms(
    rows: DataFrame, terms: Column, output: str = TERM_COUNTS, width: int = WIDTH
) -> DataFrame:
    """Add a term-count vector by hashing an array of terms into buckets with MurmurHash3."""
    hashing_tf = HashingTF(inputCol="_terms", outputCol=output, numFeatures=width)
    return hashing_tf.transform(rows.withColumn("_terms", terms).drop(output)).drop(
        "_terms"
    )


def hash_cleaned_text(
    rows: DataFrame, cleaned_text: str, output: str = TERM_COUNTS, width: int = WIDTH
) -> DataFrame:
    """Add a term-count vector for cleaned text, using its lowercased words as terms."""
    return hash_terms(rows, split_on_spaces(lower_case(cleaned_text)), output, width)


def clean_and_hash(
    rows: DataFrame,
    text: str,
    cleaner: Cleaner,
    output: str = TERM_COUNTS,
    width: int = WIDTH,
) -> DataFrame:
    """Clean raw Arabic text and add its term-count vector, which is empty if no words remain."""
    cleaned_df = cleaner.with_cleaned_text(rows, text, "_cleaned")
    return hash_cleaned_text(cleaned_df, "_cleaned", output, width).drop("_cleaned")


def hash_documents(
    rows: DataFrame, text: str, cleaner: Cleaner, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Return ``keep_cols`` and term counts for *documents*: texts non-empty after cleaning."""
    documents = cleaner.with_cleaned_text(rows, text, "_cleaned").filter(
        col("_cleaned") != ""
    )
    return hash_cleaned_text(documents, "_cleaned").select(*keep_cols, TERM_COUNTS)


def hash_plain_text(rows: DataFrame, text: str, width: int = WIDTH) -> DataFrame:
    """Add a term-count vector for uncleaned text in any language.

    The text is lowercased independently of locale and split on each ASCII whitespace character.
    Empty terms are counted unless they are trailing. Null or blank text yields an empty vector.
    """
    trimmed_df = rows.withColumn(
        "_text", rtrim(null_to_empty(text), lit(string.whitespace))
    )
    tokens = split(lower_case("_text"), r"[ \t-\r]")
    terms = when(col("_text") != "", tokens).otherwise(array())
    return hash_terms(trimmed_df, terms, width=width).drop("_text")


def bucket_frequencies(vectors: DataFrame, counts_col: str = TERM_COUNTS) -> DataFrame:
    """Return the document frequency of each used bucket as ``(bucket, count)``.

    The result is the input to ``build_idf_table``. Empty vectors do not count as documents.
    """
    buckets_df = vectors.select(
        with_pushdown_barrier(buckets(counts_col)).alias("buckets")
    )
    documents = buckets_df.filter(size("buckets") > 0)
    exploded_df = documents.select(
        explode(array_append("buckets", _DOCUMENT_COUNT_BUCKET)).alias("bucket")
    )
    return exploded_df.groupBy("bucket").count()


def build_idf_table(frequencies: DataFrame, width: int = WIDTH) -> DataFrame:
    """Return ``(bucket, documents, df, idf)`` for all ``width`` buckets, including unused ones."""
    # Aggregate to one row of at most ``width + 1`` map entries, regardless of corpus size.
    aggregated_df = frequencies.agg(
        coalesce(F.max("count"), lit(0)).alias("documents"),
        map_from_entries(collect_list(struct("bucket", "count"))).alias("used"),
    )
    zero_counts = map_from_arrays(
        sequence(lit(0), lit(width - 1)), array_repeat(lit(0), width)
    )
    doc_freqs = map_zip_with(
        "used", zero_counts, lambda _, freq, zero: coalesce(freq, zero)
    )
    idf = inverse_document_frequency(col("documents"), col("df"))
    return (
        aggregated_df.select("documents", explode(doc_freqs).alias("bucket", "df"))
        .filter(col("bucket") != _DOCUMENT_COUNT_BUCKET)
        .select("bucket", "documents", "df", idf.alias("idf"))
    )


def extend_idf_table(
    idf_table: DataFrame, frequencies: DataFrame, width: int = WIDTH
) -> DataFrame:
    """Return the IDF table updated with the ``bucket_frequencies`` of additional documents."""
    doc_count_df = idf_table.filter(col("bucket") == 0).select(
        lit(_DOCUMENT_COUNT_BUCKET), "documents"
    )
    combined_df = frequencies.union(idf_table.select("bucket", "df")).union(
        doc_count_df
    )
    return build_idf_table(sum_counts(combined_df, ["bucket"]), width)


def fit_idf(
    vectors: DataFrame, counts_col: str = TERM_COUNTS, width: int = WIDTH
) -> list[float]:
    """Compute the IDF weights of all ``width`` buckets, ordered by bucket index."""
    weights = build_idf_table(bucket_frequencies(vectors, counts_col), width).select(
        "bucket", "idf"
    )
    return [idf for _, idf in sorted(weights.collect())]


def apply_idf(
    vectors: DataFrame,
    idf: Sequence[float],
    counts_col: str = TERM_COUNTS,
    output: str = FEATURES,
) -> DataFrame:
    """Replace term counts with their TF-IDF weights. Zero-weight entries are kept."""
    scaler = ElementwiseProduct(
        scalingVec=DenseVector(idf), inputCol=counts_col, outputCol=output
    )
    return scaler.transform(vectors.drop(output)).drop(counts_col)


def explode_vector_entries(
    vectors: DataFrame, vector_col: str, keep_cols: Sequence[str]
) -> DataFrame:
    """Return one ``(*keep_cols, bucket, value)`` row per stored entry of a sparse vector."""
    projected_df = vectors.select(
        *keep_cols, with_pushdown_barrier(col(vector_col)).alias(vector_col)
    )
    return projected_df.select(*keep_cols, inline(entries(vector_col)))


def as_vectors(rows: DataFrame, column: str, dense: bool = False) -> DataFrame:
    """Convert numeric arrays to MLlib vectors. Existing vectors are densified only if ``dense``."""
    if isinstance(rows.schema[column].dataType, ArrayType):
        return rows.withColumn(
            column, array_to_vector(col(column).cast("array<double>"))
        )
    if dense:
        return rows.withColumn(column, array_to_vector(vector_to_array(col(column))))
    return rows


def summarize_bucket_terms(word_counts: DataFrame, width: int = WIDTH) -> DataFrame:
    """Return ``terms``, ``occurrences``, ``top_term`` and ``top_share`` for each used bucket."""
    term_counts = sum_counts(
        word_counts.select(lower_case("word").alias("term"), "count"), ["term"]
    )
    hashed_df = hash_terms(term_counts, array("term"), width=width)
    top_entry = F.min(struct((-col("count")).alias("negated"), "term"))
    return hashed_df.groupBy(buckets(TERM_COUNTS)[0].alias("bucket")).agg(
        count("*").alias("terms"),
        F.sum("count").alias("occurrences"),
        top_entry["term"].alias("top_term"),
        (F.max("count") / F.sum("count")).alias("top_share"),
    )


def pair_similarity(
    rows: DataFrame,
    left_col: str,
    right_col: str,
    cleaner: Cleaner,
    keep_cols: Sequence[str],
) -> DataFrame:
    """Return the TF-IDF cosine similarity of two raw text columns as ``(*keep_cols, cosine)``.

    IDF weights are fitted on both columns. The two vectors stay in the same row, so only bucket
    frequencies are shuffled.
    """
    for text_col, counts_col in (
        (left_col, "left_counts"),
        (right_col, "right_counts"),
    ):
        rows = clean_and_hash(rows, text_col, cleaner, counts_col)
    pairs = materialize(
        rows.select(*keep_cols, "left_counts", "right_counts"), "vector-pairs"
    )
    stacked_df = pairs.select(
        explode(array("left_counts", "right_counts")).alias(TERM_COUNTS)
    )
    idf = fit_idf(stacked_df)
    for side in ("left", "right"):
        pairs = apply_idf(pairs, idf, f"{side}_counts", f"_{side}")
    return pairs.select(*keep_cols, cosine("_left", "_right").alias("cosine"))

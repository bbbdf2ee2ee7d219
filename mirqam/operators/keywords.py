"""Keyword extraction using TF-IDF over terms instead of hash buckets, for readable results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    get,
    inline,
    lit,
    rint,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)

from mirqam.functions.expressions import bind
from mirqam.functions.text import lower_case, split_on_spaces
from mirqam.functions.vectors import inverse_document_frequency
from mirqam.operators.corpus import filter_non_empty
from mirqam.operators.ranking import top_per_group
from mirqam.operators.skew import join_skewed
from mirqam.sources.scratch import materialize

# Compare weights to nine decimal places so that floating-point noise does not break ties.
_WEIGHT_RESOLUTION = 1e9


def top_terms(
    df: DataFrame, id_col: str, cleaned_text_col: str, k: int = 5
) -> DataFrame:
    """Return ``(id_col, rank, term, tf, weight)`` for each cleaned text's top ``k`` TF-IDF terms.

    Terms are lower-cased words. ``id_col`` must uniquely identify a row.
    """
    terms = sort_array(split_on_spaces(lower_case(cleaned_text_col)))
    documents_df = filter_non_empty(df, cleaned_text_col).select(
        id_col, bind(terms, _run_length_encode).alias("terms")
    )
    documents_df = materialize(documents_df, "term-counts")
    postings_df = documents_df.select(id_col, inline("terms"))
    doc_freqs_df = materialize(
        postings_df.groupBy("term").agg(count("*").alias("df")), "term-df"
    )

    idf = inverse_document_frequency(lit(documents_df.count()), col("df"))
    weighted_df = join_skewed(postings_df, doc_freqs_df, "term", weight="df")
    weighted_df = weighted_df.select(
        id_col, "term", "tf", (col("tf") * idf).alias("weight")
    )
    order = [rint(col("weight") * _WEIGHT_RESOLUTION).desc(), asc("term")]
    return top_per_group(weighted_df, [id_col], order, k).select(
        id_col, "rank", "term", "tf", "weight"
    )


def _run_length_encode(terms: Column) -> Column:
    """Run-length encode a sorted, non-empty array as ``(term, tf)`` structs, without a shuffle."""
    last_index = size(terms) - 1
    run_ends = F.filter(
        sequence(lit(0), last_index),
        lambda i: (i == last_index) | (terms[i] != get(terms, i + 1)),
    )

    def encode_runs(end_indices: Column) -> Column:
        return transform(
            end_indices,
            lambda end, run_index: struct(
                terms[end].alias("term"),
                (end - coalesce(get(end_indices, run_index - 1), lit(-1))).alias("tf"),
            ),
        )

    return bind(run_ends, encode_runs)

"""Arithmetic on sparse MLlib vectors without converting them to dense vectors."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    lit,
    ln,
    map_from_arrays,
    map_values,
    map_zip_with,
    reduce,
    sqrt,
    transform,
    try_divide,
    unwrap_udt,
)


def buckets(vector: Column | str) -> Column:
    """Return a sparse vector's indices in ascending order, or null for a dense vector."""
    return unwrap_udt(vector)["indices"]


def stored_values(vector: Column | str) -> Column:
    """Return a vector's stored values, in the same order as ``buckets``."""
    return unwrap_udt(vector)["values"]


def entries(vector: Column | str) -> Column:
    """Convert a sparse vector to an array of ``(bucket, value)`` structs, keeping stored zeros."""
    return arrays_zip(
        buckets(vector).alias("bucket"), stored_values(vector).alias("value")
    )


def total(values: Column) -> Column:
    """Sum a numeric array."""
    return reduce(values, lit(0.0), lambda acc, value: acc + value)


def inverse_document_frequency(num_docs: Column, doc_freq: Column) -> Column:
    """Compute the smoothed IDF weight ``ln((num_docs + 1) / (doc_freq + 1))``."""
    return ln((num_docs + 1) / (doc_freq + 1))


def cosine(left: Column | str, right: Column | str) -> Column:
    """Return the cosine similarity of two sparse vectors, or null if either is all zeros."""
    products = map_zip_with(
        _as_map(left), _as_map(right), lambda _, x, y: coalesce(x * y, lit(0.0))
    )
    norm_product = sqrt(_squared_norm(left) * _squared_norm(right))
    return try_divide(total(map_values(products)), norm_product)


def _as_map(vector: Column | str) -> Column:
    return map_from_arrays(buckets(vector), stored_values(vector))


def _squared_norm(vector: Column | str) -> Column:
    return total(transform(stored_values(vector), lambda value: value * value))

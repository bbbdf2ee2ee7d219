"""Applying Python to a column through Arrow, a bounded number of bytes at a time."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

_SLICE_LENGTH = 1 << 20
# Spark's default of 64 MB is held several times over, by the JVM and by the worker, off the heap.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def sanitize_text(text: Column | str) -> Column:
    """The text as Python can take it: null is empty, and malformed UTF-8 becomes U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def map_values(values: Column, function: Callable, result_type: str) -> Column:
    """``function`` of every value of a column of strings, bytes or arrays that has no nulls.

    Spark's batches are worked off in slices of about a million bytes or elements, so a run of
    long texts takes no more memory than a run of short ones. A value is never cut. Unless the
    session has a size for the batches themselves, it is given one of a few megabytes.
    """
    settings = SparkSession.active().conf
    if settings.get(_BATCH_BYTES_SETTING, None) is None:
        settings.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    data_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(data_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for part in _iter_slices(batch):
                yield pa.array([function(value) for value in part], arrow_type)

    apply.__name__ = getattr(function, "func", function).__name__
    return arrow_udf(apply, data_type)(values)


def _iter_slices(batch: pa.Array) -> Iterator[np.ndarray]:
    measure = pc.list_value_length if pa.types.is_list(batch.type) else pc.binary_length
    slice_of = np.cumsum(measure(batch).to_numpy(), dtype=np.int64) // _SLICE_LENGTH
    borders = [0, *(np.flatnonzero(np.diff(slice_of)) + 1).tolist(), len(batch)]
    for start, stop in zip(borders, borders[1:]):
        yield batch[start:stop].to_numpy(zero_copy_only=False)

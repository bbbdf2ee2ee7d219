"""Read pipeline stage tables from Parquet or CSV, and write them as Parquet."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mirqam.columns import SPLIT
from mirqam.functions.sampling import SPLITS
from mirqam.sources import filesystem
from mirqam.sources.csv_exports import read_csv
from mirqam.sources.parallelism import repartition_scan

# A job input: either a path or a DataFrame.
Source = str | DataFrame


def load(spark: SparkSession, source: Source, *output_paths: str | None) -> DataFrame:
    """Load a job's input. Paths are read as Parquet unless the files have a ``.csv`` extension.

    ``output_paths`` are the paths the job will overwrite; none of them may contain the input.
    """
    filesystem.check_input_not_overwritten(spark, source, *output_paths)
    if isinstance(source, DataFrame):
        return source
    if has_file_extension(spark, source, ".csv"):
        return repartition_scan(read_csv(spark, source))
    return repartition_scan(spark.read.parquet(source))


def has_file_extension(spark: SparkSession, path: str, extension: str) -> bool:
    """Return whether the first data file at ``path`` has the extension, compressed or not."""
    names = (name for name in filesystem.list_names(spark, path) if name[0] not in "._")
    return extension in next(names, path).lower()


def store(df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with a Parquet table and return a DataFrame that reads it back."""
    filesystem.overwrite_writer(df, path).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_splits(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet, partitioned by the ``split`` column, in a single pass.

    Existing output is overwritten. Splits with no rows get an empty table, so all three are always
    readable. Returns the written rows of all splits.
    """
    spark = df.sparkSession
    writer = filesystem.overwrite_writer(df, path).option(
        "partitionOverwriteMode", "static"
    )
    writer.partitionBy(SPLIT).parquet(path)
    for split in SPLITS:
        if not filesystem.exists(spark, split_path(path, split)):
            df.drop(SPLIT).limit(0).write.parquet(split_path(path, split))
    return spark.read.schema(df.schema).parquet(path)


def split_path(path: str, split: str) -> str:
    """Return the partition path that ``write_splits`` uses for ``split``."""
    return f"{path}/{SPLIT}={split}"


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame via Arrow from a few driver-side rows, such as model scores."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )

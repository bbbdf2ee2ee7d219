"""File system operations that Spark's readers and writers do not provide.

These use the Hadoop FileSystem API with the session's configuration, so they support the same
storage backends as ``spark.read``.
"""

import json
from collections.abc import Iterator
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, xxhash64


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Normalize ``path`` to a fully qualified URI."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return f"{uri.getScheme()}://{uri.getRawAuthority() or ''}{uri.getRawPath()}"


def overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer, raising if ``df`` reads from ``path``.

    Without this check, Spark would delete the input and then fail.
    """
    check_input_not_overwritten(df.sparkSession, df, path)
    return df.write.mode("overwrite")


def check_input_not_overwritten(
    spark: SparkSession, source: str | DataFrame, *output_paths: str | None
) -> None:
    """Raise if overwriting an output would delete files of the source path, glob or DataFrame."""
    if not any(output_paths):
        return
    if isinstance(source, DataFrame):
        # Concatenate the paths in the JVM to avoid one Py4J call per file.
        join = spark._jvm.org.apache.hadoop.util.StringUtils.join
        input_paths = join("\n", source._jdf.inputFiles()).split("\n")
    else:
        input_paths = [
            qualify_path(spark, match) for match in glob_paths(spark, source)
        ]
    for output_path in filter(None, output_paths):
        output_prefix = f"{qualify_path(spark, output_path).rstrip('/')}/"
        if any(f"{path}/".startswith(output_prefix) for path in input_paths):
            raise ValueError(
                f"cannot write to {output_path}: it holds the input of this job"
            )


def listing_digest(spark: SparkSession, path: str) -> str:
    """Return a digest that changes when a data file at ``path`` is added, removed or rewritten."""
    files_df = spark.read.format("binaryFile").load(path)
    return table_digest(files_df.select("path", "length", "modificationTime"))


def table_digest(df: DataFrame) -> str:
    """Return an order-independent digest of the rows in ``df``."""
    row_count, hash_sum = df.agg(
        count("*"), F.sum(xxhash64("*").cast("decimal(38, 0)"))
    ).first()
    return f"{row_count}:{hash_sum}"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def write_json(spark: SparkSession, path: str, value: object) -> None:
    """Write a small JSON file, overwriting any existing file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path)) as file:
        file.write(json.dumps(value, ensure_ascii=False).encode())


def read_json(spark: SparkSession, path: str) -> dict:
    """Read a small JSON file."""
    return json.loads(read_bytes(spark, path))


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file as bytes."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    with closing(fs.open(hadoop_path)) as file:
        return bytes(file.readAllBytes())


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of the files under ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern. Intended for a small number of matches."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def list_names(spark: SparkSession, path: str) -> Iterator[str]:
    """Lazily yield the entry names in a folder. If ``path`` is a file, yield its name."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return
    statuses = fs.listStatusIterator(hadoop_path)
    while statuses.hasNext():
        yield statuses.next().getPath().getName()

"""Read lines from plain text files and write tab-separated word counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws

from mirqam.sources.filesystem import check_input_not_overwritten
from mirqam.sources.parallelism import repartition_scan
from mirqam.sources.scratch import materialize
from mirqam.sources.tables import Source, has_file_extension


def read_lines(
    spark: SparkSession, source: Source, *output_paths: str | None
) -> DataFrame:
    """Read text files, or the first column of a table, into a single ``line`` column.

    ``output_paths`` are the paths the job will overwrite; none of them may contain the input.
    """
    check_input_not_overwritten(spark, source, *output_paths)
    if isinstance(source, DataFrame):
        df = source
    elif has_file_extension(spark, source, ".parquet"):
        df = repartition_scan(spark.read.parquet(source))
    else:
        df = repartition_scan(spark.read.text(source))
    return df.select(df[0].alias("line"))


def write_count_lines(counts_df: DataFrame, path: str) -> DataFrame:
    """Write ``(word, count)`` rows as tab-separated lines, overwriting existing output.

    Returns the materialized counts. They are not parsed back from the output, because Spark's text
    reader would treat a leading U+FEFF in a file's first word as a byte order mark.
    """
    check_input_not_overwritten(counts_df.sparkSession, counts_df, path)
    counts_df = materialize(counts_df, "word-counts")
    lines_df = counts_df.select(concat_ws("\t", "word", col("count").cast("string")))
    lines_df.write.mode("overwrite").text(path)
    return counts_df

"""The watched-folder source and the sinks used by the streaming jobs."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from mirqam.sources import filesystem
from mirqam.sources.scratch import materialize, scratch_scope

BYTES_PER_BATCH = 64 << 30
# Partition column for tables written one micro-batch at a time.
BATCH_COLUMN = "batch"

# By default Spark ignores files over a week older than the newest, even if they just arrived.
_MAX_FILE_AGE = "36500d"

# Use the RocksDB state store unless the session overrides it: deduplication state outgrows the
# executor heap, where Spark keeps state by default.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class WatchedFolder:
    """A landing folder for Parquet files, with the streaming settings of one job.

    Attributes:
        path: folder path or glob pattern.
        checkpoint: checkpoint location; must be unique to each job.
        drain: process the available files and stop, instead of running indefinitely.
        files_per_batch: maximum files per batch; if None, ``bytes_per_batch`` applies.
        interval: trigger interval, such as ``"1 minute"``.
        partitions: number of partitions per batch; useful when the input is a few large files.
        bytes_per_batch: soft limit on bytes per batch; a backlog is split across several batches.
    """

    path: str
    checkpoint: str
    drain: bool = False
    files_per_batch: int | None = None
    interval: str = "0 seconds"
    partitions: int | None = None
    bytes_per_batch: int = BYTES_PER_BATCH

    def read(self, spark: SparkSession, schema: StructType | str) -> DataFrame:
        """Return a streaming DataFrame of incoming rows."""
        reader = spark.readStream.schema(schema).option("maxFileAge", _MAX_FILE_AGE)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        else:
            reader = reader.option("maxBytesPerTrigger", self.bytes_per_batch)
        stream_df = reader.parquet(self.path)
        return stream_df.repartition(self.partitions) if self.partitions else stream_df

    def append(self, stream_df: DataFrame, output_path: str | None) -> StreamingQuery:
        """Append rows to a Parquet table exactly once, or to the console if no path is given."""
        if output_path is None:
            writer = stream_df.writeStream.format("console")
        else:
            writer = stream_df.writeStream.format("parquet").option("path", output_path)
        return self._start(stream_df.sparkSession, writer)

    def append_batches(
        self,
        stream_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        output_path: str | None,
    ) -> StreamingQuery:
        """Like ``append``, but first apply ``transform``, which may use batch operations like joins.

        Each batch is written to partition ``batch=<version>``. Replays skip committed partitions.
        """

        def write_batch(batch_version: int, batch_df: DataFrame) -> None:
            def is_committed(version: int) -> bool:
                marker = f"{output_path}/{BATCH_COLUMN}={version}/_SUCCESS"
                return filesystem.exists(batch_df.sparkSession, marker)

            if output_path is None:
                materialize(transform(batch_df), "console").show()
            elif is_committed(batch_version + 1):
                raise ValueError(
                    f"{output_path} and its checkpoint must be kept or reset together"
                )
            elif is_committed(batch_version):
                discard_batch(batch_df)
            else:
                transform(batch_df).write.mode("overwrite").parquet(
                    f"{output_path}/{BATCH_COLUMN}={batch_version}"
                )

        return self.for_each_batch(stream_df, write_batch)

    def for_each_batch(
        self,
        stream_df: DataFrame,
        write_batch: Callable[[int, DataFrame], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Call ``write_batch`` with each micro-batch's 1-based table version and DataFrame.

        After a failure, the last batch is replayed with the same version.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                write_batch(batch_id + 1, batch_df)

        return self._start(
            stream_df.sparkSession,
            stream_df.writeStream.foreachBatch(process_batch).outputMode(mode),
        )

    def _start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"availableNow": True} if self.drain else {"processingTime": self.interval}
        )
        with _temporary_conf_defaults(spark, _STATE_STORE_DEFAULTS):
            return (
                writer.trigger(**trigger)
                .option("checkpointLocation", self.checkpoint)
                .start()
            )


def discard_batch(batch_df: DataFrame) -> None:
    """Write a replayed batch to the no-op sink, as stateful queries must consume every batch."""
    batch_df.write.format("noop").mode("append").save()


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, defaults: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` to session config keys that are not set.

    A query copies the session config when it starts, so the keys can be unset right afterwards.
    """
    missing_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)

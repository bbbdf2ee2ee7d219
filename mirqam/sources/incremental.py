"""A merge-on-read Parquet table that applies versioned batches of changes exactly once.

Rewriting a large table for every small batch would not scale, so each batch is written to its own
folder and readers merge the folders by key. A folder is named after its version range and is only
visible once Spark writes its ``_SUCCESS`` marker, which makes commits atomic and replays
idempotent. Concurrent writers are not supported.
"""

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    inline,
    struct,
    when,
)

from mirqam.sources import filesystem

MAX_FOLDERS = 16

_SUCCESS_MARKER_PATTERN = re.compile(r"/versions-(\d+)-(\d+)/_SUCCESS$")


class _VersionRange(NamedTuple):
    first: int
    last: int


class IncrementalTable:
    """A keyed table at ``path``, where version 0 is the initial snapshot.

    ``merge`` reduces rows to one per ``key``, for example by summing counts or keeping the latest
    row. Its result must not depend on how often it is applied or how the rows are batched.
    ``combine`` does the same for two rows passed as structs, and returns null to delete both.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        merge: Callable[[DataFrame], DataFrame] = lambda df: df,
        combine: Callable[[Column, Column], Column] = lambda stored, change: change,
        max_folders: int = MAX_FOLDERS,
    ):
        self.spark = spark
        self.path = path
        self._key = list(key)
        self._merge = merge
        self._combine = combine
        self._max_folders = max_folders
        self._written: set[_VersionRange] = set()

    def version(self) -> int | None:
        """Return the latest committed version, or None if nothing has been written."""
        spans = self._current_spans()
        return spans[-1].last if spans else None

    def read(self) -> DataFrame:
        """Read the table as of its latest committed version."""
        spans = self._current_spans()
        if not spans:
            raise FileNotFoundError(f"no complete table at {self.path}")
        return self._merged(spans)

    def latest_changes(self) -> DataFrame:
        """Return the rows written in the latest version."""
        latest_version = self.version()
        return self.spark.read.parquet(
            self._folder(_VersionRange(latest_version, latest_version))
        )

    def create(self, df: DataFrame) -> None:
        """Write the initial snapshot if the table does not exist."""
        if self.version() is None:
            self._write(_VersionRange(0, 0), df)

    def append(self, version: int, changes_df: DataFrame) -> None:
        """Commit the next version's changes (one row per key). No-op if already committed."""
        if self.expects(version):
            self._remove_superseded()
            self._compact()
            self._write(_VersionRange(version, version), changes_df)

    def replace(self, version: int, df: DataFrame) -> None:
        """Commit ``df`` as a full snapshot at the next version. No-op if already committed."""
        if self.expects(version):
            self._remove_superseded()
            self._write(_VersionRange(0, version), df)

    def expects(self, version: int) -> bool:
        """Return True for the next version, False for a replay of the latest, or else raise."""
        latest_version = self.version()
        if latest_version is None or version not in (
            latest_version,
            latest_version + 1,
        ):
            raise ValueError(
                f"{self.path} is at version {latest_version} and cannot take version {version}; "
                "a table and its stream's checkpoint must be kept or reset together"
            )
        return version > latest_version

    def superseded_folders(self) -> list[str]:
        """List folders that readers no longer need. Those from earlier runs need manual cleanup."""
        superseded_spans = set(self._complete_spans()) - set(self._current_spans())
        return [self._folder(span) for span in sorted(superseded_spans)]

    def _folder(self, span: _VersionRange) -> str:
        return f"{self.path}/versions-{span.first:08d}-{span.last:08d}"

    def _write(self, span: _VersionRange, df: DataFrame) -> None:
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.mode("overwrite").parquet(self._folder(span))
        self._written.add(span)

    def _complete_spans(self) -> list[_VersionRange]:
        markers = filesystem.glob_paths(self.spark, f"{self.path}/versions-*/_SUCCESS")
        return [
            _VersionRange(*map(int, match.groups()))
            for match in map(_SUCCESS_MARKER_PATTERN.search, markers)
            if match
        ]

    def _current_spans(self) -> list[_VersionRange]:
        """Return the fewest version ranges that cover every version exactly once, oldest first."""
        widest_by_start = {span.first: span for span in sorted(self._complete_spans())}
        spans, next_version = [], 0
        while next_version in widest_by_start:
            spans.append(widest_by_start[next_version])
            next_version = spans[-1].last + 1
        return spans

    def _merged(self, spans: Sequence[_VersionRange]) -> DataFrame:
        """Join the merged changes to the oldest, largest folder, scanning it only once."""
        base_df = self.spark.read.parquet(self._folder(spans[0]))
        if len(spans) == 1:
            return base_df
        changes_df = self.spark.read.schema(base_df.schema).parquet(
            *map(self._folder, spans[1:])
        )
        stored, change = col("stored"), col("change")
        left_df = base_df.select(struct("*").alias("stored"))
        right_df = self._merge(changes_df).select(
            struct(*base_df.columns).alias("change")
        )
        joined_df = left_df.join(
            right_df, [stored[k].eqNullSafe(change[k]) for k in self._key], "outer"
        )
        is_matched = stored.isNotNull() & change.isNotNull()
        merged_row = when(is_matched, self._combine(stored, change)).otherwise(
            coalesce(stored, change)
        )
        return joined_df.select(inline(array_compact(array(merged_row))))

    def _compact(self) -> None:
        """Compact the newest folders into one, skipping older folders that are much larger."""
        spans = self._current_spans()
        if len(spans) < self._max_folders:
            return
        sizes = {
            span: filesystem.size_in_bytes(self.spark, self._folder(span))
            for span in spans
        }
        spans, spans_to_compact = spans[:-2], spans[-2:]
        while spans and sizes[spans[-1]] <= 2 * sum(
            sizes[span] for span in spans_to_compact
        ):
            spans_to_compact.insert(0, spans.pop())
        self._write(
            _VersionRange(spans_to_compact[0].first, spans_to_compact[-1].last),
            self._merged(spans_to_compact),
        )

    def _remove_superseded(self) -> None:
        """Delete superseded folders written by this instance.

        Deletion is deferred by one batch to give in-flight readers time to finish.
        """
        for span in self._written - set(self._current_spans()):
            fs, hadoop_path = filesystem.resolve_hadoop_path(
                self.spark, self._folder(span)
            )
            fs.delete(hadoop_path, True)
            self._written.remove(span)

"""Scratch storage for intermediate tables, located under ``spark.checkpoint.dir``.

That folder is shared across the cluster, so its data survives executor loss. Every scratch folder
has a unique name, and only folders created by this module are ever deleted.
"""

import atexit
import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from mirqam.sources import filesystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

logger = logging.getLogger(__name__)

_Folders = list[tuple[JavaObject, JavaObject]]
_exit_cleanup_folders: _Folders = []
_current_scope: ContextVar[_Folders] = ContextVar("scratch_scope")


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder that is deleted when its ``scratch_scope`` or the program exits."""
    path = f"{_shared_folder(spark).rstrip('/')}/mirqam-{label}-{uuid.uuid4().hex}"
    fs, hadoop_path = filesystem.resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    _current_scope.get(_exit_cleanup_folders).append((fs, hadoop_path))
    return path


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a scratch table and return a DataFrame that reads it back.

    Use for expensive results that are read more than once. Unlike caching, this uses no executor
    memory, survives executor loss and gives the optimizer accurate size statistics.
    """
    path = f"{create_scratch_folder(df.sparkSession, label)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete this scope's scratch folders on exit, invalidating any DataFrames that read them."""
    folders: _Folders = []
    token = _current_scope.set(folders)
    try:
        yield
    finally:
        _current_scope.reset(token)
        _delete_folders(folders)


@atexit.register
def _cleanup_at_exit() -> None:
    _delete_folders(_exit_cleanup_folders)


def _delete_folders(folders: _Folders) -> None:
    try:
        for fs, hadoop_path in folders:
            fs.delete(hadoop_path, True)
    except (Py4JError, OSError) as error:
        logger.warning("scratch folders were left behind: %s", error)


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return f"file://{tempfile.gettempdir()}"

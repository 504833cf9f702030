"""Shared storage utilities: scratch folders, Parquet tables and a JSON commit log.

Paths go through Hadoop's file system layer, so they may be local, HDFS or object-store URIs.
"""

from __future__ import annotations

import json
import os
from bisect import bisect_left
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from revloom.session import run_concurrently

LOCAL_SCRATCH_DIR = "REVLOOM_LOCAL_SCRATCH_DIR"

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def full_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI that Spark resolves ``path`` to, for use outside Spark."""
    filesystem, hadoop_path = _get_fs_and_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toUri().toASCIIString()


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a folder."""
    filesystem, hadoop_path = _get_fs_and_path(spark, path)
    return filesystem.isDirectory(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names directly inside ``folder``, or an empty list if it does not exist."""
    filesystem, hadoop_path = _get_fs_and_path(spark, folder)
    if not filesystem.exists(hadoop_path):
        return []
    return sorted(
        entry.getPath().getName() for entry in filesystem.listStatus(hadoop_path)
    )


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    """Copy ``source`` to the file ``target``, overwriting it if it exists."""
    if is_folder(spark, target):
        raise IsADirectoryError(target)
    copy = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").copy
    path_args = *_get_fs_and_path(spark, source), *_get_fs_and_path(spark, target)
    copy(*path_args, False, True, spark._jsc.hadoopConfiguration())


class ManagedFolder:
    """A uniquely named folder. These are the only folders the library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str = "") -> None:
        self.name = f"{prefix}{uuid4().hex}"
        self.path = f"{parent.rstrip('/')}/{self.name}"
        self._filesystem, self._location = _get_fs_and_path(spark, self.path)

    def make_until_exit(self) -> None:
        """Create the folder and register it for deletion on application exit."""
        self._filesystem.mkdirs(self._location)
        self._filesystem.deleteOnExit(self._location)

    def remove(self) -> None:
        self._filesystem.delete(self._location, True)
        self._filesystem.cancelDeleteOnExit(self._location)


def _checkpoint_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return os.environ.get(LOCAL_SCRATCH_DIR) or spark.conf.get(
        "spark.sql.warehouse.dir"
    )


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Make a new folder under ``spark.checkpoint.dir``.

    It is removed when the enclosing :func:`temporary_scratch` or else the application ends. A local
    session without that setting uses ``$REVLOOM_LOCAL_SCRATCH_DIR`` or Spark's warehouse folder.
    """
    folder = ManagedFolder(spark, _checkpoint_root(spark), f"{label}-")
    folder.make_until_exit()
    if cleanup := _cleanup_stack.get():
        cleanup.callback(folder.remove)
    return folder.path


@contextmanager
def temporary_scratch() -> Iterator[None]:
    """On exit, delete the scratch folders created in the block, including :func:`pin` output."""
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup_stack.reset, _cleanup_stack.set(cleanup))
        yield


def store(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``rows`` and read it back."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write independent tables concurrently to ``<folder>/<name>.parquet`` and read them back."""
    spark = next(iter(tables.values())).sparkSession
    writes = {
        name: partial(store, df, f"{folder}/{name}.parquet")
        for name, df in tables.items()
    }
    return run_concurrently(spark, writes)


def pin(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to shared storage, so they are computed once and survive executor loss."""
    return store(rows, f"{create_scratch_folder(rows.sparkSession, 'pinned')}/rows")


class Journal:
    """A single-writer log of sequentially numbered JSON files. Appends are atomic."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder

    def __len__(self) -> int:
        """Count records by exponential search. Numbering has no gaps, so no listing is needed."""
        upper_bound = 1
        while not self._lacks(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=self._lacks
        )

    def _lacks(self, sequence_number: int) -> bool:
        filesystem, hadoop_path = _get_fs_and_path(
            self._spark, self._path(sequence_number)
        )
        return not filesystem.exists(hadoop_path)

    def _path(self, sequence_number: int) -> str:
        return f"{self._folder}/{sequence_number:010d}.json"

    def latest(self) -> dict | None:
        """Return the latest record, or None if the journal is empty."""
        record_count = len(self)
        if not record_count:
            return None
        filesystem, hadoop_path = _get_fs_and_path(
            self._spark, self._path(record_count)
        )
        stream = filesystem.open(hadoop_path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def append(self, record: dict) -> None:
        """Write ``record`` to a temporary file, then rename it to the next sequence number."""
        filesystem, temp_path = _get_fs_and_path(
            self._spark, f"{self._folder}/{uuid4().hex}.draft"
        )
        stream = filesystem.create(temp_path)
        try:
            stream.write(json.dumps(record).encode())
        finally:
            stream.close()
        _, final_path = _get_fs_and_path(self._spark, self._path(len(self) + 1))
        if not filesystem.rename(temp_path, final_path):
            raise OSError(
                f"Could not publish {final_path}; is another job writing there?"
            )

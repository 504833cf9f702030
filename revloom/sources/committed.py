"""Parquet tables with atomic commits, so interrupted writes are never visible to readers.

Overwriting a directory in place would leave partial output if the job failed. Instead, each write
goes to a new directory and becomes visible only once a journal entry adds it to the table.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from revloom.operators.skew import join_dimension
from revloom.sources.key_ranges import find_files_for_keys, write_range_partitioned
from revloom.sources.storage import Journal, ManagedFolder, list_folder, pin

RETAINED_VERSIONS_CONF = "spark.revloom.keptVersions"


class TransactionalTable:
    """A single-writer table with atomic appends and overwrites.

    Streaming writers pass their micro-batch ID as ``batch_id``. Batches that are already committed
    are skipped, making replay after a restart idempotent. If ``schema`` is set, reading before the
    first commit returns an empty DataFrame. If ``key`` is set, files are range-partitioned by it.

    A writer deletes its own directories once they are more than ``spark.revloom.keptVersions``
    overwrites old. Appends never invalidate a reader's snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        key: str | None = None,
    ) -> None:
        self._spark = spark
        self._data = f"{path}/data"
        self._schema = schema
        self._journal = Journal(spark, f"{path}/commits")
        self._key = key
        self._own_versions: deque[list[ManagedFolder]] = deque([[]])

    def _latest(self) -> dict:
        return self._journal.latest() or {"schema": None, "folders": [], "batch": None}

    def commits(self) -> int:
        """Return the number of commits."""
        return len(self._journal)

    def holds(self, batch_id: int | None) -> bool:
        """Return whether the given micro-batch has already been committed."""
        last_batch_id = self._latest()["batch"]
        return (
            batch_id is not None
            and last_batch_id is not None
            and batch_id <= last_batch_id
        )

    def folders(self) -> list[str]:
        """Return the data directories in the current snapshot, oldest first."""
        return [f"{self._data}/{name}" for name in self._latest()["folders"]]

    def unused_folders(self) -> list[str]:
        """Return superseded or uncommitted directories, safe to delete while the table is idle."""
        all_paths = (
            f"{self._data}/{name}" for name in list_folder(self._spark, self._data)
        )
        return sorted(set(all_paths) - set(self.folders()))

    def read(self, folders: Sequence[str] | None = None) -> DataFrame:
        """Read the current snapshot, or only ``folders``. Later commits don't affect the result."""
        committed_schema = self._latest()["schema"]
        schema = (
            StructType.fromJson(committed_schema) if committed_schema else self._schema
        )
        if schema is None:
            raise FileNotFoundError(f"Nothing has been committed to {self._data}")
        paths = self.folders() if folders is None else folders
        return self._spark.read.schema(schema).parquet(*paths)

    def read_keys(self, batch_df: DataFrame) -> DataFrame:
        """Read rows whose ``key`` appears in ``batch_df``, pruning files by key range."""
        keys = pin(batch_df.select(self._key).distinct())
        files, range_filter = find_files_for_keys(keys, self.folders())
        return join_dimension(
            self.read(files).filter(range_filter), keys, self._key, "left_semi"
        )

    def last_written(self) -> DataFrame:
        """Read the rows written by the latest commit."""
        return self.read(self.folders()[-1:])

    def append(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Append ``rows``. An empty non-streaming append to an existing table is not committed."""
        self._commit(rows, batch_id, keep_earlier=True)

    def replace(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        self._commit(rows, batch_id, keep_earlier=False)

    def _commit(
        self, rows: DataFrame, batch_id: int | None, keep_earlier: bool
    ) -> None:
        if self.holds(batch_id):
            return
        previous = self._latest()
        folder = ManagedFolder(self._spark, self._data)
        if self._key:
            write_range_partitioned(rows, folder.path, self._key)
        else:
            rows.write.parquet(folder.path)
        skip_if_empty = keep_earlier and previous["folders"] and batch_id is None
        if skip_if_empty and self.read([folder.path]).isEmpty():
            folder.remove()
            return
        self._journal.append(
            {
                "schema": rows.schema.jsonValue(),
                "folders": (
                    [*previous["folders"], folder.name]
                    if keep_earlier
                    else [folder.name]
                ),
                "batch": previous["batch"] if batch_id is None else batch_id,
            }
        )
        if not keep_earlier:
            self._retire_version()
        self._own_versions[-1].append(folder)

    def _retire_version(self) -> None:
        while len(self._own_versions) > int(
            self._spark.conf.get(RETAINED_VERSIONS_CONF, "5")
        ):
            for folder in self._own_versions.popleft():
                folder.remove()
        self._own_versions.append([])

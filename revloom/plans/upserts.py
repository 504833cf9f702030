"""Merge-on-read upserts that write only changed rows.

Corrections can arrive months late, so overwriting the affected partitions would rewrite much of a
table on every batch. Instead, each batch is appended, superseded rows are filtered out on read, and
the table is compacted after ``compact_after`` batches. Files are range-partitioned by key, so a
batch reads only the files that may contain its keys.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revloom.functions.dates import arrival_timestamp
from revloom.operators.skew import join_dimension
from revloom.operators.staging import latest_deliveries
from revloom.sources.committed import TransactionalTable
from revloom.sources.storage import pin, temporary_scratch


class UpsertTable:
    """A last-write-wins table with one row per key. ``columns`` is the schema as a DDL string."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: str,
        keys: Sequence[str],
        compact_after: int = 30,
    ) -> None:
        self.stored = TransactionalTable(
            spark, path, f"{columns}, commit_number int", keys[0]
        )
        self._keys = list(keys)
        self._compact_after = compact_after

    def upsert(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Insert or update the rows in ``df``, which must have at most one row per key."""
        if len(self.stored.folders()) >= self._compact_after:
            self.compact()
        self.stored.append(self._stamped(df), batch_id)

    def compact(self) -> None:
        """Rewrite the table with only its current rows, so that reads need no merge."""
        self.stored.replace(self._stamped(self.read()))

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally only those matching ``near`` on the first key column."""
        folders = self.stored.folders()
        df = self.stored.read(folders) if near is None else self.stored.read_keys(near)
        columns = df.drop("commit_number").columns
        if len(folders) > 1:
            values = F.struct(*[name for name in columns if name not in self._keys])
            latest = df.groupBy(*self._keys).agg(
                F.max_by(values, "commit_number").alias("row")
            )
            df = latest.select(*self._keys, "row.*")
        return df.select(*columns)

    def _stamped(self, df: DataFrame) -> DataFrame:
        return df.withColumn("commit_number", F.lit(self.stored.commits()))


class LatestRecordTable:
    """A table that keeps the row with the latest ``loaded_at`` per ``key``, regardless of write order.

    Each stored row holds its previous values in ``replaces``. This lets readers filter out just the
    few superseded rows, and lets aggregates be updated incrementally from the delta.
    """

    def __init__(
        self, spark: SparkSession, path: str, key: str, compact_after: int = 30
    ) -> None:
        self.stored = TransactionalTable(spark, path, key=key)
        self._key = key
        self._compact_after = compact_after

    def upsert(
        self,
        records: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        batch_id: int | None = None,
    ) -> None:
        """Apply ``transform`` to the latest record per key and upsert it, skipping stale records."""
        key = self._key
        incoming = transform(latest_deliveries(records, key))
        if not self.stored.commits():
            self.stored.append(self._replacing_nothing(incoming), batch_id)
            return
        if len(self.stored.folders()) >= self._compact_after and not self.stored.holds(
            batch_id
        ):
            self.compact()
        latest = F.max_by(self._values(incoming), arrival_timestamp()).alias("replaces")
        should_upsert = F.isnull("replaces") | (
            arrival_timestamp() > arrival_timestamp("replaces.loaded_at")
        )
        with temporary_scratch():
            existing = self.stored.read_keys(records).groupBy(key).agg(latest)
            self.stored.append(
                incoming.join(existing, key, "left").filter(should_upsert), batch_id
            )

    def compact(self) -> None:
        """Rewrite the table with only its current rows, so that reads need no merge."""
        self.stored.replace(self._replacing_nothing(self.read()))

    def read(self) -> DataFrame:
        """Return the current rows."""
        folders = self.stored.folders()
        df = self.stored.read(folders).drop("replaces")
        if len(folders) == 1:
            return df
        corrections = self.stored.read(folders[1:]).filter(F.isnotnull("replaces"))
        superseded = pin(
            corrections.select(self._key, arrival_timestamp("replaces.loaded_at"))
        )
        current = join_dimension(
            df.select("*", arrival_timestamp()),
            superseded,
            superseded.columns,
            "left_anti",
        )
        return current.select(*df.columns)

    def last_change(self) -> tuple[DataFrame, DataFrame]:
        """Return the rows added by the last commit and the rows they replaced."""
        df = self.stored.last_written()
        replaced = df.filter(F.isnotnull("replaces")).select(self._key, "replaces.*")
        return df.drop("replaces"), replaced

    def _values(self, df: DataFrame) -> Column:
        return F.struct(*df.drop(self._key).columns)

    def _replacing_nothing(self, df: DataFrame) -> DataFrame:
        return df.withColumn("replaces", F.when(F.lit(False), self._values(df)))

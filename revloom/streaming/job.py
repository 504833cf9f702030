"""Base class for streaming jobs that keep their checkpoint and output in one folder."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from revloom.sources.storage import temporary_scratch

_STATE_STORE = "spark.sql.streaming.stateStore"
# State never expires and would outgrow the heap, so keep it on disk in RocksDB.
# Changelog checkpointing uploads only the changes.
_STATE_SETTINGS = {
    f"{_STATE_STORE}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs. A query copies them at startup."""
    unset_keys = [key for key in _STATE_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


class StreamJob(ABC):
    """A streaming job that commits each micro-batch to tables under ``folder`` exactly once.

    Spark replays an unfinished batch from its checkpoint with the same batch ID, and each table
    skips IDs it has already committed. Billing data can be corrected months later, so no job uses a
    watermark and late data is never dropped.
    """

    def __init__(self, rows: DataFrame, folder: str) -> None:
        self._rows = rows
        self._folder = folder

    @abstractmethod
    def commit(self, rows: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the stored result as of the last committed batch."""

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with ``every`` as its trigger interval, such as '5 minutes'.

        Without an interval, the query processes all available input and stops.
        """
        writer = (
            self._rows.writeStream.outputMode("update")
            .option("checkpointLocation", f"{self._folder}/checkpoint")
            .foreachBatch(temporary_scratch()(self.commit))
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        )
        with _use_state_store_defaults(self._rows.sparkSession):
            return writer.start()

    def catch_up(self) -> DataFrame:
        """Process all new input since the last run, stop, and return the stored result."""
        self.start().awaitTermination()
        return self.read()

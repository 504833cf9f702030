"""Access to a directory of Parquet tables, each a ``<name>.parquet`` file or subdirectory."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from revloom.sources.schemas import SOURCE_SCHEMAS, STORED_SCHEMAS
from revloom.sources.storage import is_folder


@dataclass(frozen=True)
class Dataset:
    """Reads tables with explicit schemas to avoid schema inference jobs."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(STORED_SCHEMAS[name]).parquet(self.path(name))

    def stream(self, name: str, batch_bytes: int = 64 * 2**30) -> DataFrame:
        """Read the table as a file stream, with ``batch_bytes`` as the micro-batch size limit."""
        reader = self.spark.readStream.schema(STORED_SCHEMAS[name])
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
        if is_folder(self.spark, self.path(name)):
            return reader.parquet(self.path(name))
        # File streams require a directory or glob, so match a single file with a glob.
        return reader.parquet(f"{self.folder}/{{{name}}}.parquet")

    def source_tables(self) -> dict[str, DataFrame]:
        """Return the five raw tables, keyed by name without the ``raw_`` prefix."""
        return {name: self.table(f"raw_{name}") for name in SOURCE_SCHEMAS}

    @property
    def customers(self) -> DataFrame:
        return self.table("raw_customers")

    @property
    def plans(self) -> DataFrame:
        return self.table("raw_plans")

    @property
    def subscriptions(self) -> DataFrame:
        return self.table("raw_subscriptions")

    @property
    def events(self) -> DataFrame:
        return self.table("raw_subscription_events")

    @property
    def invoices(self) -> DataFrame:
        return self.table("raw_invoices")

    @property
    def plan_changes(self) -> DataFrame:
        return self.table("plan_changes")

    @property
    def source_files(self) -> DataFrame:
        return self.table("source_files")

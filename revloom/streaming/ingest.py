"""Streaming ingestion of uploaded JSON files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revloom.operators.tables import union_all
from revloom.session import run_concurrently
from revloom.sources import uploads
from revloom.sources.committed import TransactionalTable
from revloom.sources.schemas import SOURCE_SCHEMAS
from revloom.streaming.job import StreamJob


def _build_outputs(parsed: DataFrame) -> dict[str, DataFrame]:
    raw_tables = {
        f"raw_{name}": uploads.table_records(parsed, name).drop("position")
        for name in SOURCE_SCHEMAS
    }
    return raw_tables | {
        "rejected_files": uploads.rejected_files(parsed),
        "file_receipts": uploads.file_receipts(parsed),
    }


class JsonIngest(StreamJob):
    """Appends each valid file's records to its raw table and quarantines malformed files."""

    def __init__(self, files: DataFrame, folder: str) -> None:
        super().__init__(files, folder)
        self.tables = {
            name: TransactionalTable(files.sparkSession, f"{folder}/{name}", df.schema)
            for name, df in _build_outputs(uploads.parse_upload_files(files)).items()
        }

    def commit(self, rows: DataFrame, batch_id: int) -> None:
        parsed = uploads.parse_upload_files(rows).persist()
        try:
            appends = {
                name: partial(self.tables[name].append, df, batch_id)
                for name, df in _build_outputs(parsed).items()
            }
            # The first write populates the cache. Write receipts only after the records are stored.
            write_rejected = appends.pop("rejected_files")
            write_receipts = appends.pop("file_receipts")
            write_rejected()
            run_concurrently(rows.sparkSession, appends)
            write_receipts()
        finally:
            parsed.unpersist()

    def read(self) -> DataFrame:
        """Return each file's load outcome and its row count in the raw tables."""
        loaded_rows = union_all(
            self.tables[f"raw_{name}"].read().select("file_id")
            for name in SOURCE_SCHEMAS
        )
        row_counts = loaded_rows.groupBy("file_id").agg(F.count("*").alias("row_count"))
        receipts = self.tables["file_receipts"].read()
        return receipts.join(row_counts, "file_id", "left").fillna(0, "row_count")

"""Load uploaded JSON files into the five raw tables."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revloom.functions.measures import sum_or_zero
from revloom.operators.staging import stage_table
from revloom.operators.tables import union_with_labels, count_nulls_in_row, union_all
from revloom.sources import uploads
from revloom.sources.json_tables import read_json_tables
from revloom.sources.schemas import SOURCE_SCHEMAS
from revloom.sources.storage import materialize

logger = logging.getLogger(__name__)


def load_raw(files: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Overwrite the ``raw_`` tables in ``folder`` with the records from the readable ``files``.

    Also writes ``rejected_files`` (the full contents of unreadable files) and ``file_receipts``
    (each file's load outcome). Each file is parsed once for all seven tables. Returns the stored
    tables.
    """
    parsed_df = uploads.parse_upload_files(files).persist()
    try:
        # The first write populates the cache. Write receipts only after the records are stored.
        stored_tables = materialize(
            {"rejected_files": uploads.rejected_files(parsed_df)}, folder
        )
        raw_tables = {
            f"raw_{name}": stage_table(uploads.table_records(parsed_df, name), name)
            for name in SOURCE_SCHEMAS
        }
        stored_tables |= materialize(raw_tables, folder)
        stored_tables |= materialize(
            {"file_receipts": uploads.file_receipts(parsed_df)}, folder
        )
    finally:
        parsed_df.unpersist()
    if not stored_tables["rejected_files"].isEmpty():
        logger.warning(
            "Unreadable files were set aside in %s/rejected_files.parquet", folder
        )
    return stored_tables


def load_json_lines(
    spark: SparkSession, source: str, folder: str
) -> dict[str, DataFrame]:
    """Overwrite the ``raw_`` tables in ``folder`` with the JSON Lines datasets in ``source``.

    Use this for tables too large for JSON array files, each of which must fit in a single task.
    """
    tables = read_json_tables(spark, source)
    return materialize({f"raw_{name}": df for name, df in tables.items()}, folder)


def load_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return file, row, distinct key and null counts for each raw table from :func:`load_raw`."""
    outcome = F.col("outcome")
    receipts_df = tables["file_receipts"].filter(outcome != "ignored").drop("file_id")
    table_stats = {}
    for name in SOURCE_SCHEMAS:
        df = tables[f"raw_{name}"]
        table_stats[name] = df.agg(
            F.count("*").alias("row_count"),
            F.count_distinct(df.columns[0]).alias("distinct_keys"),
            sum_or_zero(count_nulls_in_row(df)).alias("null_cells"),
        )
    return (
        union_all([receipts_df, union_with_labels(table_stats, "table_name")])
        .groupBy("table_name")
        .agg(
            F.count_if(outcome == "loaded").alias("files_loaded"),
            F.count_if(outcome == "rejected").alias("files_rejected"),
            *[
                sum_or_zero(name).alias(name)
                for name in ("row_count", "distinct_keys", "null_cells")
            ],
        )
    )

"""JSON table readers and writers."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from revloom.functions.json_records import parse_iso_date
from revloom.session import run_concurrently
from revloom.sources.schemas import SOURCE_SCHEMAS


def _infer_date_columns(rows: DataFrame) -> DataFrame:
    """Cast string columns to dates if all their non-null values parse as yyyy-MM-dd."""
    renamed_df = rows.toDF(*[f"c{i}" for i in range(len(rows.columns))])
    parsed = {
        name: parse_iso_date(F.col(name))
        for name, dtype in renamed_df.dtypes
        if dtype == "string"
    }
    if not parsed:
        return rows
    checks = [
        F.bool_and(F.when(F.isnotnull(name), col.isNotNull()))
        for name, col in parsed.items()
    ]
    date_cols = {
        name: parsed[name]
        for name, is_date in zip(parsed, renamed_df.agg(*checks).first())
        if is_date
    }
    return renamed_df.withColumns(date_cols).toDF(*rows.columns)


def read_json_table(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    lines: bool = False,
) -> DataFrame:
    """Read files that each contain a JSON array of objects, or JSON Lines if ``lines`` is set.

    Without a schema, types (including dates) are inferred from all values. Malformed input fails
    the read; use :mod:`revloom.sources.uploads` to quarantine invalid files instead.
    """
    df = spark.read.json(path, schema=schema, multiLine=not lines, mode="FAILFAST")
    return _infer_date_columns(df) if schema is None else df


def read_json_tables(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """Read the five source tables from JSON Lines datasets at ``<base_dir>/<name>``."""
    return {
        name: read_json_table(spark, f"{base_dir}/{name}", schema, lines=True)
        for name, schema in SOURCE_SCHEMAS.items()
    }


def write_json_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the dataset at ``path`` using ISO dates and explicit nulls, then read it back.

    Uses JSON Lines because, unlike a JSON array, it can be split for parallel reads.
    """
    rows.write.json(
        path, mode="overwrite", dateFormat="yyyy-MM-dd", ignoreNullFields=False
    )
    return read_json_table(rows.sparkSession, path, rows.schema, lines=True)


def write_json_tables(
    tables: Mapping[str, DataFrame], base_dir: str
) -> dict[str, DataFrame]:
    """Write each table to ``<base_dir>/<name>`` and return the datasets as read back."""
    spark = next(iter(tables.values())).sparkSession
    write_jobs = {
        name: partial(write_json_table, df, f"{base_dir}/{name}")
        for name, df in tables.items()
    }
    return run_concurrently(spark, write_jobs)

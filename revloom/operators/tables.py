"""Table-level operators: unions, row counts, profiling and diffs."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructType

from revloom.functions.measures import coalesce_zero, sum_columns


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame from local rows via Arrow, so reading it needs no Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_summary(summary: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a small aggregate to the driver, raising ``ValueError`` above ``max_rows`` rows."""
    rows = summary.take(max_rows + 1)
    if len(rows) > max_rows:
        raise ValueError(f"Expected at most {max_rows} {description}")
    return rows


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union ``tables`` by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )


def union_with_labels(tables: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union ``tables``, prepending a ``label_col`` column with each row's source table name."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in tables.items()
    )


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name`` and ``row_count`` for each table."""
    counts = {
        name: df.agg(F.count("*").alias("row_count")) for name, df in tables.items()
    }
    return union_with_labels(counts, "table_name")


def count_nulls_in_row(df: DataFrame) -> Column:
    """Count the null values in each row of ``df``."""
    return sum_columns([F.isnull(name).cast("long") for name in df.columns])


def row_char_count(df: DataFrame) -> Column:
    """Count the code points across the string columns in each row of ``df``."""
    string_cols = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    return sum_columns([coalesce_zero(F.length(name)) for name in string_cols])


def checksum(df: DataFrame) -> Column:
    """Return an order-independent checksum aggregate covering all values and duplicate rows."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = F.xxhash64(*df.columns, *[F.isnull(name) for name in df.columns])
    return F.sum(row_hash.cast("decimal(28,0)"))


def table_diff(
    before: DataFrame, after: DataFrame, weight: str | None = None
) -> DataFrame:
    """Return rows that occur more often on one ``side``, with the number of extra ``copies``.

    The comparison is null-safe, and both directions come from a single aggregation. ``weight``
    names a column holding the number of occurrences each input row represents.
    """
    columns = [name for name in before.columns if name != weight]
    row_weight = F.col(weight) if weight else F.lit(1)
    signed_weight = F.when(F.col("side") == "after", row_weight).otherwise(-row_weight)
    count_diff = F.col("surplus")
    return (
        union_with_labels({"before": before, "after": after}, "side")
        .groupBy(*columns)
        .agg(F.sum(signed_weight).alias("surplus"))
        .where(count_diff != 0)
        .select(
            F.when(count_diff > 0, "after").otherwise("before").alias("side"),
            *columns,
            F.abs(count_diff).alias("copies"),
        )
    )

"""CSV readers and writers that preserve strings exactly and distinguish empty strings from null."""

from __future__ import annotations

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from revloom.operators.skew import get_shuffle_partitions
from revloom.operators.tables import collect_summary, create_small_table
from revloom.sources.storage import (
    copy_file,
    list_folder,
    create_scratch_folder,
    temporary_scratch,
)

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_RECORD_PATTERN = r'((?:[^"\n]++|"[^"]*+")*+)\n'
_MAX_SORT_VALUES = 1_000_000
_FEWEST_FILES, _ROWS_PER_FILE = 8, 100_000


def _range_partition(rows: DataFrame, order: str, ordered_like: DataFrame) -> DataFrame:
    """Range-partition rows by ascending ``order``, using value counts from ``ordered_like``.

    A skewed value spans several partitions, with its rows assigned by source partition ID.
    """
    counts_df = ordered_like.groupBy(order).count()
    value_counts = dict(
        collect_summary(counts_df, _MAX_SORT_VALUES, f"values of {order}")
    )
    total_rows = sum(value_counts.values())
    offset = 0
    assignments = []
    num_files = min(
        get_shuffle_partitions(rows), max(total_rows // _ROWS_PER_FILE, _FEWEST_FILES)
    )
    for value in sorted(value_counts, key=lambda value: (value is None, value)):
        start = offset * num_files // total_rows
        offset = offset + value_counts[value]
        assignments.append(
            (value, start, (offset - 1) * num_files // total_rows - start + 1)
        )
    schema = (
        f"sort_value {dict(counts_df.dtypes)[order]}, first_file int, own_files int"
    )
    lookup_df = F.broadcast(create_small_table(rows.sparkSession, assignments, schema))
    partition_id = F.col("first_file") + F.spark_partition_id() % F.col("own_files")
    assigned_df = rows.join(lookup_df, F.equal_null(order, "sort_value"), "left")
    assigned_df = assigned_df.select(*rows.columns, partition_id.alias("file_number"))
    return assigned_df.repartitionById(num_files, "file_number").drop("file_number")


def write_csv(
    rows: DataFrame,
    path: str,
    order: str | None = None,
    ordered_like: DataFrame | None = None,
) -> None:
    """Overwrite ``path`` with CSV files, writing nulls as empty fields and quoting empty strings.

    Read in filename order, rows are sorted by ``order`` ascending, nulls last. ``order`` should be
    a low-cardinality column such as a date. If ``rows`` is expensive to compute, pass a
    materialized table with the same values in that column as ``ordered_like``.
    """
    if order:
        partitioned = _range_partition(
            rows, order, rows if ordered_like is None else ordered_like
        )
        rows = partitioned.sortWithinPartitions(F.asc_nulls_last(order))
    rows.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)


def format_value(value: Column, dtype: str) -> Column:
    """Format a report value. Doubles get one decimal place, with no exponent or negative zero."""
    return (value.cast("decimal(38,1)") if dtype == "double" else value).cast("string")


def _format_csv_field(name: str, dtype: str) -> Column:
    text = format_value(F.col(name), dtype)
    quote = F.lit('"')
    quoted = F.concat(quote, F.replace(text, quote, F.lit('""')), quote)
    return F.coalesce(F.when(text.rlike(r'[,"\r\n]|\A\z'), quoted), text, F.lit(""))


def write_csv_file(summary: DataFrame, path: str, order: Sequence[str]) -> None:
    """Write a small aggregate to a single CSV file, sorted by ``order`` with nulls last.

    The same rows produce byte-identical output. Strings are quoted only if they are empty or
    contain a comma, quote or line break.
    """
    spark = summary.sparkSession
    fields = [_format_csv_field(*column) for column in summary.dtypes]
    header = create_small_table(
        spark, [(",".join(summary.columns), 0)], "record string, section int"
    )
    body = summary.select(*order, F.concat_ws(",", *fields).alias("record"))
    records = body.withColumn("section", F.lit(1)).unionByName(
        header, allowMissingColumns=True
    )
    ordered = records.repartition(1).sortWithinPartitions(
        "section", *map(F.asc_nulls_last, order)
    )
    with temporary_scratch():
        staging_dir = f"{create_scratch_folder(spark, 'csv')}/draft"
        ordered.select("record").write.text(
            staging_dir, compression="none", lineSep="\n"
        )
        (part_file,) = (
            name for name in list_folder(spark, staging_dir) if name.startswith("part-")
        )
        copy_file(spark, f"{staging_dir}/{part_file}", path)


def read_csv_records(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read the raw text of each ``record`` in small CSV files, numbered from 0 (the header)."""
    records = F.posexplode(F.regexp_extract_all("value", F.lit(_RECORD_PATTERN)))
    files_df = spark.read.text(list(paths), wholetext=True)
    numbered_df = files_df.select(
        "_metadata.file_name", records.alias("record_number", "record")
    )
    return numbered_df.withColumn("record_number", F.col("record_number").cast("long"))


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an extract written by :func:`write_csv` or :func:`write_csv_file`."""
    # Spark reads quoted empty strings as null unless nullValue is a sentinel absent from the data.
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, nullValue=uuid4().hex, mode="FAILFAST"
    )
    return reader.schema(schema).csv(path)

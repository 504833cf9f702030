"""Read and parse uploaded JSON files, stored one per row as (file_id, table_name, body, loaded_at).

Each file is a single JSON array of objects. Loading is all-or-nothing: a truncated upload is
normally resent, so loading its valid prefix would create duplicates.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from revloom.functions.json_records import (
    GENERIC_RECORD_TYPE,
    extract_fields,
    tag_key,
    parse_upload,
    extract_records,
    text_of,
    build_permissive_schema,
    cast_parsed_value,
    infer_value_type,
)
from revloom.operators.skew import repartition_if_small
from revloom.sources.schemas import SOURCE_SCHEMAS


def read_upload_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``<table>.json`` and ``<table>/*.json`` under ``folder``, one row per file.

    The file path is used as ``file_id``.
    """
    path = F.col("_metadata.file_path")
    stem = F.regexp_extract(path, r"([^/]*)\.json$", 1)
    parent = F.regexp_extract(path, r"([^/]*)/[^/]*$", 1)
    reader = spark.read.options(pathGlobFilter="*.json", recursiveFileLookup=True)
    files = reader.text(folder, wholetext=True)
    return files.select(
        path.alias("file_id"),
        F.when(parent.isin(*SOURCE_SCHEMAS), parent)
        .otherwise(stem)
        .alias("table_name"),
        F.col("value").alias("body"),
        F.col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("loaded_at"),
    )


def parse_upload_files(
    files: DataFrame, tables: Iterable[str] = tuple(SOURCE_SCHEMAS)
) -> DataFrame:
    """Parse each file once, into an array column named after its table.

    ``outcome`` is 'loaded', 'rejected', or 'ignored' if the file's table is not in ``tables``. Only
    rejected files keep their ``body``.
    """
    tables, body, table_name = list(tables), F.col("body"), F.col("table_name")
    parse_exprs = {
        table: F.when(
            table_name == table,
            parse_upload(body, build_permissive_schema(SOURCE_SCHEMAS[table])),
        )
        for table in tables
    }
    # The generator blocks predicate pushdown, which would parse the JSON again for later filters.
    parsed_cols = F.inline(
        F.array(F.struct(*[expr.alias(table) for table, expr in parse_exprs.items()]))
    )
    record_count = F.coalesce(*[F.array_size(table) for table in tables])
    outcome = (
        F.when(record_count.isNotNull(), "loaded")
        .when(table_name.isin(*tables), "rejected")
        .otherwise("ignored")
    )
    return (
        repartition_if_small(files, "file_id")
        .select("*", parsed_cols)
        .withColumns({table: extract_records(F.col(table), body) for table in tables})
        .withColumn("outcome", outcome)
        .withColumn("body", F.when(F.col("outcome") == "rejected", body))
    )


def table_records(parsed: DataFrame, table: str) -> DataFrame:
    """Return one table's typed rows with ``file_id``, ``position`` in the file and ``loaded_at``."""
    records = parsed.select(
        "file_id", "loaded_at", F.posexplode(table).alias("position", "record")
    )
    fields = [
        cast_parsed_value(F.col("record")[tag_key(field.name)], field.dataType).alias(
            field.name
        )
        for field in SOURCE_SCHEMAS[table]
    ]
    return records.select("file_id", "position", *fields, "loaded_at")


def read_uploaded_table(files: DataFrame, table: str) -> DataFrame:
    """Return typed rows from all valid files for ``table``, with ``file_id`` and ``position``."""
    table_files = files.filter(F.col("table_name") == table)
    return table_records(parse_upload_files(table_files, [table]), table).drop(
        "loaded_at"
    )


def file_receipts(parsed: DataFrame) -> DataFrame:
    """Return the load outcome of each file."""
    return parsed.select("file_id", "table_name", "outcome")


def rejected_files(parsed: DataFrame) -> DataFrame:
    """Return the files that failed to parse, with their full body for troubleshooting."""
    rejected = parsed.filter(F.col("outcome") == "rejected")
    return rejected.select("file_id", "table_name", "body", "loaded_at")


def parse_untyped(files: DataFrame) -> DataFrame:
    """Like :func:`parse_upload_files`, but parse all fields of any table into ``records``."""
    body = F.col("body")
    is_rejected = F.isnull("records")
    return (
        repartition_if_small(files, "file_id")
        .withColumn(
            "records", F.explode(F.array(parse_upload(body, GENERIC_RECORD_TYPE)))
        )
        .withColumn("records", extract_records(F.col("records"), body))
        .withColumn("outcome", F.when(is_rejected, "rejected").otherwise("loaded"))
        .withColumn("body", F.when(is_rejected, body))
    )


def field_types(parsed: DataFrame) -> DataFrame:
    """Infer field types from the output of :func:`parse_untyped`.

    Returns the columns of :func:`infer_json_schema` plus ``overflows``, which flags fields with an
    integer that does not fit in 64 bits.
    """
    value, value_type = F.col("value"), F.col("kind")
    overflows = (value_type == "bigint") & cast_parsed_value(value, LongType()).isNull()
    field_stats = (
        parsed.select("table_name", F.explode("records").alias("record"))
        .select("table_name", F.inline(extract_fields(F.col("record"))))
        .withColumn("kind", infer_value_type(value))
        .groupBy("table_name", "key", "kind")
        .agg(F.count("*").alias("count"), F.bool_or(overflows).alias("overflows"))
        .groupBy("table_name", text_of(F.col("key")).alias("field_name"))
        .agg(
            F.sort_array(F.collect_set("kind")).alias("kinds"),
            F.sum("count").alias("present_rows"),
            F.sum(F.when(value_type.isNull(), 0).otherwise(F.col("count"))).alias(
                "filled_rows"
            ),
            F.bool_or("overflows").alias("overflows"),
        )
    )
    observed_types = F.col("kinds")
    inferred_type = (
        F.when(F.size(observed_types) == 0, "null")
        .when(F.size(observed_types) == 1, observed_types[0])
        .when(observed_types == F.lit(["bigint", "double"]), "double")
        .otherwise("string")
    )
    return field_stats.withColumn("kinds", inferred_type).withColumnRenamed(
        "kinds", "inferred_type"
    )


def infer_json_schema(files: DataFrame) -> DataFrame:
    """Infer a common type for each table's top-level fields, with present and non-null counts.

    Every value in every valid file is scanned, so a single mismatch shows up as schema drift.
    """
    return field_types(parse_untyped(files)).drop("overflows")

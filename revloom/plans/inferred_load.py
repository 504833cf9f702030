"""Load uploaded JSON files with schema inference, preserving every field and value.

Each column gets the narrowest type that fits its values across all files. Arrays are stored as
arrays of strings and objects as maps of strings.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
)

from revloom.functions.json_records import (
    GENERIC_RECORD_TYPE,
    extract_fields,
    tag_key,
    cast_parsed_value,
)
from revloom.operators.tables import collect_summary, union_with_labels
from revloom.sources import uploads
from revloom.sources.schemas import SOURCE_SCHEMAS
from revloom.sources.storage import materialize, pin

# Column metadata key that holds the original JSON field name.
JSON_FIELD = "json_field"

_MAX_FIELDS = 10_000
_STORED_TYPES = {
    "boolean": BooleanType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "date": DateType(),
    "string": StringType(),
    "array": ArrayType(StringType()),
    "struct": GENERIC_RECORD_TYPE,
}


def _build_columns(fields: Sequence[Row]) -> list[Column]:
    """Build one column per field, appending underscores to empty or case-colliding names."""
    columns, used_names = [], {""}
    for field in fields:
        name = field.field_name
        type_name = field.inferred_type
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        type_name = "double" if type_name == "bigint" and field.overflows else type_name
        value = F.col("record")[tag_key(field.field_name)]
        typed_value = cast_parsed_value(
            value, _STORED_TYPES.get(type_name, StringType())
        )
        columns.append(typed_value.alias(name, metadata={JSON_FIELD: field.field_name}))
    # Parquet requires at least one column.
    return columns or [F.lit(None).cast("string").alias("no_fields")]


def load_inferred(files: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Overwrite the ``raw_`` tables and ``rejected_files`` in ``folder``, and return them."""
    parsed_df = pin(
        uploads.parse_untyped(files.filter(F.col("table_name").isin(*SOURCE_SCHEMAS)))
    )
    fields = sorted(
        collect_summary(uploads.field_types(parsed_df), _MAX_FIELDS, "fields")
    )
    tables = {"rejected_files": uploads.rejected_files(parsed_df)}
    for name in SOURCE_SCHEMAS:
        tables[f"raw_{name}"] = (
            parsed_df.filter(F.col("table_name") == name)
            .select(F.explode("records").alias("record"))
            .select(F.map_from_entries(extract_fields(F.col("record"))).alias("record"))
            .select(
                _build_columns([field for field in fields if field.table_name == name])
            )
        )
    return materialize(tables, folder)


def _cell_struct(field: StructField, value: Column) -> Column:
    type_name = next(
        name for name, dtype in _STORED_TYPES.items() if dtype == field.dataType
    )
    null = F.lit(None)
    # Adding zero normalizes -0.0 to 0.0.
    scalar = (
        null
        if type_name in ("array", "struct")
        else value + 0 if type_name == "double" else value
    )
    return F.struct(
        F.lit(field.metadata.get(JSON_FIELD)).cast("string").alias("column_name"),
        F.lit(type_name).alias("stored_type"),
        value.isNotNull().alias("filled"),
        scalar.cast("string").alias("text"),
        (value if type_name == "date" else null).cast("date").alias("day"),
        (value if type_name in ("bigint", "double") else null)
        .cast("double")
        .alias("number"),
    )


def column_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile each raw column: type, row count, non-null and distinct counts, date range, sum."""
    cells_by_table = {}
    for name in SOURCE_SCHEMAS:
        df = tables[f"raw_{name}"]
        renamed_df = df.toDF(*[f"c{index}" for index in range(len(df.columns))])
        cells = F.array(*map(_cell_struct, df.schema, map(F.col, renamed_df.columns)))
        cells_by_table[name] = renamed_df.select(F.inline(cells)).filter(
            F.isnotnull("column_name")
        )
    is_nested = F.col("stored_type").isin("array", "struct")
    return (
        union_with_labels(cells_by_table, "table_name")
        .groupBy("table_name", "column_name", "stored_type")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if("filled").alias("filled_rows"),
            F.when(~is_nested, F.count_distinct("text")).alias("distinct_values"),
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
            F.sum("number").alias("total"),
        )
    )

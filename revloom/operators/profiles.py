"""Column profiling, to surface data quality problems in tables that pass every test."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revloom.functions.measures import sum_or_zero
from revloom.operators.tables import union_with_labels, create_small_table, union_all
from revloom.operators.task_sizes import checkpoint_in_small_tasks, estimate_num_tasks
from revloom.sources.csv_tables import format_value

# All columns share one aggregation; each value goes in a typed field that preserves its sort order.
_VALUE_TYPES = ("string", "bigint", "double", "date")


def _build_cell_struct(name: str, dtype: str) -> Column:
    value_type = (
        "bigint" if dtype == "int" else dtype if dtype in _VALUE_TYPES else "string"
    )
    fields = [
        (F.col(name) if t == value_type else F.lit(None)).cast(t).alias(t)
        for t in _VALUE_TYPES
    ]
    return F.struct(F.lit(name).alias("column_name"), *fields)


def _format_value(value: Column) -> Column:
    return F.coalesce(*[format_value(value[dtype], dtype) for dtype in _VALUE_TYPES])


def profile_columns(models: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null and distinct counts, min, max and mode per column, in one scan per model.

    Ties for the mode go to the smallest value. Values are counted before the shuffle. A task holds
    every distinct value it reads, so large models are profiled eagerly in small tasks.
    """
    unpivoted = {
        model: df.select(
            F.inline(F.array(*[_build_cell_struct(*column) for column in df.dtypes]))
        )
        for model, df in models.items()
    }
    value_counts = (
        union_with_labels(unpivoted, "model")
        .groupBy("model", "column_name", *_VALUE_TYPES)
        .count()
    )
    column_keys = [(model, name) for model, df in models.items() for name in df.columns]
    all_columns = create_small_table(
        value_counts.sparkSession, column_keys, "model string, column_name string"
    )

    count = F.col("count")
    is_not_null = F.greatest(*[F.isnotnull(dtype) for dtype in _VALUE_TYPES])
    value = F.when(is_not_null, F.struct(*_VALUE_TYPES))
    distinct_count = F.count_if(is_not_null)
    mode = F.min(F.when(is_not_null, F.struct((-count).alias("rarity"), *_VALUE_TYPES)))
    mode_count = F.coalesce(-mode["rarity"], F.lit(0))
    profile = (
        union_all([value_counts, all_columns])
        .groupBy("model", "column_name")
        .agg(
            sum_or_zero(count).alias("row_count"),
            sum_or_zero(count, ~is_not_null).alias("null_rows"),
            distinct_count.alias("distinct_values"),
            _format_value(F.min(value)).alias("min_value"),
            _format_value(F.max(value)).alias("max_value"),
            _format_value(mode).alias("top_value"),
            mode_count.alias("top_rows"),
            ((distinct_count == 1) & (mode_count > 1)).alias("single_valued"),
        )
    )
    return (
        checkpoint_in_small_tasks(profile)
        if estimate_num_tasks(profile) > 1
        else profile
    )

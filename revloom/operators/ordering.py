"""Row numbering, running totals and lead/lag, without sorting a whole table in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revloom.functions.identifiers import format_padded_id
from revloom.operators.skew import build_hot_key_predicate, is_small_table
from revloom.operators.tables import create_small_table
from revloom.operators.task_sizes import checkpoint_in_small_tasks

# monotonically_increasing_id stores the row index in this many low bits, below the partition ID.
_ROW_INDEX_BITS = 33


def _compute_partition_offsets(partition_totals: DataFrame) -> DataFrame:
    """Compute exclusive prefix sums from one (range, *totals) row per partition."""
    running_totals, offsets = [0] * (len(partition_totals.columns) - 1), []
    for partition_id, *totals in sorted(partition_totals.collect()):
        offsets.append((partition_id, *running_totals))
        running_totals = [acc + total for acc, total in zip(running_totals, totals)]
    return create_small_table(
        partition_totals.sparkSession, offsets, partition_totals.schema.toDDL()
    )


def with_global_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_column: str,
    prefix_sums: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add ``output_column``, a consecutive 1-based row number sorted by ``order_by``.

    ``prefix_sums`` maps additional output columns to a non-null source column to sum over all
    preceding rows. Rows are range-partitioned, sorted and checkpointed, since Spark would otherwise
    resample the range bounds on every read. Only one summary row per partition is collected.
    """
    sum_columns = dict(prefix_sums or {})
    partitioned = checkpoint_in_small_tasks(
        df.withColumn("origin", F.spark_partition_id())
        .repartitionByRange(*order_by, "origin")
        .sortWithinPartitions(*order_by)
        .select(*df.columns, F.monotonically_increasing_id().alias("slot"))
    ).withColumn("range", F.shiftright("slot", _ROW_INDEX_BITS))

    totals = partitioned.groupBy("range").agg(
        F.count("*").alias(output_column),
        *[F.sum(source).alias(target) for target, source in sum_columns.items()],
    )
    offsets = _compute_partition_offsets(totals).select(
        "range", F.struct(output_column, *sum_columns).alias("offset")
    )
    offset = F.col("offset")
    partition_window = Window.partitionBy("range").orderBy("slot")
    return partitioned.join(F.broadcast(offsets), "range").select(
        *df.columns,
        (offset[output_column] + F.col("slot") % 2**_ROW_INDEX_BITS + 1).alias(
            output_column
        ),
        *[
            (
                offset[target] + F.sum(source).over(partition_window) - F.col(source)
            ).alias(target)
            for target, source in sum_columns.items()
        ],
    )


def with_sequential_ids(
    df: DataFrame,
    order_by: Sequence[Column | str],
    id_column: str,
    prefix: str,
    width: int,
) -> DataFrame:
    """Add ``seq``, the consecutive row number by ``order_by``, and ``id_column``, its padded ID."""
    return with_global_row_number(df, order_by, "seq").withColumn(
        id_column, format_padded_id(F.col("seq"), prefix, width)
    )


def with_shifted_columns(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    offset: int,
    column_map: Mapping[str, str],
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Add lead/lag columns from the row at ``offset`` (-1 is the previous row) within each ``key``.

    ``column_map`` maps each new column to its source column. Non-skewed keys use a window function.
    A window would put all rows of a hot key in one task, so those are numbered in parallel and
    self-joined on row number. See :func:`.skew.join_dimension` for ``skewed_like``.
    """
    key_window = Window.partitionBy(key).orderBy(*order_by)
    lead_columns = {
        target: F.lead(source, offset).over(key_window)
        for target, source in column_map.items()
    }
    skew_reference = df if skewed_like is None else skewed_like
    is_hot_key = (
        None
        if is_small_table(skew_reference)
        else build_hot_key_predicate(skew_reference, [key])
    )
    if is_hot_key is None:
        return df.withColumns(lead_columns)
    hot_rows = with_global_row_number(df.filter(is_hot_key), [key, *order_by], "place")
    shifted_rows = hot_rows.select(
        F.col(key).alias("neighbour_key"),
        (F.col("place") - offset).alias("place"),
        *[F.col(source).alias(target) for target, source in column_map.items()],
    )
    is_same_key = F.col(key).eqNullSafe(F.col("neighbour_key"))
    joined = hot_rows.join(shifted_rows, "place", "left").select(
        *df.columns,
        *[F.when(is_same_key, F.col(target)).alias(target) for target in column_map],
    )
    return df.filter(~is_hot_key).withColumns(lead_columns).unionByName(joined)

"""The dense customer-month panel, used for storage and customer-level drill-down."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revloom.functions.measures import coalesce_zero
from revloom.operators.skew import join_dimension, repartition_if_small
from revloom.operators.timeline import (
    split_into_runs,
    month_bounds,
    mrr_at,
    plan_at,
    collapse_into_runs,
    spans_at,
    explode_runs,
)
from revloom.window import ReportingWindow


def customer_month_grid(customers: DataFrame, window: ReportingWindow) -> DataFrame:
    """Return one row per customer and reporting month, including months before signup."""
    full_window_runs = customers.select(
        "customer_id", F.lit(0).alias("start"), F.lit(window.months).alias("stop")
    )
    return explode_runs(full_window_runs, window).withColumn(
        "month_end", F.last_day("month_start")
    )


def versions_in_month(
    customers: DataFrame, history: DataFrame, window: ReportingWindow
) -> DataFrame:
    """Return known customers' versions for each month they overlap, flagged if live at month end.

    Each version is exploded into its months, which avoids a range join.
    """
    matched_versions = join_dimension(
        history, customers.select("customer_id"), "customer_id", "left_semi"
    )
    spans = (
        matched_versions.withColumns(month_bounds(window))
        .withColumn("stop", F.col("active_stop"))
        .filter(F.col("start") < F.col("stop"))
    )
    is_live_at_month_end = F.col("valid_to").isNull() | (
        F.col("valid_to") > F.last_day("month_start")
    )
    return explode_runs(spans, window).select(
        "customer_id",
        "month_start",
        "subscription_id",
        "plan_name",
        "monthly_price",
        is_live_at_month_end.alias("live_at_month_end"),
    )


def _month_end_measures(is_live: Column) -> list[Column]:
    return [
        *[
            F.max(F.when(is_live, F.col(name))).alias(name)
            for name in ("plan_name", "monthly_price")
        ],
        F.count_if(is_live).alias("versions_live_at_month_end"),
    ]


def _state_runs(
    customers: DataFrame,
    history: DataFrame,
    window: ReportingWindow,
    num_partitions: int | None = None,
) -> DataFrame:
    """Build runs of month-end state, so they can be exploded into months after the last shuffle."""
    spans = (
        history.withColumns(month_bounds(window))
        .filter(F.col("start") < F.col("active_stop"))
        .groupBy(
            "customer_id", "start", "stop", "active_stop", "plan_name", "monthly_price"
        )
        .agg(F.count("*").alias("versions"))
    )
    start = F.col("start")
    live_version_count = F.aggregate(
        spans_at(start)["versions"], F.lit(0).cast("long"), lambda acc, x: acc + x
    )
    state_columns = {
        "plan_name": plan_at(start),
        "monthly_price": F.array_max(spans_at(start)["monthly_price"]),
        "is_active": F.size(spans_at(start, "active_stop")) > 0,
        "versions_live_at_month_end": live_version_count,
    }
    runs = split_into_runs(
        customers, spans, window.months, [F.col("spans.active_stop")]
    )
    # Hash the key: Spark would skip a repartition on the join key, then coalesce the small partitions.
    key = F.xxhash64("customer_id")
    return (
        runs.repartition(num_partitions, key)
        if num_partitions
        else repartition_if_small(runs, key)
    ).withColumns(state_columns)


def month_end_state(
    customers: DataFrame, history: DataFrame, window: ReportingWindow
) -> DataFrame:
    """Return month-end plan, price and live version count for active customer-months only."""
    return explode_runs(
        _state_runs(customers, history, window).filter("is_active"), window
    ).select(
        "customer_id",
        "month_start",
        "plan_name",
        "monthly_price",
        "versions_live_at_month_end",
    )


def customer_months(
    customers: DataFrame,
    history: DataFrame,
    window: ReportingWindow,
    num_partitions: int | None = None,
) -> DataFrame:
    """Return month-end plan and MRR, activity flag and live version count per customer and month.

    If ``num_partitions`` is set, the runs are repartitioned by customer before exploding into months.
    """
    mrr = coalesce_zero("monthly_price").alias("mrr")
    return explode_runs(
        _state_runs(customers, history, window, num_partitions), window
    ).select(
        "customer_id",
        "month_start",
        "plan_name",
        mrr,
        "is_active",
        "versions_live_at_month_end",
    )


def single_month(customers: DataFrame, history: DataFrame, month: date) -> DataFrame:
    """Return the rows of :func:`customer_months` for one month, without building runs."""
    window = ReportingWindow(month, month)
    is_live = F.col("stop") > 0
    active_customers = (
        history.withColumns(month_bounds(window))
        .filter(F.col("start") < F.col("active_stop"))
        .groupBy("customer_id")
        .agg(*_month_end_measures(is_live))
    )
    return customers.join(active_customers, "customer_id", "left").select(
        "customer_id",
        F.lit(window.first_month).alias("month_start"),
        "plan_name",
        coalesce_zero("monthly_price").alias("mrr"),
        F.isnotnull("versions_live_at_month_end").alias("is_active"),
        coalesce_zero("versions_live_at_month_end").alias("versions_live_at_month_end"),
    )


def stored_runs(
    panel: DataFrame, customers: DataFrame, window: ReportingWindow
) -> DataFrame:
    """Convert a stored customer-month panel to runs, with ``prev_mrr`` and the ``customers`` columns."""
    active_months = panel.filter("is_active")
    spans = collapse_into_runs(
        active_months, window, "plan_name", "mrr"
    ).withColumnRenamed("mrr", "monthly_price")
    start = F.col("start")
    return split_into_runs(customers, spans, window.months).select(
        *customers.columns,
        "start",
        "stop",
        plan_at(start).alias("plan_name"),
        mrr_at(start).alias("mrr"),
        mrr_at(start - 1).alias("prev_mrr"),
        (F.size(spans_at(start)) > 0).alias("is_active"),
    )

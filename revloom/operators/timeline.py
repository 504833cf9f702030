"""Run-length encoded customer state over time, avoiding a row per customer and month.

Most customers change plan only once or twice over several years, so their history is stored as
*runs*: intervals ``start <= position < stop`` with constant state. Identical runs are grouped and
counted before being exploded into months. The result is the *monthly counts* table: a weighted
customer-month table whose ``customers`` column is the number of customers each row represents. All
monthly metrics are sums over this table, and its size does not scale with the number of customers.

Runs are derived from a customer's *spans*, the distinct (start, stop, plan) intervals of their
subscription versions. Spans are clipped to the window and deduplicated before the shuffle, so their
count is bounded by the number of periods and plans, even if a customer has a third of all versions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revloom.functions.measures import coalesce_zero
from revloom.operators.history import with_plan
from revloom.window import ReportingWindow

# Reserve one bit of the 64-bit mask to mark the end of a run that fills the other 63.
_MONTHS_PER_BITMASK = 63


def month_spine(spark: SparkSession, window: ReportingWindow) -> DataFrame:
    """Return one ``month_start`` row for each month of the window."""
    positions = spark.range(window.months, numPartitions=1)
    return positions.select(
        window.month_at(F.col("id").cast("int")).alias("month_start")
    )


def pad_with_month_spine(df: DataFrame, window: ReportingWindow) -> DataFrame:
    """Add a row of nulls for each month, so aggregates by ``month_start`` include every month."""
    return df.unionByName(
        month_spine(df.sparkSession, window), allowMissingColumns=True
    )


def _clamp_position(position: Column, num_periods: int) -> Column:
    """Clamp ``position`` to 0..num_periods, mapping null (open-ended) to ``num_periods``."""
    return F.greatest(F.least(position, F.lit(num_periods)), F.lit(0))


def month_bounds(window: ReportingWindow) -> dict[str, Column]:
    """Return the month positions of a subscription version, clipped to the window.

    The version is live at the end of months ``start <= m < stop``, and active in those before
    ``active_stop``. A version that ends on the 1st is not active in that month.
    """
    positions = {
        "start": window.position("valid_from"),
        "stop": window.position("valid_to"),
        "active_stop": window.position(F.date_sub("valid_to", 1)) + 1,
    }
    return {
        name: _clamp_position(position, window.months)
        for name, position in positions.items()
    }


def spans_at(position: Column, stop_field: str = "stop") -> Column:
    """Return the customer's spans that contain ``position``."""
    return F.filter(
        "spans",
        lambda span: (span["start"] <= position) & (position < span[stop_field]),
    )


def mrr_at(position: Column) -> Column:
    """Return the highest span price at ``position``, or 0. Overlapping versions are not summed."""
    return coalesce_zero(F.array_max(spans_at(position)["monthly_price"]))


def plan_at(position: Column) -> Column:
    """Return the lexicographically greatest plan name at ``position``, regardless of price."""
    return F.array_max(spans_at(position)["plan_name"])


def split_into_runs(
    customers: DataFrame,
    spans: DataFrame,
    num_periods: int,
    extra_boundaries: Sequence[Column] = (),
) -> DataFrame:
    """Split periods 0..num_periods-1 into contiguous runs at each customer's span boundaries.

    Each run keeps the customer's columns and the ``spans`` array. ``extra_boundaries`` are arrays
    of additional positions at which to split.
    """
    span = F.struct(*[name for name in spans.columns if name != "customer_id"])
    customer_spans = spans.groupBy("customer_id").agg(
        F.collect_set(span).alias("spans")
    )
    boundaries = F.concat(
        F.lit([0, num_periods]), "spans.start", "spans.stop", *extra_boundaries
    )
    return (
        customers.join(customer_spans, "customer_id", "left")
        .withColumn("spans", F.coalesce("spans", F.array()))
        .withColumn("cuts", F.sort_array(F.array_distinct(boundaries)))
        .select("*", F.posexplode(F.slice("cuts", 2, num_periods)).alias("cut", "stop"))
        .select(
            *customers.columns, "spans", F.get("cuts", "cut").alias("start"), "stop"
        )
    )


def explode_runs(runs: DataFrame, window: ReportingWindow) -> DataFrame:
    """Explode each run into one row per month, identified by ``month_start``.

    A run's ``prev_`` columns describe the month before it, so they only apply to its first month.
    """
    position = F.col("position")
    prev_cols = {
        prev_col: F.when(position == F.col("start"), F.col(prev_col)).otherwise(
            F.col(current_col)
        )
        for prev_col, current_col in {
            "prev_mrr": "mrr",
            "prev_plan_name": "plan_name",
        }.items()
        if prev_col in runs.columns
    }
    return (
        runs.withColumn("position", F.explode(F.sequence("start", F.col("stop") - 1)))
        .withColumns({"month_start": window.month_at(position), **prev_cols})
        .drop("start", "stop", "position")
    )


def collapse_into_runs(
    customer_months: DataFrame, window: ReportingWindow, *state_cols: str
) -> DataFrame:
    """Collapse each customer's consecutive months with equal ``state_cols`` into runs.

    This is the inverse of :func:`explode_runs`. A customer's months are aggregated into a bitmask.
    They are co-located in the input files, so this happens before the shuffle, which then moves one
    row per state instead of one per month.
    """
    position = window.position("month_start")
    bit_index = F.pmod(position, F.lit(_MONTHS_PER_BITMASK))
    in_window = customer_months.filter(window.covers("month_start"))
    bitmasks = in_window.groupBy(
        "customer_id", *state_cols, (position - bit_index).alias("base")
    ).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)).alias(
            "bits"
        )
    )
    # A bit that differs from the next lower bit marks a run boundary. Starts and stops alternate.
    transitions = bitmasks.withColumn(
        "flips", F.col("bits").bitwiseXOR(F.shiftleft("bits", 1))
    )
    bit_indices = F.sequence(F.lit(0), F.lit(min(window.months, _MONTHS_PER_BITMASK)))
    return (
        transitions.withColumn(
            "edges", F.filter(bit_indices, lambda i: F.getbit("flips", i) == 1)
        )
        .withColumn(
            "edge", F.explode(F.sequence(F.lit(0), F.size("edges") - 1, F.lit(2)))
        )
        .select(
            "customer_id",
            (F.col("base") + F.get("edges", "edge")).alias("start"),
            (F.col("base") + F.get("edges", F.col("edge") + 1)).alias("stop"),
            *state_cols,
        )
    )


def count_customers_by_month(
    runs: DataFrame, window: ReportingWindow, *columns: str
) -> DataFrame:
    """Build monthly counts from ``runs``: ``month_start``, ``columns`` and ``customers``."""
    run_counts = runs.groupBy("start", "stop", *columns).agg(
        F.count("*").alias("customers")
    )
    return explode_runs(run_counts, window)


def _priced_spans(history: DataFrame, window: ReportingWindow) -> DataFrame:
    spans = history.withColumns(month_bounds(window)).filter(
        F.col("start") < F.col("stop")
    )
    return spans.select("customer_id", "start", "stop", "monthly_price", "plan_name")


def revenue_runs(
    customers: DataFrame, history: DataFrame, window: ReportingWindow
) -> DataFrame:
    """Build runs of month-end ``mrr`` and ``plan_name``, with ``prev_mrr`` and ``prev_plan_name``.

    MRR before the window is treated as 0, so existing customers count as new in its first month.
    """
    start = F.col("start")
    return split_into_runs(
        customers, _priced_spans(history, window), window.months
    ).select(
        *customers.columns,
        "start",
        "stop",
        mrr_at(start).alias("mrr"),
        plan_at(start).alias("plan_name"),
        mrr_at(start - 1).alias("prev_mrr"),
        plan_at(start - 1).alias("prev_plan_name"),
    )


def look_ahead_runs(
    customers: DataFrame, history: DataFrame, window: ReportingWindow, months: int
) -> DataFrame:
    """Build runs of ``mrr`` and ``later_mrr``, the same customer's MRR ``months`` months later."""
    boundaries = F.concat("spans.start", "spans.stop")
    shifted_boundaries = F.transform(
        boundaries, lambda pos: _clamp_position(pos - months, window.months)
    )
    spans = _priced_spans(history, window).drop("plan_name")
    return split_into_runs(
        customers, spans, window.months, [shifted_boundaries]
    ).select(
        *customers.columns,
        "start",
        "stop",
        mrr_at(F.col("start")).alias("mrr"),
        mrr_at(F.col("start") + months).alias("later_mrr"),
    )


def activity_runs(
    customers: DataFrame, subscriptions: DataFrame, window: ReportingWindow
) -> DataFrame:
    """Build runs of ``is_active``: whether any version, on any plan, overlaps the month."""
    spans = (
        subscriptions.withColumns(month_bounds(window))
        .select("customer_id", "start", F.col("active_stop").alias("stop"))
        .filter(F.col("start") < F.col("stop"))
    )
    runs = split_into_runs(customers, spans, window.months)
    return runs.withColumn("is_active", F.size(spans_at(F.col("start"))) > 0).drop(
        "spans"
    )


def daily_runs(
    customers: DataFrame, history: DataFrame, window: ReportingWindow
) -> DataFrame:
    """Build runs of ``mrr`` and ``prev_mrr``, positioned by day offset from the window's start."""
    start, stop = (
        _clamp_position(F.datediff(date_col, F.lit(window.start)), window.days)
        for date_col in ("valid_from", "valid_to")
    )
    # Only the longest span per start and price matters, leaving at most days x prices per customer.
    spans = (
        history.filter(start < stop)
        .groupBy("customer_id", "monthly_price", start.alias("start"))
        .agg(F.max(stop).alias("stop"))
    )
    return split_into_runs(customers, spans, window.days).select(
        *customers.columns,
        "start",
        "stop",
        mrr_at(F.col("start")).alias("mrr"),
        mrr_at(F.col("start") - 1).alias("prev_mrr"),
    )


def change_log_runs(
    changes: DataFrame, plans: DataFrame, window: ReportingWindow
) -> DataFrame:
    """Build runs of ``mrr`` and ``prev_mrr`` directly from a change log.

    Runs start at each customer's first change. Only the last change of a month is in effect at
    month end, so a customer's window partition holds at most one row per month.
    """
    latest_plan = F.max_by("plan_id", F.struct("change_date", "change_id")).alias(
        "plan_id"
    )
    monthly_plans = (
        changes.withColumn(
            "start", _clamp_position(window.position("change_date"), window.months)
        )
        .filter(F.col("start") < window.months)
        .groupBy("customer_id", "start")
        .agg(latest_plan)
    )
    customer_window = Window.partitionBy("customer_id").orderBy("start")
    return with_plan(monthly_plans, plans).select(
        "customer_id",
        "start",
        F.lead("start", 1, window.months).over(customer_window).alias("stop"),
        coalesce_zero("monthly_price").alias("mrr"),
        coalesce_zero(F.lag("monthly_price").over(customer_window)).alias("prev_mrr"),
    )

"""Checks on the built models: customer-month table integrity and MRR consistency across marts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revloom.functions.measures import coalesce_zero, sum_columns, sum_or_zero
from revloom.operators.revenue import MOVEMENT_COLUMNS
from revloom.operators.skew import replicate_rows
from revloom.operators.tables import union_with_labels, union_all
from revloom.operators.timeline import collapse_into_runs, explode_runs
from revloom.window import ReportingWindow

_GRAIN = ("customer_id", "month_start")


def check_panel_grain(panel: DataFrame) -> DataFrame:
    """Return duplicated customer-months.

    Aggregating each year's twelve months into one row shuffles about a tenth as many rows.
    """
    duplicate_months = [
        F.when(F.count_if(F.col("month") == month) > 1, month) for month in range(1, 13)
    ]
    return (
        panel.withColumn("month", F.month("month_start"))
        .groupBy("customer_id", F.year("month_start").alias("year"))
        .agg(F.array(*duplicate_months).alias("repeated"))
        .withColumn("month", F.explode("repeated"))
        .filter(F.isnotnull("month"))
        .select(
            "customer_id", F.make_date("year", "month", F.lit(1)).alias("month_start")
        )
    )


def check_panel_size(
    panel: DataFrame, customers: DataFrame, window: ReportingWindow
) -> DataFrame:
    """Return one row with the signed ``surplus`` if the row count is not customers x months."""
    actual = panel.select(F.lit(1).alias("rows"))
    expected = customers.select(F.lit(-window.months).alias("rows"))
    count_diff = actual.unionByName(expected).agg(sum_or_zero("rows").alias("surplus"))
    return count_diff.filter(F.col("surplus") != 0)


def check_single_live_version(panel: DataFrame) -> DataFrame:
    """Return customer-months with more than one live version at month end."""
    return panel.filter(F.col("versions_live_at_month_end") > 1)


def check_billed_is_active(panel: DataFrame) -> DataFrame:
    """Return customer-months that have positive MRR but are not marked active."""
    return panel.filter((F.col("mrr") > 0) & ~F.col("is_active"))


def _cancels_by_month(cancellations: DataFrame, window: ReportingWindow) -> DataFrame:
    first_inactive_month = (window.position(F.date_sub("cancel_date", 1)) + 1).alias(
        "idle_from"
    )
    return cancellations.groupBy("customer_id", first_inactive_month).count()


def months_after_cancel(
    runs: DataFrame, cancellations: DataFrame, window: ReportingWindow
) -> DataFrame:
    """Return months in ``runs`` that start on or after a cancellation, with a ``cancels`` count.

    Cancellations are pre-aggregated by customer and month, which bounds both sides of the join.
    """
    runs_after_cancel = (
        runs.join(_cancels_by_month(cancellations, window), "customer_id")
        .withColumn("start", F.greatest("start", "idle_from"))
        .filter(F.col("start") < F.col("stop"))
    )
    return (
        explode_runs(runs_after_cancel, window)
        .groupBy(*_GRAIN)
        .agg(F.sum("count").alias("cancels"))
    )


def check_inactive_after_cancel(
    panel: DataFrame, cancellations: DataFrame, window: ReportingWindow
) -> DataFrame:
    """Return active customer-months starting on or after a cancellation, with a ``cancels`` count.

    Cancellations come from the event log, so a bug in the table's date logic cannot mask failures.
    """
    return months_after_cancel(
        collapse_into_runs(panel.filter("is_active"), window), cancellations, window
    )


def find_panel_issues(
    panel: DataFrame,
    customers: DataFrame,
    cancellations: DataFrame,
    window: ReportingWindow,
) -> DataFrame:
    """Run all five customer-month checks; ``failures`` is the violation count of each result row."""
    results = {
        "duplicate_row": check_panel_grain(panel),
        "wrong_size": check_panel_size(panel, customers, window),
        "multiple_live": check_single_live_version(panel),
        "billed_inactive": check_billed_is_active(panel),
        "active_after_cancel": check_inactive_after_cancel(
            panel, cancellations, window
        ),
    }
    failures = F.coalesce("cancels", F.lit(1)).alias("failures")
    return union_with_labels(results, "issue").select(*_GRAIN, "issue", failures)


def count_panel_issues(
    panel: DataFrame,
    customers: DataFrame,
    cancellations: DataFrame,
    window: ReportingWindow,
) -> DataFrame:
    """Return one row with the total ``failures`` of :func:`find_panel_issues`, in one table scan.

    Each customer-year is aggregated to one row before the shuffle, with active months as a bitmask.
    """
    month = F.month("month_start")
    is_active = F.col("is_active")
    duplicate_flags = [
        (F.count_if(month == number) > 1).cast("long") for number in range(1, 13)
    ]
    violation_flags = [
        F.col("versions_live_at_month_end") > 1,
        (F.col("mrr") > 0) & ~is_active,
    ]
    month_bit = F.call_function("shiftleft", F.lit(1), month - 1)
    january_index = (window.position("month_start") - month + 1).alias("january")
    customer_years = panel.groupBy("customer_id", january_index).agg(
        F.count("*").alias("rows"),
        sum_columns([*duplicate_flags, *map(F.count_if, violation_flags)]).alias(
            "failures"
        ),
        F.bit_or(F.when(is_active & window.covers("month_start"), month_bit)).alias(
            "active_months"
        ),
    )
    cancels = (
        _cancels_by_month(cancellations, window)
        .groupBy("customer_id")
        .agg(F.collect_list(F.struct("idle_from", "count")).alias("cancels"))
    )

    def add_cancel_failures(acc: Column, cancel: Column) -> Column:
        allowed_months = F.greatest(
            F.least(cancel["idle_from"] - F.col("january"), F.lit(12)), F.lit(0)
        )
        after_cancel_mask = F.call_function(
            "shiftright", F.col("active_months"), allowed_months
        )
        return acc + cancel["count"] * F.bit_count(after_cancel_mask)

    cancel_failures = coalesce_zero(
        F.aggregate("cancels", F.lit(0).cast("long"), add_cancel_failures)
    )
    actual = customer_years.join(cancels, "customer_id", "left").select(
        "rows", (F.col("failures") + cancel_failures).alias("failures")
    )
    combined = union_all(
        [actual, customers.select(F.lit(-window.months).alias("rows"))]
    )
    return combined.agg(
        (sum_or_zero("failures") + (sum_or_zero("rows") != 0).cast("long")).alias(
            "failures"
        )
    )


def check_customer_months(
    panel: DataFrame,
    customers: DataFrame,
    cancellations: DataFrame,
    window: ReportingWindow,
) -> DataFrame:
    """Return one row per violation of the five customer-month checks."""
    return replicate_rows(
        find_panel_issues(panel, customers, cancellations, window), "failures"
    )


def _movement_total() -> Column:
    return sum_columns([F.col(name) for name in MOVEMENT_COLUMNS])


def check_mrr_reconciles(bridge: DataFrame, snapshot: DataFrame) -> DataFrame:
    """For each month in either mart, flag whether the movements add up and the MRR totals match."""
    totals = snapshot.groupBy("month").agg(F.sum("total_mrr").alias("snapshot_mrr"))
    comparison = bridge.join(totals, "month", "full").select(
        "month",
        *[
            coalesce_zero(name).alias(name)
            for name in ("ending_mrr", "snapshot_mrr", "net_new_mrr")
        ],
        coalesce_zero(_movement_total()).alias("movement_total"),
    )
    return comparison.withColumns(
        {
            "sums_match": F.col("movement_total") == F.col("net_new_mrr"),
            "snapshot_matches": F.col("snapshot_mrr") == F.col("ending_mrr"),
        }
    )


def check_bridge_sums(bridge: DataFrame) -> DataFrame:
    """Return months where the four movements do not sum to net new MRR."""
    return bridge.filter(_movement_total() != F.col("net_new_mrr"))


def check_bridge_matches_snapshot(bridge: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Return months whose ending MRR differs from the snapshot total; a missing month counts as 0."""
    return check_mrr_reconciles(bridge, snapshot).filter(~F.col("snapshot_matches"))

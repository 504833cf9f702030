"""Queries that build and repair SCD2 subscription history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revloom.operators import history, revenue, timeline
from revloom.quality import repair
from revloom.queries.revenue import mrr_movements
from revloom.sources.dataset import Dataset
from revloom.sources.storage import pin
from revloom.window import DEFAULT_WINDOW, ReportingWindow


def scd2_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build SCD2 versions with validity dates, status and current flag from the plan change log."""
    return history.scd2_versions(Dataset(spark, data_dir).plan_changes)


def lifecycle_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive signup, upgrade, downgrade and cancel events from the subscription history."""
    return history.derive_lifecycle_events(Dataset(spark, data_dir).subscriptions)


def _build_repaired_history(dataset: Dataset, window: ReportingWindow) -> DataFrame:
    return repair.repair_history(
        dataset.subscriptions,
        dataset.events,
        dataset.invoices,
        dataset.plans,
        window.as_of,
    )


def repair_subscription_history(
    spark: SparkSession, data_dir: str, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return all versions, repaired using events and invoices, with changes logged as JSON.

    Exclude rows whose ``action`` is 'removed' to get the corrected history.
    """
    return _build_repaired_history(Dataset(spark, data_dir), window).withColumn(
        "changes", F.to_json("changes")
    )


def subscription_repair_log(
    spark: SparkSession, data_dir: str, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return one row per history correction, with the old value, new value and reason."""
    return repair.repair_log(_build_repaired_history(Dataset(spark, data_dir), window))


def repair_mrr_impact(
    spark: SparkSession, data_dir: str, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Compare the MRR bridges built from the raw and repaired subscription histories.

    A spurious gap spanning a month end appears as churn followed by new business, so a repair can
    reduce both movements by much more than it changes the MRR balance.
    """
    dataset = Dataset(spark, data_dir)
    corrected = pin(repair.corrected_versions(_build_repaired_history(dataset, window)))
    runs = timeline.revenue_runs(
        dataset.customers, history.with_plan(corrected, dataset.plans), window
    )
    restated = revenue.mrr_movements(
        timeline.count_customers_by_month(runs, window, "mrr", "prev_mrr"), window
    )
    return revenue.compare_bridges(mrr_movements(spark, data_dir, window), restated)

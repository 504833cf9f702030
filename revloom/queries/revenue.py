"""Queries for monthly recurring revenue (MRR) and MRR movements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revloom.operators import revenue, summaries, timeline
from revloom.operators.customers import SEGMENT_COLUMNS
from revloom.queries.inputs import priced_versions, revenue_runs, revenue_counts
from revloom.sources.dataset import Dataset
from revloom.window import DEFAULT_WINDOW, ReportingWindow


def mrr_movements(
    spark: SparkSession, data_dir: str, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Build the monthly MRR bridge of new, expansion, contraction and churned revenue."""
    counts = revenue_counts(Dataset(spark, data_dir), window, "prev_mrr")
    return revenue.mrr_movements(counts, window)


def mrr_snapshot(
    spark: SparkSession, data_dir: str, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return month-end customer counts and MRR by plan and region."""
    counts = revenue_counts(Dataset(spark, data_dir), window, "plan_name", "region")
    return revenue.mrr_snapshot(counts)


def customer_mrr_changes(
    spark: SparkSession, data_dir: str, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return customer-level bridge detail: MRR, prior-month MRR and the movement."""
    return revenue.customer_mrr_changes(
        revenue_runs(Dataset(spark, data_dir), window), window
    )


def change_log_bridge(
    spark: SparkSession, data_dir: str, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Compute the MRR bridge directly from the plan change log, without building SCD2 versions."""
    dataset = Dataset(spark, data_dir)
    runs = timeline.change_log_runs(dataset.plan_changes, dataset.plans, window)
    return revenue.mrr_movements(
        timeline.count_customers_by_month(runs, window, "mrr", "prev_mrr"), window
    )


def segment_bridge(
    spark: SparkSession, data_dir: str, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Build a separate MRR bridge for each region, industry and company size."""
    runs = revenue_runs(Dataset(spark, data_dir), window)
    return revenue.segment_bridge(runs, window, SEGMENT_COLUMNS)


def period_bridge(
    spark: SparkSession, data_dir: str, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Roll up the MRR bridge to quarters, years and the full reporting window."""
    return revenue.period_bridge(mrr_movements(spark, data_dir, window), window)


def movement_series(
    spark: SparkSession, data_dir: str, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Unpivot the MRR bridge to one row per month and movement for a stacked chart."""
    return revenue.movement_series(mrr_movements(spark, data_dir, window))


def run_rate(
    spark: SparkSession, data_dir: str, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return annualized MRR (ARR) and average MRR per paying customer for each month."""
    return revenue.run_rate(mrr_movements(spark, data_dir, window))


def mrr_growth(
    spark: SparkSession, data_dir: str, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return year-over-year MRR growth for each month."""
    return revenue.mrr_growth(mrr_movements(spark, data_dir, window))


def mrr_trend_by_plan(
    spark: SparkSession, data_dir: str, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return month-end MRR by plan for the trend chart."""
    counts = revenue_counts(Dataset(spark, data_dir), window, "plan_name")
    return revenue.mrr_trend_by_plan(revenue.mrr_snapshot(counts, groups=()))


def revenue_concentration(
    spark: SparkSession, data_dir: str, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return each plan's share of customers and MRR by month."""
    counts = revenue_counts(Dataset(spark, data_dir), window, "plan_name")
    return revenue.revenue_concentration(revenue.mrr_snapshot(counts, groups=()))


def plan_migration_matrix(
    spark: SparkSession, data_dir: str, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return customer counts and MRR for each plan-to-plan transition between month ends."""
    group_cols = ("prev_mrr", "plan_name", "prev_plan_name")
    counts = revenue_counts(Dataset(spark, data_dir), window, *group_cols)
    return revenue.plan_migration_matrix(counts, window)


def revenue_retention(
    spark: SparkSession, data_dir: str, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return net and gross revenue retention over the 12 months after each base month."""
    dataset = Dataset(spark, data_dir)
    return revenue.revenue_retention(
        dataset.customers, priced_versions(dataset), window
    )


def daily_mrr(
    spark: SparkSession, data_dir: str, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return daily MRR and paying customer counts, capturing intra-month changes."""
    dataset = Dataset(spark, data_dir)
    return revenue.daily_mrr(dataset.customers, priced_versions(dataset), window)


def kpi_report(
    spark: SparkSession, data_dir: str, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return one row of KPIs: MRR, growth, churn, revenue retention and payment success."""
    dataset = Dataset(spark, data_dir)
    return summaries.kpi_report(
        dataset.customers,
        priced_versions(dataset),
        dataset.events,
        dataset.invoices,
        window.as_of,
    )

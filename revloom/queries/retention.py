"""Signup, cohort retention, plan change and churn queries."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from revloom.operators import churn, cohorts, customers
from revloom.queries import inputs
from revloom.queries.models import dim_customers
from revloom.sources.dataset import Dataset
from revloom.window import DEFAULT_WINDOW, ReportingWindow

# Signup data is incomplete for this many days before the as-of date, so seasonality excludes them.
_CLOSING_DAYS = 30


def cohort_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers by signup month."""
    return cohorts.cohort_sizes(Dataset(spark, data_dir).customers)


def cohort_grid(
    spark: SparkSession, data_dir: str, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return one row per cell of the retention triangle, with cohort size and age."""
    return cohorts.cohort_grid(cohort_sizes(spark, data_dir), window)


def cohort_active_counts(
    spark: SparkSession, data_dir: str, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Count active customers by signup cohort and month."""
    return cohorts.cohort_active_counts(
        inputs.activity_counts(Dataset(spark, data_dir), window)
    )


def cohort_retention(
    spark: SparkSession, data_dir: str, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return the retention triangle: the share of each signup cohort active in each month."""
    return cohorts.cohort_retention(
        inputs.activity_counts(Dataset(spark, data_dir), window)
    )


def logo_retention(
    spark: SparkSession, data_dir: str, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return the share of customers active 12 months after their signup month."""
    return cohorts.logo_retention(cohort_retention(spark, data_dir, window))


def retention_heatmap(
    spark: SparkSession, data_dir: str, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Pivot first-year retention to one row per cohort for the heatmap."""
    return cohorts.retention_heatmap(cohort_retention(spark, data_dir, window))


def cohort_revenue_retention(
    spark: SparkSession, data_dir: str, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return each signup cohort's MRR by month, relative to its first-month MRR."""
    counts = inputs.revenue_counts(Dataset(spark, data_dir), window, "cohort_month")
    return cohorts.cohort_revenue_retention(counts, window)


def signup_seasonality(
    spark: SparkSession, data_dir: str, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Compare daily signups per calendar month to a baseline excluding January and September."""
    end_date = window.as_of - timedelta(days=_CLOSING_DAYS + 1)
    return customers.signup_seasonality(
        Dataset(spark, data_dir).customers, window.start, end_date
    )


def churn_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cancellations by month and plan, with the mean days since signup."""
    dataset = Dataset(spark, data_dir)
    return churn.churn_by_month(
        dataset.events, inputs.priced_versions(dataset), dataset.customers
    )


def customer_churn_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of all customers who have ever cancelled."""
    return churn.customer_churn_rate(dim_customers(spark, data_dir))


def churn_by_starting_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer churn rate by starting plan."""
    dataset = Dataset(spark, data_dir)
    return churn.churn_by_starting_plan(
        dataset.subscriptions, dataset.events, dataset.plans
    )


def churn_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return churn with 95% confidence intervals per region, industry and size combination."""
    return churn.churn_by_segment(dim_customers(spark, data_dir))


def early_churn_hazard(
    spark: SparkSession, data_dir: str, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Compare the churn hazard rate in the first 90 days of tenure to the rate afterwards."""
    return churn.early_churn_hazard(inputs.tenures(Dataset(spark, data_dir), window))


def churn_survival_curve(
    spark: SparkSession, data_dir: str, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return Kaplan-Meier customer survival estimates by starting plan and tenure."""
    return churn.survival_curve(inputs.life_table(Dataset(spark, data_dir), window))


def event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count received rows and distinct events by lifecycle event type."""
    return churn.event_counts(Dataset(spark, data_dir).events)


def plan_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count upgrades, downgrades and the customers who made either change."""
    dataset = Dataset(spark, data_dir)
    return churn.plan_change_summary(dataset.events, dataset.subscriptions)

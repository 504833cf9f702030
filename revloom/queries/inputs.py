"""Derived input tables shared by several query modules."""

from __future__ import annotations

from pyspark.sql import DataFrame

from revloom.operators import churn, customers, history, timeline
from revloom.operators.cohorts import with_cohort
from revloom.sources.dataset import Dataset
from revloom.window import ReportingWindow


def priced_versions(data: Dataset) -> DataFrame:
    """Return subscription versions with their plan's name and price."""
    return history.subscriptions_history(data.subscriptions, data.plans)


def revenue_runs(data: Dataset, window: ReportingWindow) -> DataFrame:
    """Return each customer's MRR runs, with the customer's attributes and cohort."""
    return timeline.revenue_runs(
        with_cohort(data.customers), priced_versions(data), window
    )


def revenue_counts(data: Dataset, window: ReportingWindow, *columns: str) -> DataFrame:
    """Count customers per month by ``mrr`` and any other ``columns`` of :func:`revenue_runs`."""
    return timeline.count_customers_by_month(
        revenue_runs(data, window), window, "mrr", *columns
    )


def activity_counts(data: Dataset, window: ReportingWindow) -> DataFrame:
    """Count customers per month by ``cohort_month`` and ``is_active``."""
    runs = timeline.activity_runs(
        with_cohort(data.customers), data.subscriptions, window
    )
    return timeline.count_customers_by_month(runs, window, "cohort_month", "is_active")


def tenures(data: Dataset, window: ReportingWindow) -> DataFrame:
    """Return each customer's days from signup to their first cancellation or the as-of date."""
    return customers.customer_tenures(
        data.customers, data.events, data.subscriptions, window.as_of
    )


def life_table(data: Dataset, window: ReportingWindow) -> DataFrame:
    """Count customers and cancellations by starting plan and tenure."""
    return churn.life_table(tenures(data, window), data.subscriptions)

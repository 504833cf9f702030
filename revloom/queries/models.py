"""Warehouse models and their intermediate tables, each computed directly from the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revloom.operators import billing, customers, history, panel, tables
from revloom.operators.staging import stage_table
from revloom.sources.dataset import Dataset
from revloom.window import DEFAULT_WINDOW, ReportingWindow


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each of the five source tables."""
    return tables.row_counts(Dataset(spark, data_dir).source_tables())


def stg_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the business columns of every customer."""
    return stage_table(Dataset(spark, data_dir).customers, "customers")


def stg_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plans and their list prices."""
    return stage_table(Dataset(spark, data_dir).plans, "plans")


def stg_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the business columns of every subscription version."""
    return stage_table(Dataset(spark, data_dir).subscriptions, "subscriptions")


def stg_subscription_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all lifecycle event records, including redeliveries, without their arrival time."""
    return stage_table(Dataset(spark, data_dir).events, "subscription_events")


def stg_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all invoice records, including redeliveries, without their arrival time."""
    return stage_table(Dataset(spark, data_dir).invoices, "invoices")


def subscriptions_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every subscription version with its plan's name and monthly list price."""
    data = Dataset(spark, data_dir)
    return history.subscriptions_history(data.subscriptions, data.plans)


def customer_month_grid(
    spark: SparkSession, data_dir: str, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return one row per customer and month in the window, with the month's first and last day."""
    return panel.customer_month_grid(Dataset(spark, data_dir).customers, window)


def versions_in_month(
    spark: SparkSession, data_dir: str, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Pair each version with every month it overlaps, to trace a month's MRR to its source."""
    versions = subscriptions_history(spark, data_dir)
    return panel.versions_in_month(Dataset(spark, data_dir).customers, versions, window)


def month_end_state(
    spark: SparkSession, data_dir: str, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return each customer's month-end plan and price, for their active months only."""
    versions = subscriptions_history(spark, data_dir)
    return panel.month_end_state(Dataset(spark, data_dir).customers, versions, window)


def customer_months(
    spark: SparkSession, data_dir: str, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return one row per customer and month, with month-end plan, MRR and an active flag."""
    versions = subscriptions_history(spark, data_dir)
    return panel.customer_months(Dataset(spark, data_dir).customers, versions, window)


def cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every cancellation record, joined to its version to identify the customer."""
    data = Dataset(spark, data_dir)
    return customers.cancellations(data.events, data.subscriptions)


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every customer with their signup cohort and whether they have ever cancelled."""
    data = Dataset(spark, data_dir)
    return customers.dim_customers(data.customers, data.events, data.subscriptions)


def fct_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every invoice row with its customer, plan and month."""
    versions = subscriptions_history(spark, data_dir)
    return billing.fct_invoices(Dataset(spark, data_dir).invoices, versions)

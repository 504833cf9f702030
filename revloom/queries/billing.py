"""Invoice and payment queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revloom.functions.identifiers import INVOICE_ID
from revloom.operators import billing, history, ordering, sketches, summaries
from revloom.operators.staging import latest_deliveries
from revloom.queries.inputs import priced_versions
from revloom.queries.revenue import mrr_movements
from revloom.sources.dataset import Dataset
from revloom.window import DEFAULT_WINDOW, ReportingWindow


def billing_schedule(
    spark: SparkSession, data_dir: str, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return the expected invoices for each version up to the as-of date, at list price."""
    return history.billing_schedule(
        priced_versions(Dataset(spark, data_dir)), window.as_of
    )


def sequential_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a gap-free number to every invoice, ordered by version, date and ID."""
    invoices = Dataset(spark, data_dir).invoices
    deduplicated = latest_deliveries(
        invoices, "invoice_id", "subscription_id", "invoice_date"
    )
    order = [F.asc_nulls_last("subscription_id"), "invoice_date", "invoice_id"]
    numbered = ordering.with_sequential_ids(
        deduplicated, order, "invoice_number", *INVOICE_ID
    )
    return numbered.select("invoice_id", "seq", "invoice_number")


def billing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, amount and share of invoices by payment status, with a grand total."""
    return billing.billing_summary(Dataset(spark, data_dir).invoices)


def billed_vs_mrr(
    spark: SparkSession, data_dir: str, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Compare each month's MRR with the amounts invoiced, paid, failed and refunded."""
    bridge = mrr_movements(spark, data_dir, window)
    return billing.billed_vs_mrr(bridge, Dataset(spark, data_dir).invoices, window)


def billing_restatement(
    spark: SparkSession, data_dir: str, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Report how late-arriving and corrected invoices changed each month's billing after close."""
    return billing.billing_restatement(Dataset(spark, data_dir).invoices, window)


def customer_lifetime_summary(
    spark: SparkSession, data_dir: str, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return one row per customer for account teams: plans, first cancellation and payments."""
    data = Dataset(spark, data_dir)
    return summaries.customer_lifetime_summary(
        data.customers, priced_versions(data), data.events, data.invoices, window.as_of
    )


def top_paying_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by amount paid per year and region, with their share of it."""
    data = Dataset(spark, data_dir)
    return billing.top_paying_customers(
        data.invoices, data.subscriptions, data.customers
    )


def approx_billed_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers billed in each month, quarter and year, and overall."""
    data = Dataset(spark, data_dir)
    return sketches.billed_customers(data.invoices, data.subscriptions)


def approx_heavy_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find versions with over 0.2% of all invoice rows, a sign of resellers or billing errors."""
    return sketches.find_heavy_hitters(
        Dataset(spark, data_dir).invoices, "subscription_id"
    )


def approx_lifetime_paid_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of lifetime payments per customer for each signup cohort."""
    data = Dataset(spark, data_dir)
    return sketches.lifetime_paid_quantiles(
        data.customers, data.subscriptions, data.invoices
    )

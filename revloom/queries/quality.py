"""Data quality checks and reconciliations. ``target`` identifies the column being validated."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revloom.operators.customers import owners
from revloom.operators.skew import join_dimension
from revloom.operators.tables import union_with_labels
from revloom.operators.timeline import activity_runs
from revloom.quality import checks, marts, reconciliation, versions
from revloom.queries import models, revenue
from revloom.queries.inputs import priced_versions
from revloom.sources import schemas
from revloom.sources.dataset import Dataset
from revloom.sources.storage import pin
from revloom.window import DEFAULT_WINDOW, ReportingWindow, shift_month


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate primary key values in each source table."""
    violations = {
        f"raw_{name}.{df.columns[0]}": checks.check_unique(df, df.columns[0])
        for name, df in Dataset(spark, data_dir).source_tables().items()
    }
    return union_with_labels(violations, "target")


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IDs of subscription versions and invoices that resolve to a null customer ID."""
    dataset = Dataset(spark, data_dir)
    invoices = join_dimension(
        dataset.invoices, owners(dataset.subscriptions), "subscription_id"
    )
    violations = {
        f"{model}.customer_id": checks.count_by(
            checks.check_not_null(df, "customer_id"), F.col(key).alias("row_id")
        )
        for model, df, key in [
            ("stg_subscriptions", dataset.subscriptions, "subscription_id"),
            ("fct_invoices", invoices, "invoice_id"),
        ]
    }
    return union_with_labels(violations, "target")


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return foreign keys that reference missing customers, plans or subscription versions."""
    dataset = Dataset(spark, data_dir)
    violations = {
        f"{child}.{column}": checks.check_relationships(
            dataset.table(child), column, parent
        )
        for child, column, parent in [
            ("raw_subscriptions", "customer_id", dataset.customers),
            ("raw_subscriptions", "plan_id", dataset.plans),
            ("raw_subscription_events", "subscription_id", dataset.subscriptions),
            ("raw_invoices", "subscription_id", dataset.subscriptions),
        ]
    }
    return union_with_labels(violations, "target")


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid statuses and event types with their row counts."""
    dataset = Dataset(spark, data_dir)
    violations = {
        f"{table}.{column}": checks.check_accepted_values(
            dataset.table(table), column, accepted
        )
        for table, column, accepted in [
            ("raw_subscriptions", "status", schemas.SUBSCRIPTION_STATUSES),
            ("raw_subscription_events", "event_type", schemas.EVENT_TYPES),
            ("raw_invoices", "status", schemas.INVOICE_STATUSES),
        ]
    }
    return union_with_labels(violations, "target")


def check_no_future_dates(
    spark: SparkSession, data_dir: str, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return event, invoice and subscription end dates that fall after the as-of date."""
    dataset = Dataset(spark, data_dir)
    as_of = window.as_of
    violations = {
        f"{table}.{column}": checks.check_no_future_dates(
            dataset.table(table), key, column, as_of
        )
        for table, key, column in [
            ("raw_subscription_events", "event_id", "event_date"),
            ("raw_invoices", "invoice_id", "invoice_date"),
            ("raw_subscriptions", "subscription_id", "valid_to"),
        ]
    }
    return union_with_labels(violations, "target")


def check_plan_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return upgrade and downgrade events whose plan change does not match the event type."""
    return checks.check_plan_direction(Dataset(spark, data_dir).events)


def check_invoice_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invoice rows whose amount differs from the subscription version's list price."""
    dataset = Dataset(spark, data_dir)
    return checks.check_invoice_price(dataset.invoices, priced_versions(dataset))


def check_window_covers(
    spark: SparkSession, data_dir: str, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return months that contain events but fall outside the reporting window."""
    return checks.check_window_covers(Dataset(spark, data_dir).events, window)


def check_no_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of a customer's subscription versions with overlapping validity periods."""
    return versions.check_no_overlap(Dataset(spark, data_dir).subscriptions)


def check_scd2_contiguous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return superseded SCD2 versions that are still open, leave a gap or overlap the next one."""
    return versions.check_scd2_contiguous(Dataset(spark, data_dir).subscriptions)


def check_scd2_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers whose current flags or latest version conflict with their churn status."""
    return versions.check_scd2_current(Dataset(spark, data_dir).subscriptions)


def check_customer_months(
    spark: SparkSession, data_dir: str, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Build the customer-month table and return all violations of its five invariants."""
    customer_months = pin(models.customer_months(spark, data_dir, window))
    customers = Dataset(spark, data_dir).customers
    cancels = models.cancellations(spark, data_dir)
    return marts.check_customer_months(customer_months, customers, cancels, window)


def check_single_live_version(
    spark: SparkSession, data_dir: str, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return customer-months whose plan and MRR were selected from multiple active versions."""
    return marts.check_single_live_version(
        models.customer_months(spark, data_dir, window)
    )


def check_inactive_after_cancel(
    spark: SparkSession, data_dir: str, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return months in which a customer is still marked active after cancelling."""
    dataset = Dataset(spark, data_dir)
    active_runs = activity_runs(
        dataset.customers, dataset.subscriptions, window
    ).filter("is_active")
    return marts.months_after_cancel(
        active_runs, models.cancellations(spark, data_dir), window
    )


def check_mrr_reconciles(
    spark: SparkSession, data_dir: str, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Build the MRR bridge and snapshot independently and reconcile them by month."""
    return marts.check_mrr_reconciles(
        revenue.mrr_movements(spark, data_dir, window),
        revenue.mrr_snapshot(spark, data_dir, window),
    )


def table_diff(
    spark: SparkSession,
    data_dir: str,
    window: ReportingWindow = DEFAULT_WINDOW,
    since: date | None = None,
) -> DataFrame:
    """Return invoice rows that differ between the current snapshot and one just before ``since``.

    ``since`` defaults to the start of the reporting window's last three months.
    """
    cutoff = since or shift_month(window.last_month, -2)
    return reconciliation.diff_feed_since(
        Dataset(spark, data_dir).invoices, "invoice_id", cutoff
    )


def billing_reconciliation(
    spark: SparkSession, data_dir: str, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Reconcile against the billing schedule to find missing, duplicate or unscheduled invoices."""
    dataset = Dataset(spark, data_dir)
    return reconciliation.billing_reconciliation(
        dataset.invoices, priced_versions(dataset), window.as_of
    )


def event_log_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile against the subscription history to find missing, extra or misdated events."""
    dataset = Dataset(spark, data_dir)
    return reconciliation.event_log_reconciliation(
        dataset.events, dataset.subscriptions
    )


def invoice_version_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invoices billed to an inactive version, with the version in effect at the time."""
    dataset = Dataset(spark, data_dir)
    return reconciliation.invoice_version_as_of(
        dataset.invoices, priced_versions(dataset)
    )

"""Streaming jobs that process all available source files and then stop.

Rerunning a job with the same ``out`` processes only new files. Without ``out``, the job starts
from the beginning in a temporary directory that is kept until the application exits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revloom.queries.inputs import priced_versions
from revloom.sources.dataset import Dataset
from revloom.sources.storage import create_scratch_folder
from revloom.streaming.ingest import JsonIngest
from revloom.streaming.subscriptions import CurrentPlans, DistinctEvents, FirstPayments
from revloom.streaming.totals import BillingByMonth, DailyBookings, InvoiceQuality
from revloom.window import DEFAULT_WINDOW, ReportingWindow


def _open(spark: SparkSession, data_dir: str, out: str | None) -> tuple[Dataset, str]:
    return Dataset(spark, data_dir), out or create_scratch_folder(spark, "stream")


def stream_json_ingest(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Ingest each new JSON file into the raw tables exactly once and return a per-file report."""
    dataset, out_dir = _open(spark, data_dir, out)
    return JsonIngest(dataset.stream("source_files"), out_dir).catch_up()


def stream_event_dedup(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Deduplicate lifecycle events and store each one with its customer."""
    dataset, out_dir = _open(spark, data_dir, out)
    events = dataset.stream("raw_subscription_events")
    return DistinctEvents(events, dataset.subscriptions, out_dir).catch_up()


def stream_billing_by_month(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Maintain invoice totals by month, plan and status, restating them as corrections arrive."""
    dataset, out_dir = _open(spark, data_dir, out)
    return BillingByMonth(
        dataset.stream("raw_invoices"), priced_versions(dataset), out_dir
    ).catch_up()


def stream_current_plan(
    spark: SparkSession,
    data_dir: str,
    window: ReportingWindow = DEFAULT_WINDOW,
    out: str | None = None,
) -> DataFrame:
    """Maintain each account's plan and MRR on the as-of date, handling out-of-order changes."""
    dataset, out_dir = _open(spark, data_dir, out)
    return CurrentPlans(
        dataset.stream("plan_changes"), dataset.plans, out_dir, window.as_of
    ).catch_up()


def stream_daily_mrr_bookings(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Maintain daily MRR gains and losses from signups, plan changes and cancellations."""
    dataset, out_dir = _open(spark, data_dir, out)
    return DailyBookings(
        dataset.stream("raw_subscription_events"), dataset.plans, out_dir
    ).catch_up()


def stream_signup_first_payment(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Match the signup and invoice streams to identify signups that paid within 45 days."""
    dataset, out_dir = _open(spark, data_dir, out)
    events = dataset.stream("raw_subscription_events")
    invoices = dataset.stream("raw_invoices")
    return FirstPayments(events, invoices, out_dir).catch_up()


def stream_invoice_quality(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Maintain daily counts of late, future-dated, orphaned, mislabelled and mispriced invoices."""
    dataset, out_dir = _open(spark, data_dir, out)
    return InvoiceQuality(
        dataset.stream("raw_invoices"), priced_versions(dataset), out_dir
    ).catch_up()

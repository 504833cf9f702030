"""Reconciliation checks between tables that should be consistent.

Expected and actual rows are unioned and aggregated together. This takes one shuffle with map-side
aggregation, whereas a full outer join would take three.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revloom.functions.dates import live_on, is_loaded_before
from revloom.functions.measures import sum_or_zero
from revloom.operators.history import VERSION_ORDER, billing_schedule, ends_in_cancel
from revloom.operators.skew import join_dimension
from revloom.operators.staging import latest_deliveries
from revloom.operators.tables import union_with_labels, table_diff, union_all
from revloom.sources.schemas import OPENING_EVENT_TYPES
from revloom.sources.storage import pin


def billing_reconciliation(
    invoices: DataFrame, history: DataFrame, as_of: date
) -> DataFrame:
    """Return the dates on which a version's billing is 'missing', 'doubled' or 'unscheduled'."""
    issued = latest_deliveries(
        invoices, "invoice_id", "subscription_id", "invoice_date", "amount"
    )
    scheduled = billing_schedule(history, as_of).select(
        "subscription_id", "invoice_date", "cycle", F.col("amount").alias("price")
    )
    is_due = F.col("due")
    issued_count = F.col("invoices")
    by_day = (
        union_all([issued.filter(F.col("subscription_id").isNotNull()), scheduled])
        .groupBy("subscription_id", "invoice_date")
        .agg(
            (F.count("cycle") > 0).alias("due"),
            F.count_if(F.isnull("cycle")).alias("invoices"),
            sum_or_zero("amount").alias("billed_amount"),
            F.max("price").alias("price"),
        )
    )
    issue = (
        F.when(~is_due, "unscheduled")
        .when(issued_count == 0, "missing")
        .otherwise("doubled")
    )
    return by_day.filter(~is_due | (issued_count != 1)).select(
        "subscription_id",
        "invoice_date",
        issue.alias("issue"),
        "invoices",
        "billed_amount",
        F.when(is_due, F.col("price")).otherwise(0).alias("expected_amount"),
    )


def event_log_reconciliation(events: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Return mismatches between logged opening and cancel events and those the versions imply."""
    cancel_date = F.when(ends_in_cancel(), F.col("valid_to"))
    expected = (
        subscriptions.withColumns({"open": F.col("valid_from"), "cancel": cancel_date})
        .unpivot("subscription_id", ["open", "cancel"], "kind", "event_date")
        .dropna()
    )
    event_type = F.col("event_type")
    kind = F.when(event_type.isin(*OPENING_EVENT_TYPES), "open").when(
        event_type == "cancel", "cancel"
    )
    columns = ["subscription_id", kind.alias("kind"), "event_date"]
    logged = latest_deliveries(events, "event_id", *columns).drop("event_id").dropna()
    sides = {"expected_events": expected, "logged_events": logged}
    return (
        union_with_labels(sides, "side")
        .groupBy("subscription_id", "kind", "event_date")
        .agg(*[F.count_if(F.col("side") == side).alias(side) for side in sides])
        .filter(F.col("expected_events") != F.col("logged_events"))
    )


def versions_as_of(
    lookup_dates: DataFrame, history: DataFrame, date_column: str
) -> DataFrame:
    """Return the latest live version for each ``customer_id`` and date in ``lookup_dates``.

    This as-of join avoids a many-to-many join per customer. Dates are collected into one set per
    customer and versions are deduplicated to one per validity period, so the date range bounds the
    size of both. Each period is then exploded into the lookup dates it covers.
    """
    dates_by_customer = lookup_dates.groupBy("customer_id").agg(
        F.collect_set(date_column).alias("days")
    )
    periods = history.groupBy("customer_id", "valid_from", "valid_to").agg(
        F.max(F.struct(*VERSION_ORDER, "monthly_price")).alias("version")
    )
    return (
        join_dimension(
            periods, dates_by_customer, "customer_id", "inner", skewed_like=history
        )
        .withColumn(date_column, F.explode(F.filter("days", live_on)))
        .groupBy("customer_id", date_column)
        .agg(F.max("version").alias("live"))
        .select(
            "customer_id",
            date_column,
            F.col("live.subscription_id").alias("live_subscription_id"),
            F.col("live.monthly_price").alias("live_price"),
        )
    )


def invoice_version_as_of(invoices: DataFrame, history: DataFrame) -> DataFrame:
    """Return invoices outside their version's validity period, with the version live on that date."""
    latest_invoices = latest_deliveries(
        invoices, "invoice_id", "subscription_id", "invoice_date"
    )
    periods = history.select("subscription_id", "customer_id", "valid_from", "valid_to")
    out_of_period = pin(
        join_dimension(
            latest_invoices, periods, "subscription_id", "inner", skewed_like=invoices
        )
        .filter(~live_on(F.col("invoice_date")))
        .select(
            "invoice_id",
            "invoice_date",
            F.col("subscription_id").alias("billed_subscription_id"),
            "customer_id",
        )
    )
    live_versions = pin(versions_as_of(out_of_period, history, "invoice_date"))
    return join_dimension(
        out_of_period, live_versions, ["customer_id", "invoice_date"]
    ).select(*out_of_period.columns, "live_subscription_id", "live_price")


def diff_feed_since(feed: DataFrame, key: str, cutoff: date) -> DataFrame:
    """Diff a feed's snapshot just before ``cutoff`` against its current snapshot.

    A snapshot holds the latest record per key, including exact duplicates. Only keys loaded since
    ``cutoff`` can differ, so most of the feed is filtered out before the comparison.
    """
    recent_keys = pin(feed.filter(~is_loaded_before(cutoff)).select(key).distinct())
    affected_records = join_dimension(feed, recent_keys, key, "left_semi")
    record_counts = pin(affected_records.groupBy(*feed.columns).count())
    before = latest_deliveries(
        record_counts.filter(is_loaded_before(cutoff)), key
    ).drop("loaded_at")
    after = latest_deliveries(record_counts, key).drop("loaded_at")
    return table_diff(before, after, weight="count")

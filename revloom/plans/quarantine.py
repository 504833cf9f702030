"""Quarantine invalid subscription versions, events and invoices so they do not block reporting."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revloom.operators.skew import join_dimension
from revloom.operators.staging import with_replacement_time
from revloom.operators.tables import union_with_labels
from revloom.quality.checks import count_by
from revloom.session import run_concurrently
from revloom.sources.schemas import EVENT_TYPES, INVOICE_STATUSES, SUBSCRIPTION_STATUSES


def _keys(parent_df: DataFrame, key_column: str, flag_column: str) -> DataFrame:
    return parent_df.select(key_column, F.lit(True).alias(flag_column))


def classify_versions(
    subscriptions: DataFrame, customers: DataFrame, plans: DataFrame
) -> DataFrame:
    """Add an ``outcome`` column with the first failed check, or 'kept' if all pass.

    The checks, in order, are 'bad_customer', 'bad_plan' and 'bad_value'.
    """
    outcome = (
        F.when(F.isnull("known_customer"), "bad_customer")
        .when(F.isnotnull("plan_id") & F.isnull("known_plan"), "bad_plan")
        .when(~F.col("status").isin(*SUBSCRIPTION_STATUSES), "bad_value")
        .otherwise("kept")
    )
    customer_keys_df = _keys(customers, "customer_id", "known_customer")
    joined_df = join_dimension(subscriptions, customer_keys_df, "customer_id")
    joined_df = join_dimension(
        joined_df, _keys(plans, "plan_id", "known_plan"), "plan_id"
    )
    return joined_df.select(*subscriptions.columns, outcome.alias("outcome"))


def classify_feed(
    df: DataFrame,
    key_column: str,
    category_column: str,
    accepted_values: Sequence[str],
    versions: DataFrame,
) -> DataFrame:
    """Add an ``outcome`` column with the first failed check, or 'kept' if all pass.

    The checks, in order, are 'duplicate', 'bad_subscription' and 'bad_value'. All but the latest
    record per ``key_column`` are duplicates. The latest must reference a row in ``versions``, and
    its ``category_column`` must be null or in ``accepted_values``.
    """
    outcome = (
        F.when(F.isnotnull("replaced_at"), "duplicate")
        .when(F.isnull("known_version"), "bad_subscription")
        .when(~F.col(category_column).isin(*accepted_values), "bad_value")
        .otherwise("kept")
    )
    version_keys_df = _keys(versions, "subscription_id", "known_version")
    joined_df = join_dimension(
        with_replacement_time(df, key_column),
        version_keys_df,
        "subscription_id",
        skewed_like=df,
    )
    return joined_df.select(*df.columns, outcome.alias("outcome"))


def clean_rows(triaged: DataFrame) -> DataFrame:
    """Return the valid rows with the source table's schema."""
    return triaged.filter(F.col("outcome") == "kept").drop("outcome")


def quarantined_rows(triaged: DataFrame) -> DataFrame:
    """Return the rejected rows with all their columns and the rejection reason in ``outcome``."""
    return triaged.filter(F.col("outcome") != "kept")


def _write_by_outcome(triaged: DataFrame, path: str) -> DataFrame:
    writer = triaged.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy("outcome").parquet(path)
    return triaged.sparkSession.read.schema(triaged.schema).parquet(path)


def quarantine(
    raw_tables: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Write the three tables partitioned by outcome, and return the stored tables.

    Each table is written in one pass, overwriting earlier output. Valid rows go to
    ``<folder>/<table>/outcome=kept``, and quarantined rows to one partition per rejection reason.
    Events and invoices that reference a quarantined version are also quarantined.
    """
    classified_df = classify_versions(
        raw_tables["subscriptions"], raw_tables["customers"], raw_tables["plans"]
    )
    versions_df = _write_by_outcome(classified_df, f"{folder}/raw_subscriptions")
    valid_versions_df = clean_rows(versions_df)
    feeds = {
        "raw_subscription_events": classify_feed(
            raw_tables["subscription_events"],
            "event_id",
            "event_type",
            EVENT_TYPES,
            valid_versions_df,
        ),
        "raw_invoices": classify_feed(
            raw_tables["invoices"],
            "invoice_id",
            "status",
            INVOICE_STATUSES,
            valid_versions_df,
        ),
    }
    write_jobs = {
        name: partial(_write_by_outcome, df, f"{folder}/{name}")
        for name, df in feeds.items()
    }
    return {"raw_subscriptions": versions_df} | run_concurrently(
        versions_df.sparkSession, write_jobs
    )


def outcome_counts(triaged: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows by table and outcome."""
    outcomes = {name: df.select("outcome") for name, df in triaged.items()}
    return count_by(union_with_labels(outcomes, "table_name"), "table_name", "outcome")

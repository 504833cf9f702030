"""Derive JSON source tables from a change log and validate table copies against their sources."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revloom.functions.identifiers import (
    EVENT_ID,
    INVOICE_ID,
    SUBSCRIPTION_ID,
    format_padded_id,
)
from revloom.functions.measures import sum_or_zero
from revloom.operators import history, tables
from revloom.operators.ordering import with_global_row_number
from revloom.operators.staging import stage_table
from revloom.sources.storage import pin


def derive_source_tables(
    changes: DataFrame, plans: DataFrame, as_of: date
) -> dict[str, DataFrame]:
    """Derive subscriptions, events and invoices with consecutive ids from a plan change log.

    Only the versions are sorted. Running totals of their event and invoice counts provide id
    offsets, which avoids sorting those much larger tables. Payment status is left null.
    """
    with_counts = history.with_plan(history.scd2_versions(changes), plans).withColumns(
        {
            "events": history.ends_in_cancel().cast("int") + 1,
            "invoices": history.billing_cycles_due(as_of),
        }
    )
    offset_columns = {"events_before": "events", "invoices_before": "invoices"}
    numbered = with_global_row_number(
        with_counts, ["customer_id", "valid_from"], "seq", offset_columns
    )
    version_id = format_padded_id(F.col("seq"), *SUBSCRIPTION_ID)
    versions = pin(numbered.withColumn("subscription_id", version_id))

    event_number = (
        F.col("events_before") + (F.col("event_type") == "cancel").cast("int") + 1
    )
    events = history.derive_lifecycle_events(
        versions, keep=["events_before"]
    ).withColumn("event_id", format_padded_id(event_number, *EVENT_ID))
    invoice_number = F.col("invoices_before") + F.col("cycle") + 1
    invoices = history.billing_schedule(
        versions, as_of, keep=["invoices_before"]
    ).withColumns(
        {
            "invoice_id": format_padded_id(invoice_number, *INVOICE_ID),
            "status": F.lit(None).cast("string"),
        }
    )
    derived = {
        "subscriptions": versions,
        "subscription_events": events,
        "invoices": invoices,
    }
    return {name: stage_table(df, name) for name, df in derived.items()}


def version_index(derived: Mapping[str, DataFrame]) -> DataFrame:
    """Return each version with its first event and invoice ids, their counts and the billed amount."""
    events = (
        derived["subscription_events"]
        .groupBy("subscription_id")
        .agg(
            F.min_by("event_id", "event_date").alias("first_event_id"),
            F.count("*").alias("event_count"),
        )
    )
    invoices = (
        derived["invoices"]
        .groupBy("subscription_id")
        .agg(
            F.min_by("invoice_id", "invoice_date").alias("first_invoice_id"),
            F.count("*").alias("invoice_count"),
            F.sum("amount").alias("billed_amount"),
        )
    )
    return (
        derived["subscriptions"]
        .drop("status", "is_current")
        .join(events, "subscription_id", "left")
        .join(invoices, "subscription_id", "left")
        .fillna(0, ["event_count", "invoice_count", "billed_amount"])
    )


def _profile_tables(tables_by_name: Mapping[str, DataFrame]) -> DataFrame:
    profiles = {
        name: df.agg(
            F.count("*").alias("row_count"),
            sum_or_zero(tables.count_nulls_in_row(df)).alias("null_cells"),
            sum_or_zero(tables.row_char_count(df)).alias("text_chars"),
            tables.checksum(df).alias("checksum"),
        )
        for name, df in tables_by_name.items()
    }
    return tables.union_with_labels(profiles, "table_name")


def verify_copies(
    sources: Mapping[str, DataFrame], copies: Mapping[str, DataFrame]
) -> DataFrame:
    """Profile each copy and count the rows that differ from its source.

    Both sides are checksummed in one scan with no shuffle. A table is compared row by row only if
    its profiles or checksums do not match.
    """
    profiles_df = tables.union_with_labels(
        {"source": _profile_tables(sources), "copy": _profile_tables(copies)}, "side"
    )
    profiles = {(side, name): metrics for side, name, *metrics in profiles_df.collect()}
    report = []
    for name, source in sources.items():
        diff_count = 0
        if profiles["source", name] != profiles["copy", name]:
            diff_count = (
                tables.table_diff(source, copies[name])
                .agg(sum_or_zero("copies"))
                .first()[0]
            )
        row_count, null_cells, text_chars, _ = profiles["copy", name]
        report.append((name, row_count, null_cells, text_chars, diff_count))
    return tables.create_small_table(
        profiles_df.sparkSession,
        report,
        "table_name string, row_count bigint, null_cells bigint, text_chars bigint, "
        "rows_differing bigint",
    )

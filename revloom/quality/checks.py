"""Column- and row-level checks. Each returns its failures, so an empty result means it passed."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revloom.functions.dates import truncate_to_month
from revloom.operators.skew import join_dimension
from revloom.operators.staging import stage_table
from revloom.window import ReportingWindow


def count_by(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Group by ``columns`` and return the ``row_count`` of each group."""
    return df.groupBy(*columns).agg(F.count("*").alias("row_count"))


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Return the duplicated non-null values of ``column``."""
    value_counts = count_by(df.filter(F.col(column).isNotNull()), column)
    return value_counts.filter(F.col("row_count") > 1).select(
        F.col(column).cast("string").alias("key_value"), "row_count"
    )


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Return the rows where ``column`` is null. Empty strings do not count as null."""
    return df.filter(F.col(column).isNull())


def check_relationships(
    child: DataFrame, column: str, parent: DataFrame, parent_key: str | None = None
) -> DataFrame:
    """Return the non-null foreign keys in ``column`` that have no match in ``parent``.

    ``parent_key`` defaults to ``column``. Values are aggregated first so each is joined only once.
    """
    value_counts = count_by(child.filter(F.col(column).isNotNull()), column)
    unmatched = value_counts.join(
        parent.select(F.col(parent_key or column).alias(column)), column, "left_anti"
    )
    return unmatched.select(
        F.col(column).cast("string").alias("missing_value"), "row_count"
    )


def check_accepted_values(
    df: DataFrame, column: str, accepted: Sequence[str]
) -> DataFrame:
    """Return the non-null values of ``column`` that have no exact match in ``accepted``."""
    return count_by(
        df.filter(~F.col(column).isin(*accepted)), F.col(column).alias("bad_value")
    )


def check_no_future_dates(
    df: DataFrame, key: str, column: str, as_of: date
) -> DataFrame:
    """Return the ``key`` values whose date in ``column`` is after ``as_of``."""
    future_rows = df.filter(F.col(column) > as_of)
    return count_by(
        future_rows, F.col(key).alias("row_id"), F.col(column).alias("future_date")
    )


def check_plan_direction(events: DataFrame) -> DataFrame:
    """Return upgrades that do not increase the plan id and downgrades that do not decrease it."""
    event_type = F.col("event_type")
    old_plan = F.col("old_plan_id")
    new_plan = F.col("new_plan_id")
    direction_matches = F.when(event_type == "upgrade", new_plan > old_plan).otherwise(
        new_plan < old_plan
    )
    changes = stage_table(events, "subscription_events").filter(
        event_type.isin("upgrade", "downgrade")
    )
    return changes.filter(~direction_matches.eqNullSafe(True))


def with_price_issue(invoices: DataFrame, history: DataFrame) -> DataFrame:
    """Add ``expected_amount`` and ``issue``, the reason for a price mismatch (null if none)."""
    prices = history.select(
        "subscription_id",
        F.col("monthly_price").alias("expected_amount"),
        F.lit(True).alias("has_version"),
    )
    issue = (
        F.when(F.isnull("has_version"), "no_version")
        .when(F.isnull("expected_amount"), "no_price")
        .when(~F.equal_null("amount", "expected_amount"), "wrong_amount")
    )
    priced = join_dimension(invoices, prices, "subscription_id")
    return priced.withColumn("issue", issue).drop("has_version")


def check_invoice_price(invoices: DataFrame, history: DataFrame) -> DataFrame:
    """Return invoice rows whose version's list price is missing or differs from the amount."""
    failures = with_price_issue(invoices, history).filter(F.col("issue").isNotNull())
    return failures.select(
        "invoice_id", "subscription_id", "amount", "expected_amount", "issue"
    )


def check_window_covers(events: DataFrame, window: ReportingWindow) -> DataFrame:
    """Return event months outside the reporting window, which the monthly marts would omit."""
    side = F.when(F.col("event_date") < window.first_month, "before").otherwise("after")
    out_of_window = events.filter(~window.covers("event_date"))
    return count_by(
        out_of_window,
        truncate_to_month("event_date").alias("event_month"),
        side.alias("side"),
    )

"""SCD Type 2 subscription history, and the events and invoices derived from it.

A version is one customer's period on one plan. It is live from ``valid_from`` (inclusive) to
``valid_to`` (exclusive).
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revloom.functions.dates import calendar_months_between
from revloom.operators.ordering import with_shifted_columns
from revloom.operators.skew import join_dimension

# Sort key for a customer's versions.
VERSION_ORDER = ("valid_from", "subscription_id")


def with_plan(df: DataFrame, plans: DataFrame) -> DataFrame:
    """Add ``plan_name`` and ``monthly_price``; both are null for a null or unknown ``plan_id``."""
    return join_dimension(
        df, plans.select("plan_id", "plan_name", "monthly_price"), "plan_id"
    )


def subscriptions_history(subscriptions: DataFrame, plans: DataFrame) -> DataFrame:
    """Return every version, without data cleaning, with its plan's name and monthly list price."""
    return with_plan(subscriptions, plans).select(
        "subscription_id",
        "customer_id",
        "plan_id",
        "plan_name",
        "monthly_price",
        "status",
        "valid_from",
        "valid_to",
        "is_current",
    )


def latest_daily_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change per customer and day, with the version it opens if ``opens_version``.

    The highest ``change_id`` of each day is kept, and a null plan is a cancellation. Cancellations
    and no-op changes do not open a version. Deduplicating to one row per day bounds each window
    partition by the number of days, however many changes the customer has.
    """
    latest_changes = changes.groupBy(
        "customer_id", F.col("change_date").alias("valid_from")
    ).agg(
        F.max("change_id").alias("change_id"),
        F.max_by("plan_id", "change_id").alias("plan_id"),
    )
    customer_window = Window.partitionBy("customer_id").orderBy("valid_from")
    plan_changed = ~F.col("plan_id").eqNullSafe(F.lag("plan_id").over(customer_window))
    flagged_changes = (
        latest_changes.withColumn(
            "step", F.when(plan_changed, F.struct("valid_from", "plan_id"))
        )
        .withColumn("opens_version", F.isnotnull("step.plan_id"))
        .withColumn(
            "next_step", F.expr("lead(step) IGNORE NULLS").over(customer_window)
        )
    )
    closing_change = F.when(F.col("opens_version"), F.col("next_step"))
    is_canceled = closing_change.isNotNull() & closing_change["plan_id"].isNull()
    return flagged_changes.select(
        *latest_changes.columns,
        closing_change["valid_from"].alias("valid_to"),
        F.when(is_canceled, "canceled").otherwise("active").alias("status"),
        (F.col("opens_version") & closing_change.isNull()).alias("is_current"),
        "opens_version",
    )


def opened_versions(daily_changes: DataFrame) -> DataFrame:
    """Filter the output of :func:`latest_daily_changes` to the rows that open a version."""
    return daily_changes.filter("opens_version").drop("opens_version")


def scd2_versions(changes: DataFrame) -> DataFrame:
    """Build non-overlapping SCD Type 2 versions from a log of plan changes and cancellations."""
    return opened_versions(latest_daily_changes(changes))


def ends_in_cancel() -> Column:
    """Return a predicate for versions closed by a cancellation. It never evaluates to null."""
    return F.col("status").eqNullSafe("canceled") & F.col("valid_to").isNotNull()


def _event_struct(
    event_type: Column, date_column: str, old_plan: Column, new_plan: Column
) -> Column:
    return F.struct(
        event_type.alias("event_type"),
        F.col(date_column).alias("event_date"),
        old_plan.alias("old_plan_id"),
        new_plan.alias("new_plan_id"),
    )


def derive_lifecycle_events(
    subscriptions: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Derive signup, upgrade, downgrade and cancel events from a version history.

    A higher plan ID is a higher tier, and the version after a cancelled one is a new signup.
    Version columns listed in ``keep`` are passed through to the events.
    """
    versions = with_shifted_columns(
        subscriptions.filter(F.col("customer_id").isNotNull()),
        "customer_id",
        VERSION_ORDER,
        -1,
        {
            "start_before": "valid_from",
            "plan_before": "plan_id",
            "status_before": "status",
        },
    )
    plan = F.col("plan_id")
    prev_plan = F.col("plan_before")
    is_signup = F.col("start_before").isNull() | F.col("status_before").eqNullSafe(
        "canceled"
    )
    start_event_type = (
        F.when(is_signup, "signup")
        .when(plan > prev_plan, "upgrade")
        .when(plan < prev_plan, "downgrade")
    )
    events = F.array(
        _event_struct(
            start_event_type, "valid_from", F.when(~is_signup, prev_plan), plan
        ),
        _event_struct(
            F.when(ends_in_cancel(), "cancel"), "valid_to", plan, F.lit(None)
        ),
    )
    exploded = versions.select("subscription_id", F.inline(events), *keep)
    return exploded.filter(F.col("event_type").isNotNull())


def billing_cycles_due(as_of: date) -> Column:
    """Return the number of monthly invoices due for a version by ``as_of``.

    An anniversary on the day a version ends is not billed, and an open version is treated as
    ending on ``as_of``.
    """
    end_date = F.least(
        F.coalesce("valid_to", F.lit(as_of)), F.lit(as_of + timedelta(days=1))
    )
    month_diff = calendar_months_between("valid_from", end_date)
    final_month_cycles = (F.add_months("valid_from", month_diff) < end_date).cast("int")
    return F.greatest(month_diff + final_month_cycles, F.lit(0))


def billing_schedule(
    history: DataFrame, as_of: date, keep: Sequence[str] = ()
) -> DataFrame:
    """Generate one invoice at list price for each monthly anniversary of each version.

    Anniversaries are always measured from ``valid_from``, so a start on the 31st returns to the
    31st after a short month. Columns listed in ``keep`` are passed through to the invoices.
    """
    billable = history.withColumn("cycles", billing_cycles_due(as_of)).filter(
        F.col("cycles") > 0
    )
    return billable.withColumn(
        "cycle", F.explode(F.sequence(F.lit(0), F.col("cycles") - 1))
    ).select(
        "subscription_id",
        "cycle",
        F.add_months("valid_from", "cycle").alias("invoice_date"),
        F.col("monthly_price").alias("amount"),
        F.lit("USD").alias("currency"),
        *keep,
    )

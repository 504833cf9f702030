"""Customer-level attributes: starting plan, cancellation status and tenure.

Events reference a version, not a customer, so they join to customers through the version table.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revloom.functions.dates import truncate_to_month
from revloom.functions.measures import sum_or_zero
from revloom.operators.history import VERSION_ORDER
from revloom.operators.skew import join_dimension
from revloom.operators.staging import stage_table

# Attributes used to segment customers in reports.
SEGMENT_COLUMNS = ("region", "industry", "employee_size_band")


def owners(subscriptions: DataFrame) -> DataFrame:
    """Return the mapping from each version to its customer."""
    return subscriptions.select("subscription_id", "customer_id")


def cancel_events(events: DataFrame) -> DataFrame:
    """Return ``subscription_id`` and ``cancel_date`` for every cancel event, including duplicates."""
    cancels = events.filter(F.col("event_type") == "cancel")
    return cancels.select("subscription_id", F.col("event_date").alias("cancel_date"))


def cancellations(events: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Return every cancel row that references a known version, with that version's customer."""
    matched = join_dimension(
        cancel_events(events), owners(subscriptions), "subscription_id", "inner"
    )
    return matched.select("customer_id", "subscription_id", "cancel_date")


def first_cancel_by_version(events: DataFrame) -> DataFrame:
    """Return ``first_cancel_date`` for each version referenced by a cancel event."""
    by_version = cancel_events(events).groupBy("subscription_id")
    return by_version.agg(F.min("cancel_date").alias("first_cancel_date"))


def with_first_cancel(
    customers: DataFrame, events: DataFrame, subscriptions: DataFrame
) -> DataFrame:
    """Add ``first_cancel_date`` and a ``churned`` flag, which stays true for reactivated customers."""
    first_cancels = (
        first_cancel_by_version(events)
        .join(owners(subscriptions), "subscription_id")
        .groupBy("customer_id")
        .agg(
            F.min("first_cancel_date").alias("first_cancel_date"),
            F.lit(True).alias("churned"),
        )
    )
    joined = customers.join(first_cancels, "customer_id", "left")
    return joined.withColumn("churned", F.col("churned").isNotNull())


def dim_customers(
    customers: DataFrame, events: DataFrame, subscriptions: DataFrame
) -> DataFrame:
    """Build the customer dimension: attributes, signup cohort and 'active' or 'churned' status."""
    staged = stage_table(customers, "customers")
    return with_first_cancel(staged, events, subscriptions).select(
        *staged.columns,
        truncate_to_month("signup_date").alias("signup_cohort_month"),
        F.when(F.col("churned"), "churned")
        .otherwise("active")
        .alias("customer_status"),
    )


def starting_plan() -> Column:
    """Return an aggregate expression that selects the plan of a customer's earliest version."""
    return F.min_by("plan_id", F.struct(*VERSION_ORDER))


def starting_plans(subscriptions: DataFrame) -> DataFrame:
    """Return the starting ``plan_id`` of each customer with at least one version."""
    customer_versions = subscriptions.filter(F.col("customer_id").isNotNull())
    return customer_versions.groupBy("customer_id").agg(
        starting_plan().alias("plan_id")
    )


def customer_tenures(
    customers: DataFrame, events: DataFrame, subscriptions: DataFrame, as_of: date
) -> DataFrame:
    """Compute ``tenure_days`` from signup to first cancel, or to ``as_of`` if not ``canceled`` by then.

    Customers with no signup date or a negative tenure are excluded.
    """
    observed_events = events.filter(F.col("event_date") <= as_of)
    end_date = F.coalesce("first_cancel_date", F.lit(as_of))
    tenures = with_first_cancel(customers, observed_events, subscriptions).select(
        "customer_id",
        F.datediff(end_date, "signup_date").alias("tenure_days"),
        F.col("churned").alias("canceled"),
    )
    return tenures.filter(F.col("tenure_days") >= 0)


def signup_seasonality(
    customers: DataFrame,
    start_date: date,
    end_date: date,
    peak_months: Sequence[int] = (1, 9),
) -> DataFrame:
    """Compute daily signups per calendar month, as a multiple of the rate outside ``peak_months``."""
    signups = customers.filter(
        F.col("signup_date").between(start_date, end_date)
    ).select(F.col("signup_date").alias("day"), F.lit(True).alias("is_signup"))
    date_spine = customers.sparkSession.range(
        (end_date - start_date).days + 1, numPartitions=1
    ).select(
        F.date_add(F.lit(start_date), F.col("id").cast("int")).alias("day"),
        F.lit(False).alias("is_signup"),
    )
    by_month = (
        signups.unionByName(date_spine)
        .groupBy(F.month("day").alias("calendar_month"))
        .agg(
            F.count_if("is_signup").alias("signups"),
            F.count_if(~F.col("is_signup")).alias("eligible_days"),
        )
    )
    is_off_peak = ~F.col("calendar_month").isin(*peak_months)
    baseline = F.try_divide(
        sum_or_zero("signups", is_off_peak), sum_or_zero("eligible_days", is_off_peak)
    )
    summary = by_month.agg(
        F.collect_list(F.struct(*by_month.columns)).alias("months"),
        baseline.alias("baseline"),
    )
    daily_rate = F.col("signups") / F.col("eligible_days")
    return summary.select(F.inline("months"), "baseline").select(
        *by_month.columns,
        daily_rate.alias("signups_per_day"),
        F.try_divide(daily_rate, F.col("baseline")).alias("baseline_multiple"),
    )

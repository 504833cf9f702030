"""Churn metrics by month, plan and segment, survival analysis and lifecycle event counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revloom.functions.dates import truncate_to_month
from revloom.functions.measures import (
    percent,
    rounded_ratio,
    sum_or_zero,
    wilson_interval,
)
from revloom.operators.customers import (
    SEGMENT_COLUMNS,
    cancel_events,
    owners,
    starting_plans,
    with_first_cancel,
)
from revloom.operators.history import with_plan
from revloom.operators.skew import join_dimension
from revloom.operators.staging import latest_deliveries

_DAYS_PER_MONTH = 30


def churn_by_month(
    events: DataFrame, history: DataFrame, customers: DataFrame
) -> DataFrame:
    """Count cancelled versions by month and plan at cancellation, with the mean days since signup.

    The count is of distinct versions, but the mean is over cancel rows. These are pre-aggregated
    per version and month, so large numbers of redelivered events never reach a join.
    """
    cancels = (
        cancel_events(events)
        .groupBy(
            "subscription_id", truncate_to_month("cancel_date").alias("churn_month")
        )
        .agg(
            F.count("cancel_date").alias("rows"),
            F.sum(F.unix_date("cancel_date")).alias("days"),
        )
    )
    enriched_cancels = join_dimension(
        cancels.join(history, "subscription_id"),
        customers.select("customer_id", "signup_date"),
        "customer_id",
        "inner",
        skewed_like=history,
    )
    days_since_signup = F.col("days") - F.col("rows") * F.unix_date("signup_date")
    rows_with_signup = sum_or_zero("rows", F.col("signup_date").isNotNull())
    return enriched_cancels.groupBy("churn_month", "plan_name").agg(
        F.count_distinct("subscription_id").alias("churned_subscriptions"),
        rounded_ratio(F.sum(days_since_signup), rows_with_signup).alias(
            "avg_days_to_churn"
        ),
    )


def _churn_counts(is_churned: Column) -> list[Column]:
    return [
        F.count("*").alias("customers"),
        F.count_if(is_churned).alias("churned_customers"),
    ]


def customer_churn_rate(customer_dim: DataFrame) -> DataFrame:
    """Compute the percentage of customers in the dimension who have ever cancelled."""
    counts = customer_dim.agg(*_churn_counts(F.col("customer_status") == "churned"))
    return counts.withColumn("churn_pct", percent("churned_customers", "customers"))


def churn_by_starting_plan(
    subscriptions: DataFrame, events: DataFrame, plans: DataFrame
) -> DataFrame:
    """Compute the percentage of customers who have ever cancelled, by their earliest version's plan."""
    customer_plans = with_first_cancel(
        starting_plans(subscriptions), events, subscriptions
    )
    counts = customer_plans.groupBy("plan_id").agg(*_churn_counts(F.col("churned")))
    return with_plan(counts, plans).select(
        "plan_id",
        "plan_name",
        "customers",
        "churned_customers",
        percent("churned_customers", "customers").alias("churn_pct"),
    )


def churn_by_segment(
    customer_dim: DataFrame, columns: Sequence[str] = SEGMENT_COLUMNS, z: float = 1.96
) -> DataFrame:
    """Compute churn over a cube of ``columns``, with Wilson confidence intervals.

    ``level`` is the grouping ID, with a bit set for each rolled-up column, which distinguishes a
    subtotal from a null attribute. The cube runs on pre-aggregated counts rather than customer rows.
    """
    segment_counts = customer_dim.groupBy(*columns).agg(
        *_churn_counts(F.col("customer_status") == "churned")
    )
    cube = segment_counts.cube(*columns).agg(
        F.grouping_id().cast("int").alias("level"),
        *[F.sum(name).alias(name) for name in ("customers", "churned_customers")],
    )
    churned_count = F.col("churned_customers")
    customer_count = F.col("customers")
    lower_bound, upper_bound = wilson_interval(churned_count, customer_count, z)
    return cube.select(
        "level",
        *columns,
        customer_count,
        churned_count,
        (churned_count / customer_count).alias("churn_rate"),
        lower_bound.alias("rate_low"),
        upper_bound.alias("rate_high"),
    )


def early_churn_hazard(tenures: DataFrame, cutoff_days: int = 90) -> DataFrame:
    """Compare cancellations per day of exposure in the first ``cutoff_days`` of tenure and after."""
    tenure = F.col("tenure_days")
    is_canceled = F.col("canceled")
    exposure = tenures.agg(
        F.count_if(is_canceled & (tenure <= cutoff_days)).alias("early_cancels"),
        F.count_if(is_canceled & (tenure > cutoff_days)).alias("late_cancels"),
        sum_or_zero(F.least(tenure, F.lit(cutoff_days))).alias("early_days"),
        sum_or_zero(tenure - cutoff_days, tenure > cutoff_days).alias("late_days"),
    )
    # Cast to decimal because cancellations times customer-days can overflow a 64-bit integer.
    early_cancels, late_cancels = (
        F.col(name).cast("decimal(18,0)") for name in ("early_cancels", "late_cancels")
    )
    hazard_ratio = rounded_ratio(
        early_cancels * F.col("late_days"), late_cancels * F.col("early_days")
    )
    return exposure.withColumns(
        {
            "early_monthly_pct": rounded_ratio(
                early_cancels, "early_days", 100 * _DAYS_PER_MONTH
            ),
            "late_monthly_pct": rounded_ratio(
                late_cancels, "late_days", 100 * _DAYS_PER_MONTH
            ),
            "hazard_ratio": hazard_ratio,
            "early_share_pct": percent(early_cancels, early_cancels + late_cancels),
        }
    )


def life_table(tenures: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Count ``customers`` and ``cancels``, with one row per starting plan and tenure in days."""
    customer_plans = starting_plans(subscriptions).filter(F.col("plan_id").isNotNull())
    return (
        tenures.join(customer_plans, "customer_id")
        .groupBy("plan_id", "tenure_days")
        .agg(F.count("*").alias("customers"), F.count_if("canceled").alias("cancels"))
    )


def survival_curve(life_table_df: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier survival estimate by starting plan and tenure from a life table."""
    plan_window = Window.partitionBy("plan_id")
    at_risk = F.sum("customers").over(plan_window.orderBy(F.desc("tenure_days")))
    risk_table = life_table_df.select(
        "plan_id", "tenure_days", at_risk.alias("at_risk"), "cancels"
    )
    conditional_survival = 1 - F.col("cancels") / F.col("at_risk")
    return risk_table.filter(F.col("cancels") > 0).withColumn(
        "survival",
        F.product(conditional_survival).over(plan_window.orderBy("tenure_days")),
    )


def event_counts(events: DataFrame) -> DataFrame:
    """Count rows and distinct events per event type; the difference is redelivered duplicates."""
    return events.groupBy("event_type").agg(
        F.count("*").alias("event_rows"),
        F.count_distinct("event_id").alias("distinct_events"),
    )


def plan_change_summary(events: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Count upgrades and downgrades on known versions, and the distinct customers who made either."""
    event_types = {"upgrades": "upgrade", "downgrades": "downgrade"}
    flags = [
        (F.col("event_type") == event_type).alias(name)
        for name, event_type in event_types.items()
    ]
    by_version = (
        latest_deliveries(events, "event_id", "subscription_id", *flags)
        .filter(F.col("upgrades") | F.col("downgrades"))
        .groupBy("subscription_id")
        .agg(*[F.count_if(name).alias(name) for name in event_types])
    )
    return by_version.join(owners(subscriptions), "subscription_id").agg(
        *[sum_or_zero(name).alias(name) for name in event_types],
        F.count_distinct("customer_id").alias("customers_changed"),
    )

"""Customer and revenue retention by monthly signup cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revloom.functions.dates import truncate_to_month, calendar_months_between
from revloom.functions.measures import percent, sum_or_zero
from revloom.operators.timeline import explode_runs
from revloom.window import ReportingWindow


def with_cohort(customers: DataFrame) -> DataFrame:
    """Add ``cohort_month``, the first day of the signup month."""
    return customers.withColumn("cohort_month", truncate_to_month("signup_date"))


def cohort_sizes(customers: DataFrame) -> DataFrame:
    """Count customers per signup month, excluding those without a signup date."""
    members = with_cohort(customers.filter(F.col("signup_date").isNotNull()))
    return members.groupBy("cohort_month").agg(F.count("*").alias("cohort_size"))


def cohort_grid(sizes: DataFrame, window: ReportingWindow) -> DataFrame:
    """Return one row per cohort and reporting month from signup onward, with the cohort's age."""
    start_index = F.greatest(window.position("cohort_month"), F.lit(0))
    cohorts = sizes.filter(start_index < window.months)
    grid = explode_runs(
        cohorts.withColumns({"start": start_index, "stop": F.lit(window.months)}),
        window,
    )
    return grid.select(
        "cohort_month",
        F.col("month_start").alias("active_month"),
        calendar_months_between("cohort_month", "month_start").alias(
            "months_since_signup"
        ),
        "cohort_size",
    )


def cohort_active_counts(monthly_counts: DataFrame) -> DataFrame:
    """Sum active and total customers per cohort and month, from counts by cohort and ``is_active``.

    The input includes inactive customers, so a fully churned cohort shows 0, not a missing row.
    """
    since_signup = monthly_counts.filter(F.col("month_start") >= F.col("cohort_month"))
    return since_signup.groupBy(
        "cohort_month", F.col("month_start").alias("active_month")
    ).agg(
        sum_or_zero("customers", F.col("is_active")).alias("active_customers"),
        sum_or_zero("customers").alias("cohort_size"),
    )


def cohort_retention(monthly_counts: DataFrame) -> DataFrame:
    """Build the retention triangle: the percentage of each cohort active in each month since signup."""
    return cohort_active_counts(monthly_counts).select(
        "cohort_month",
        "active_month",
        calendar_months_between("cohort_month", "active_month").alias(
            "months_since_signup"
        ),
        "active_customers",
        "cohort_size",
        percent("active_customers", "cohort_size").alias("retention_pct"),
    )


def logo_retention(retention: DataFrame, age: int = 12) -> DataFrame:
    """Compute customer retention at ``age`` months, pooled over the cohorts that have reached it."""
    pooled = retention.filter(F.col("months_since_signup") == age).agg(
        F.count("*").alias("cohorts"),
        sum_or_zero("cohort_size").alias("customers"),
        sum_or_zero("active_customers").alias("retained_customers"),
    )
    return pooled.withColumn(
        "retention_pct", percent("retained_customers", "customers")
    )


def retention_heatmap(retention: DataFrame, max_age: int = 12) -> DataFrame:
    """Pivot to one row per cohort and one column per age. Ages outside the window are null, not 0."""
    age = F.col("months_since_signup")
    age_columns = [
        F.max(F.when(age == months, F.col("retention_pct"))).alias(f"age_{months}")
        for months in range(max_age + 1)
    ]
    return (
        retention.filter(age <= max_age)
        .groupBy("cohort_month", "cohort_size")
        .agg(*age_columns)
    )


def cohort_revenue_retention(
    monthly_counts: DataFrame, window: ReportingWindow
) -> DataFrame:
    """Compare each cohort's monthly MRR with its first month's, from counts by cohort and ``mrr``."""
    by_month = (
        monthly_counts.filter(
            window.covers("cohort_month")
            & (F.col("month_start") >= F.col("cohort_month"))
        )
        .groupBy("cohort_month", F.col("month_start").alias("month"))
        .agg(
            sum_or_zero(F.col("mrr") * F.col("customers")).alias("cohort_mrr"),
            sum_or_zero("customers", F.col("mrr") > 0).alias("paying_customers"),
        )
    )
    initial_mrr = F.first("cohort_mrr").over(
        Window.partitionBy("cohort_month").orderBy("month")
    )
    return by_month.select(
        "cohort_month",
        "month",
        calendar_months_between("cohort_month", "month").alias("months_since_signup"),
        "cohort_mrr",
        "paying_customers",
        percent("cohort_mrr", initial_mrr).alias("retention_pct"),
    )

"""Summary reports that combine subscriptions, events and invoices."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revloom.functions.dates import live_on
from revloom.functions.measures import coalesce_zero, percent, sum_or_zero
from revloom.operators.billing import has_status, payment_totals, payments_by_version
from revloom.operators.customers import first_cancel_by_version, starting_plan
from revloom.operators.staging import latest_deliveries
from revloom.window import month_end, shift_month


def mrr_on(day: date) -> Column:
    """Return an aggregate expression for a customer's MRR on ``day`` over their priced versions."""
    return coalesce_zero(F.max(F.when(live_on(day), F.col("monthly_price"))))


def customer_lifetime_summary(
    customers: DataFrame,
    history: DataFrame,
    events: DataFrame,
    invoices: DataFrame,
    as_of: date,
) -> DataFrame:
    """Return one row per customer with their plans, first cancellation and payment totals."""
    by_customer = (
        history.join(first_cancel_by_version(events), "subscription_id", "left")
        .join(payments_by_version(invoices), "subscription_id", "left")
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("versions"),
            starting_plan().alias("starting_plan_id"),
            mrr_on(as_of).alias("current_mrr"),
            F.min("first_cancel_date").alias("first_cancel_date"),
            *payment_totals(),
        )
    )
    all_customers = customers.select("customer_id").join(
        by_customer, "customer_id", "left"
    )
    return all_customers.fillna(
        0, ["versions", "current_mrr", "invoices", "failed_invoices", "paid_amount"]
    )


def kpi_report(
    customers: DataFrame,
    history: DataFrame,
    events: DataFrame,
    invoices: DataFrame,
    as_of: date,
) -> DataFrame:
    """Return one row of KPIs for the month of ``as_of``, with year-over-year comparisons."""
    by_customer = (
        history.join(first_cancel_by_version(events), "subscription_id", "left")
        .groupBy("customer_id")
        .agg(
            mrr_on(month_end(as_of)).alias("now"),
            mrr_on(month_end(shift_month(as_of, -12))).alias("before"),
            F.min("first_cancel_date").alias("first_cancel_date"),
        )
    )
    all_customers = customers.select("customer_id").join(
        by_customer, "customer_id", "left"
    )
    latest_invoices = latest_deliveries(invoices, "invoice_id", has_status("paid"))
    current_mrr = sum_or_zero("now")
    prior_mrr = sum_or_zero("before")
    return all_customers.unionByName(latest_invoices, allowMissingColumns=True).agg(
        current_mrr.alias("ending_mrr"),
        (current_mrr * 12).alias("annual_run_rate"),
        F.count_if(F.col("now") > 0).alias("paying_customers"),
        percent(current_mrr - prior_mrr, prior_mrr).alias("growth_pct"),
        percent(F.count("first_cancel_date"), F.count("customer_id")).alias(
            "churn_pct"
        ),
        percent(sum_or_zero("now", F.col("before") > 0), prior_mrr).alias(
            "net_retention_pct"
        ),
        percent(sum_or_zero(F.least("now", "before")), prior_mrr).alias(
            "gross_retention_pct"
        ),
        percent(F.count_if("paid"), F.count("invoice_id")).alias("paid_invoice_pct"),
    )

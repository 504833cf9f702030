"""Descriptions of the warehouse models and their columns.

Descriptions are stored as column metadata, which Parquet preserves when the tables are written.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revloom.operators.tables import row_counts, create_small_table
from revloom.quality.suite import EXPECTATIONS

MODEL_DESCRIPTIONS = {
    "stg_customers": "One row per customer, as loaded.",
    "stg_plans": "One row per plan of the price list.",
    "stg_subscriptions": "One row per version: one customer's period on one plan.",
    "stg_subscription_events": "One row per delivery of a lifecycle event, repeats included.",
    "stg_invoices": "One row per delivery of an invoice, repeats included.",
    "int_month_spine": "One row per calendar month of the reporting window.",
    "int_subscriptions_history": "One row per version, with its plan's name and list price.",
    "int_customer_months": (
        "One row per customer and month. MRR is taken at month end, and valid_to is exclusive: a "
        "version that ends on the last day does not count."
    ),
    "dim_customers": "One row per customer, with signup cohort and whether they have cancelled.",
    "fct_invoices": "One row per delivery of an invoice, with its customer, plan and month.",
    "mart_mrr": (
        "One row per month, plan and region. MRR is a month-end balance: sum it across plans and "
        "regions, but never sum across months."
    ),
    "mart_mrr_movements": "One row per month. The four movements add up to net new MRR.",
    "mart_churn": "One row per month and plan with cancellations, by the plan at cancellation.",
    "mart_cohort_retention": "One row per signup cohort and month from then on, zeros included.",
}

COLUMN_DESCRIPTIONS = {
    "active_customers": "Customers with MRR above 0 at the end of the month.",
    "active_month": "First day of the month in which the cohort is observed.",
    "amount": "Amount billed, in whole units of the currency.",
    "annual_price": "List price of a year, in whole dollars.",
    "avg_days_to_churn": "Mean days from the customer's signup to the cancel, to one decimal.",
    "churn_month": "First day of the month of the cancel event.",
    "churned_customers": "Customers who began the month with MRR and ended it with none.",
    "churned_mrr": "MRR lost to customers who fell to none; zero or negative.",
    "churned_subscriptions": "Distinct versions with a cancel event.",
    "cohort_month": "First day of the month in which the cohort signed up.",
    "cohort_size": "Customers who signed up in the cohort's month.",
    "company_name": "The customer's name, which need not be unique.",
    "contraction_mrr": "MRR lost to customers who still pay, but less; zero or negative.",
    "currency": "Currency code of the amount.",
    "customer_count": "Customers on the plan at the end of the month, free plans included.",
    "customer_id": "Identifies a customer.",
    "customer_status": "'churned' once a cancel event names any of their versions, else 'active'.",
    "employee_size_band": "The customer's number of employees, as a band.",
    "ending_mrr": "Total MRR on the last day of the month.",
    "event_date": "Day on which the event took effect.",
    "event_id": "Identifies an event; it repeats when the event is delivered again.",
    "event_type": "signup, upgrade, downgrade or cancel.",
    "expansion_mrr": "MRR gained from paying customers who now pay more.",
    "industry": "The customer's line of business.",
    "invoice_date": "Day on which the invoice was issued.",
    "invoice_id": "Identifies an invoice; it repeats when the invoice is delivered again.",
    "invoice_month": "First day of the month of the invoice date.",
    "is_active": "Whether any of the customer's versions touches the month.",
    "is_current": "Whether the source marks this as the customer's open version.",
    "month": "First day of the reported month.",
    "month_start": "First day of the month.",
    "monthly_price": "List price of a month, in whole dollars.",
    "months_since_signup": "Calendar months from the cohort's month to the observed one.",
    "mrr": "Highest list price among the versions live at month end, or 0.",
    "net_new_mrr": "Ending MRR less that of the month before.",
    "new_mrr": "MRR gained from customers who had none the month before, returns included.",
    "new_plan_id": "Plan after the event; null on a cancel.",
    "old_plan_id": "Plan before the event; null on a signup.",
    "plan_id": "Identifies a plan; a higher id is a higher tier.",
    "plan_name": "Name of the plan; null where there is none or it is unknown.",
    "region": "The customer's sales region.",
    "retention_pct": "Active customers as a percentage of the cohort, to one decimal.",
    "signup_cohort_month": "First day of the month of the signup date.",
    "signup_date": "Day on which the customer signed up.",
    "starting_customers": "Customers with MRR above 0 at the end of the month before.",
    "status": "'canceled' if a cancel ended the version, else 'active', even once replaced.",
    "subscription_id": "Identifies a version, not a customer.",
    "total_mrr": "Sum of the customers' MRR at the end of the month.",
    "valid_from": "First day on which the version is live.",
    "valid_to": "First day on which the version is no longer live; null while it is open.",
    "versions_live_at_month_end": "Versions live on the month's last day; above 1 is an overlap.",
}

_PAYMENT_STATUS_DESCRIPTION = "Outcome of the payment: paid, failed or refunded."
# Model-specific overrides for columns whose meaning differs from the shared description.
_DESCRIPTION_OVERRIDES = {
    ("stg_invoices", "status"): _PAYMENT_STATUS_DESCRIPTION,
    ("fct_invoices", "status"): _PAYMENT_STATUS_DESCRIPTION,
    (
        "mart_cohort_retention",
        "active_customers",
    ): "Customers with a version touching the month.",
}


def add_descriptions(models: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Add column and model descriptions to each column's ``comment`` and ``model`` metadata."""

    def build_metadata(model: str, column: str) -> dict[str, str]:
        description = _DESCRIPTION_OVERRIDES.get(
            (model, column), COLUMN_DESCRIPTIONS[column]
        )
        return {"comment": description, "model": MODEL_DESCRIPTIONS[model]}

    return {
        model: df.select(
            [F.col(c).alias(c, metadata=build_metadata(model, c)) for c in df.columns]
        )
        for model, df in models.items()
    }


def data_dictionary(models: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per column of the 14 models, with its type, tests and descriptions."""
    tests = {
        (test.model, test.column): ",".join(sorted(test.kinds)) for test in EXPECTATIONS
    }
    entries = [
        (
            model,
            field.name,
            position,
            field.dataType.simpleString(),
            tests.get((model, field.name)),
        )
        + (field.metadata.get("model"), field.metadata.get("comment"))
        for model in MODEL_DESCRIPTIONS
        for position, field in enumerate(models[model].schema, start=1)
    ]
    counts_df = row_counts({model: models[model] for model in MODEL_DESCRIPTIONS}).toDF(
        "model", "row_count"
    )
    columns_df = create_small_table(
        counts_df.sparkSession,
        entries,
        "model string, column_name string, position int, data_type string, tests string, "
        "model_description string, column_description string",
    )
    return columns_df.join(counts_df, "model").select(
        *columns_df.columns[:4], "row_count", *columns_df.columns[4:]
    )

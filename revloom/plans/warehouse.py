"""Build the warehouse: five staging views, three intermediate tables and six marts."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revloom.functions.measures import sum_or_zero
from revloom.operators import (
    billing,
    churn,
    cohorts,
    customers,
    history,
    panel,
    revenue,
    timeline,
)
from revloom.operators.staging import stage_table
from revloom.operators.tables import union_with_labels, count_nulls_in_row
from revloom.plans.descriptions import add_descriptions
from revloom.session import run_concurrently
from revloom.sources.schemas import SOURCE_SCHEMAS
from revloom.sources.storage import materialize, pin
from revloom.window import ReportingWindow

VIEWS = tuple(f"stg_{name}" for name in SOURCE_SCHEMAS)
TABLES = (
    "int_month_spine",
    "int_subscriptions_history",
    "int_customer_months",
    "dim_customers",
    "fct_invoices",
    "mart_mrr",
    "mart_mrr_movements",
    "mart_churn",
    "mart_cohort_retention",
)


def _build_input_models(raw: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    sources = {f"raw_{name}": raw[name] for name in SOURCE_SCHEMAS}
    return sources | add_descriptions(
        {f"stg_{name}": stage_table(raw[name], name) for name in SOURCE_SCHEMAS}
    )


def _priced_versions(raw: Mapping[str, DataFrame]) -> DataFrame:
    return history.subscriptions_history(raw["subscriptions"], raw["plans"])


def _customer_attributes(raw: Mapping[str, DataFrame]) -> DataFrame:
    return cohorts.with_cohort(raw["customers"]).select(
        "customer_id", "region", "cohort_month"
    )


def _build_row_level_marts(
    raw: Mapping[str, DataFrame], versions: DataFrame
) -> dict[str, DataFrame]:
    events = raw["subscription_events"]
    return {
        "dim_customers": customers.dim_customers(
            raw["customers"], events, raw["subscriptions"]
        ),
        "fct_invoices": billing.fct_invoices(raw["invoices"], versions),
        "mart_churn": churn.churn_by_month(events, versions, raw["customers"]),
    }


def _build_monthly_marts(
    revenue_runs: DataFrame, activity_runs: DataFrame, window: ReportingWindow
) -> dict[str, DataFrame]:
    by_plan = timeline.count_customers_by_month(
        revenue_runs, window, "region", "plan_name", "mrr"
    )
    by_mrr_change = timeline.count_customers_by_month(
        revenue_runs, window, "mrr", "prev_mrr"
    )
    by_cohort = timeline.count_customers_by_month(
        activity_runs, window, "cohort_month", "is_active"
    )
    return {
        "mart_mrr": revenue.mrr_snapshot(by_plan),
        "mart_mrr_movements": revenue.mrr_movements(by_mrr_change, window),
        "mart_cohort_retention": cohorts.cohort_retention(by_cohort),
    }


def build_marts(
    raw: Mapping[str, DataFrame], window: ReportingWindow
) -> dict[str, DataFrame]:
    """Build the six marts directly from the raw tables, without materializing intermediate tables."""
    versions = _priced_versions(raw)
    attributes = _customer_attributes(raw)
    revenue_runs = timeline.revenue_runs(attributes, versions, window)
    activity_runs = timeline.activity_runs(attributes, raw["subscriptions"], window)
    return _build_row_level_marts(raw, versions) | _build_monthly_marts(
        revenue_runs, activity_runs, window
    )


def _write_monthly_models(
    raw: Mapping[str, DataFrame],
    versions: DataFrame,
    folder: str,
    window: ReportingWindow,
) -> dict[str, DataFrame]:
    """Write the customer-month table, then derive the three monthly marts from a single scan of it."""
    customer_months = panel.customer_months(raw["customers"], versions, window)
    materialized = materialize(
        add_descriptions({"int_customer_months": customer_months}), folder
    )
    runs = panel.stored_runs(
        materialized["int_customer_months"], _customer_attributes(raw), window
    )
    runs = pin(runs.drop("customer_id"))
    return materialized | materialize(
        add_descriptions(_build_monthly_marts(runs, runs, window)), folder
    )


def build_warehouse(
    raw: Mapping[str, DataFrame], folder: str, window: ReportingWindow
) -> dict[str, DataFrame]:
    """Overwrite the nine tables in ``folder`` and register all 14 models as temporary SQL views.

    Invalid rows pass through unchanged, to be detected by the data quality suite. Returns the raw
    tables and the models, keyed by name.
    """
    spark = raw["customers"].sparkSession
    versions = _priced_versions(raw)
    independent = _build_row_level_marts(raw, versions) | {
        "int_month_spine": timeline.month_spine(spark, window),
        "int_subscriptions_history": versions,
    }
    # Sorting within partitions enables data skipping for date filters and needs no shuffle.
    independent["fct_invoices"] = independent["fct_invoices"].sortWithinPartitions(
        "invoice_date"
    )
    materialized = run_concurrently(
        spark,
        {
            "monthly": partial(_write_monthly_models, raw, versions, folder, window),
            "independent": partial(materialize, add_descriptions(independent), folder),
        },
    )
    models = (
        _build_input_models(raw) | materialized["independent"] | materialized["monthly"]
    )
    for name in VIEWS + TABLES:
        models[name].createOrReplaceTempView(name)
    return models


def open_warehouse(
    spark: SparkSession, raw: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Return the raw tables and models of an existing warehouse, keyed by name."""
    readers = {
        name: partial(spark.read.parquet, f"{folder}/{name}.parquet") for name in TABLES
    }
    return _build_input_models(raw) | run_concurrently(spark, readers)


def describe_warehouse(models: Mapping[str, DataFrame]) -> DataFrame:
    """Return the kind (view or table) and the row, column and null counts of all 14 models."""
    profiles = {
        name: models[name].agg(
            F.lit("view" if name in VIEWS else "table").alias("kind"),
            F.count("*").alias("row_count"),
            F.lit(len(models[name].columns)).alias("column_count"),
            sum_or_zero(count_nulls_in_row(models[name])).alias("null_cells"),
        )
        for name in VIEWS + TABLES
    }
    return union_with_labels(profiles, "model")

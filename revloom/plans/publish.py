"""Validate the models and publish the dashboard's six CSV extracts."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revloom.functions.measures import sum_or_zero
from revloom.operators.tables import union_with_labels
from revloom.quality.suite import ValidationResult, data_tests
from revloom.session import run_concurrently
from revloom.sources.csv_tables import read_csv, write_csv, write_csv_file
from revloom.sources.storage import store
from revloom.window import ReportingWindow

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Extract:
    """An extract's source mart, sort columns and control total SQL expression."""

    mart: str
    order: tuple[str, ...]
    control: str


# Extract definitions, keyed by the names the dashboard expects.
EXTRACTS = {
    "mrr_by_month": Extract("mart_mrr", ("month", "plan_name", "region"), "total_mrr"),
    "mrr_movements": Extract("mart_mrr_movements", ("month",), "net_new_mrr"),
    "churn_by_month": Extract(
        "mart_churn", ("churn_month", "plan_name"), "churned_subscriptions"
    ),
    "cohort_retention": Extract(
        "mart_cohort_retention", ("cohort_month", "active_month"), "active_customers"
    ),
    "customers": Extract("dim_customers", (), "length(company_name)"),
    "invoices": Extract("fct_invoices", ("invoice_date",), "amount"),
}
# Aggregate extracts are single files with fixed names. The other two are folders of part files.
DASHBOARD_FILES = (
    "mrr_by_month",
    "mrr_movements",
    "churn_by_month",
    "cohort_retention",
)


def extract_contents(models: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Return each extract's source mart, keyed by extract name."""
    return {name: models[extract.mart] for name, extract in EXTRACTS.items()}


def _path(folder: str, name: str) -> str:
    return f"{folder}/{name}.csv" if name in DASHBOARD_FILES else f"{folder}/{name}"


def _build_write_jobs(
    extracts: Mapping[str, DataFrame], folder: str
) -> dict[str, Callable[[], None]]:
    return {
        name: partial(
            write_csv_file, extracts[name], _path(folder, name), EXTRACTS[name].order
        )
        for name in DASHBOARD_FILES
    }


def export_dashboard_files(models: Mapping[str, DataFrame], folder: str) -> list[str]:
    """Overwrite the four aggregate extracts in ``folder`` and return their paths."""
    extracts = extract_contents(models)
    run_concurrently(
        extracts["invoices"].sparkSession, _build_write_jobs(extracts, folder)
    )
    return [_path(folder, name) for name in DASHBOARD_FILES]


def export_csv(models: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Overwrite the six extracts in ``folder`` and return them as read back from the files.

    The invoice files' date ranges come from ``raw_invoices``, so the fact table is computed only
    once.
    """
    extracts = extract_contents(models)
    spark = extracts["invoices"].sparkSession
    write_jobs = _build_write_jobs(extracts, folder)
    for name, range_source_df in {
        "customers": None,
        "invoices": models["raw_invoices"],
    }.items():
        args = extracts[name], _path(folder, name), *EXTRACTS[name].order
        write_jobs[name] = partial(write_csv, *args, ordered_like=range_source_df)
    run_concurrently(spark, write_jobs)
    return {
        name: read_csv(spark, _path(folder, name), extracts[name].schema)
        for name in extracts
    }


def control_totals(extracts: Mapping[str, DataFrame]) -> DataFrame:
    """Return each extract's row count and control total for downstream reconciliation."""
    totals = {
        name: df.agg(
            F.count("*").alias("row_count"),
            sum_or_zero(F.expr(EXTRACTS[name].control)).alias("control_total"),
        )
        for name, df in extracts.items()
    }
    return union_with_labels(totals, "extract_name")


def run_data_tests(
    models: Mapping[str, DataFrame], window: ReportingWindow, path: str
) -> ValidationResult:
    """Run all data tests, write the results to ``path`` and log any failures."""
    result = ValidationResult.of(store(data_tests(models, window), path))
    for name in result.failed_tests:
        logger.warning("Data test %s has %d failures", name, result.failures[name])
    return result


def validate_and_publish(
    models: Mapping[str, DataFrame], folder: str, window: ReportingWindow
) -> tuple[ValidationResult, dict[str, DataFrame]]:
    """Validate ``models`` and overwrite the extracts in ``folder`` only if every test passes.

    Returns the validation result and the extracts written. Failed validation does not raise: no
    extracts are written and the existing ones are left in place.
    """
    result = run_data_tests(models, window, f"{folder}/test_results.parquet")
    return result, export_csv(models, f"{folder}/extracts") if result.passed else {}

"""Batch jobs. Each writes under ``out`` and returns a report on its output.

If ``out`` is omitted, the job writes to a scratch folder that lasts until the application ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revloom.operators.profiles import profile_columns
from revloom.operators.staging import stage_table
from revloom.operators.tables import create_small_table, union_all
from revloom.plans import (
    inferred_load,
    load,
    merges,
    publish,
    quarantine,
    source_tables,
    warehouse,
)
from revloom.plans.descriptions import data_dictionary
from revloom.plans.month_close import MonthlyClose
from revloom.plans.refresh import RefreshJob, total_rows
from revloom.plans.restatement import RESTATEMENT_COLUMNS, RestatedMrrTables
from revloom.quality.suite import ValidationResult, data_tests
from revloom.queries.inputs import priced_versions
from revloom.sources import json_tables, uploads
from revloom.sources.csv_tables import read_csv_records
from revloom.sources.dataset import Dataset
from revloom.sources.storage import create_scratch_folder
from revloom.window import DEFAULT_WINDOW, ReportingWindow, shift_month


def read_json_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the uploaded JSON invoices as typed rows, each with its source file and position."""
    return uploads.read_uploaded_table(
        Dataset(spark, data_dir).source_files, "invoices"
    )


def infer_json_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each table's schema from its uploaded files, to detect schema drift before a load."""
    return uploads.infer_json_schema(Dataset(spark, data_dir).source_files)


def load_raw_json(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Overwrite the five raw tables from the uploaded JSON files, rejecting unreadable files."""
    files = Dataset(spark, data_dir).source_files
    return load.load_report(
        load.load_raw(files, out or create_scratch_folder(spark, "load"))
    )


def load_inferred_json(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Overwrite the five raw tables from the uploads, inferring their schemas from the files."""
    files = Dataset(spark, data_dir).source_files
    folder = out or create_scratch_folder(spark, "load")
    return inferred_load.column_report(inferred_load.load_inferred(files, folder))


def write_json_tables(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the five source tables as JSON, and verify that they round-trip unchanged."""
    raw = Dataset(spark, data_dir).source_tables()
    staged = {name: stage_table(df, name) for name, df in raw.items()}
    written = json_tables.write_json_tables(
        staged, out or create_scratch_folder(spark, "json")
    )
    return source_tables.verify_copies(staged, written)


def build_source_tables(
    spark: SparkSession,
    data_dir: str,
    window: ReportingWindow = DEFAULT_WINDOW,
    out: str | None = None,
) -> DataFrame:
    """Derive numbered versions, events and invoices from the plan change log, written as JSON."""
    data = Dataset(spark, data_dir)
    derived = source_tables.derive_source_tables(
        data.plan_changes, data.plans, window.as_of
    )
    written = json_tables.write_json_tables(
        derived, out or create_scratch_folder(spark, "sources")
    )
    return source_tables.version_index(written)


def _build(
    data: Dataset, window: ReportingWindow, folder: str | None
) -> dict[str, DataFrame]:
    folder = folder or create_scratch_folder(data.spark, "warehouse")
    return warehouse.build_warehouse(data.source_tables(), folder, window)


def build_warehouse(
    spark: SparkSession,
    data_dir: str,
    window: ReportingWindow = DEFAULT_WINDOW,
    out: str | None = None,
) -> DataFrame:
    """Rebuild all 14 models from the raw tables, and describe each."""
    return warehouse.describe_warehouse(_build(Dataset(spark, data_dir), window, out))


def warehouse_catalog(
    spark: SparkSession,
    data_dir: str,
    window: ReportingWindow = DEFAULT_WINDOW,
    out: str | None = None,
) -> DataFrame:
    """Rebuild the models, and list each stored column with its type, tests and descriptions."""
    data = Dataset(spark, data_dir)
    folder = out or create_scratch_folder(spark, "warehouse")
    _build(data, window, folder)
    return data_dictionary(
        warehouse.open_warehouse(spark, data.source_tables(), folder)
    )


def profile_marts(
    spark: SparkSession, data_dir: str, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Profile every column of the six marts, to spot results that are valid but implausible."""
    return profile_columns(
        warehouse.build_marts(Dataset(spark, data_dir).source_tables(), window)
    )


def data_test_suite(
    spark: SparkSession,
    data_dir: str,
    window: ReportingWindow = DEFAULT_WINDOW,
    out: str | None = None,
) -> DataFrame:
    """Rebuild the models and count the failures of each of the 59 data tests.

    ``ValidationResult.of(result).passed`` gives the overall pass or fail.
    """
    return data_tests(_build(Dataset(spark, data_dir), window, out), window)


def export_csv_extracts(
    spark: SparkSession,
    data_dir: str,
    window: ReportingWindow = DEFAULT_WINDOW,
    out: str | None = None,
) -> DataFrame:
    """Export the six marts as CSV without validation, and return control totals from the files."""
    raw = Dataset(spark, data_dir).source_tables()
    folder = out or create_scratch_folder(spark, "csv")
    models = warehouse.build_marts(raw, window) | {"raw_invoices": raw["invoices"]}
    return publish.control_totals(publish.export_csv(models, folder))


def dashboard_csv_files(
    spark: SparkSession,
    data_dir: str,
    window: ReportingWindow = DEFAULT_WINDOW,
    out: str | None = None,
) -> DataFrame:
    """Write the dashboard's four CSV files under their fixed names, and list their records."""
    marts = warehouse.build_marts(Dataset(spark, data_dir).source_tables(), window)
    paths = publish.export_dashboard_files(
        marts, out or create_scratch_folder(spark, "csv")
    )
    return read_csv_records(spark, paths)


def publish_checked(
    spark: SparkSession,
    data_dir: str,
    window: ReportingWindow = DEFAULT_WINDOW,
    out: str | None = None,
) -> DataFrame:
    """Rebuild and test the models, and write the extracts only if every test passes."""
    folder = out or create_scratch_folder(spark, "publish")
    models = _build(Dataset(spark, data_dir), window, f"{folder}/warehouse")
    validation, extracts = publish.validate_and_publish(models, folder, window)
    counts = (
        len(validation.failures),
        len(validation.failed_tests),
        validation.total_failures,
    )
    return create_small_table(
        spark,
        [(*counts, validation.passed, total_rows(extracts))],
        "tests_run bigint, failed_tests bigint, total_failures bigint, published boolean, "
        "rows_exported bigint",
    )


def full_refresh_run(
    spark: SparkSession,
    data_dir: str,
    window: ReportingWindow = DEFAULT_WINDOW,
    out: str | None = None,
) -> DataFrame:
    """Load the uploaded files, build and test the models, and export them if all tests pass."""
    files = Dataset(spark, data_dir).source_files
    refresh = RefreshJob.of_uploads(
        files, out or create_scratch_folder(spark, "refresh"), window
    )
    published = refresh.run()["export"].state == "done"
    failed_tests = len(ValidationResult.of(refresh.test_results()).failed_tests)
    return publish.control_totals(
        publish.extract_contents(refresh.models())
    ).withColumns(
        {
            "failed_tests": F.lit(failed_tests).cast("long"),
            "published": F.lit(published),
        }
    )


def resume_refresh(
    spark: SparkSession,
    data_dir: str,
    window: ReportingWindow = DEFAULT_WINDOW,
    out: str | None = None,
    pause_after: str = "build",
) -> DataFrame:
    """Run the refresh in two attempts, the second resuming from the first one's saved state."""
    files = Dataset(spark, data_dir).source_files
    folder = out or create_scratch_folder(spark, "refresh")
    RefreshJob.of_uploads(files, folder, window).run(until=pause_after)
    progress = RefreshJob.of_uploads(files, folder, window).resume()
    return create_small_table(
        spark,
        [
            (step, result.attempt, result.state, result.row_count)
            for step, result in progress.items()
        ],
        "step string, attempt int, state string, row_count bigint",
    )


def quarantine_bad_rows(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Split versions, events and invoices into clean and quarantined rows, and count both."""
    raw = Dataset(spark, data_dir).source_tables()
    folder = out or create_scratch_folder(spark, "triage")
    return quarantine.outcome_counts(quarantine.quarantine(raw, folder))


def scd2_merge(
    spark: SparkSession,
    data_dir: str,
    window: ReportingWindow = DEFAULT_WINDOW,
    out: str | None = None,
) -> DataFrame:
    """Merge the last nine months of plan changes into the SCD2 history, and return what changed.

    Earlier arrivals form the initial load. The rest are merged in three-month batches.
    """
    cutoffs = [shift_month(window.last_month, offset) for offset in (-8, -5, -2)]
    initial, *increments = merges.split_by_arrival_date(
        Dataset(spark, data_dir).plan_changes, cutoffs
    )
    history = merges.VersionHistory(
        spark, out or create_scratch_folder(spark, "history")
    )
    history.merge(initial)
    before = history.read()
    for batch in increments:
        history.merge(batch)
    return merges.history_changes(before, history.read())


def invoice_fact_upsert(
    spark: SparkSession,
    data_dir: str,
    window: ReportingWindow = DEFAULT_WINDOW,
    out: str | None = None,
) -> DataFrame:
    """Upsert invoices that arrived in the last three months into the fact table, and return it.

    Earlier arrivals form the initial load. The rest are upserted in monthly batches.
    """
    data = Dataset(spark, data_dir)
    cutoffs = [shift_month(window.last_month, offset) for offset in (-2, -1, 0)]
    fact = merges.InvoiceFact(
        spark, out or create_scratch_folder(spark, "invoice-fact")
    )
    for batch in merges.split_by_arrival_date(data.invoices, cutoffs):
        fact.upsert(batch, priced_versions(data))
    return fact.read()


def month_close(
    spark: SparkSession,
    data_dir: str,
    window: ReportingWindow = DEFAULT_WINDOW,
    out: str | None = None,
) -> DataFrame:
    """Close the window's last three months incrementally, after storing the earlier months.

    The month in progress on the as-of date gets a provisional close and then a final one.
    """
    data = Dataset(spark, data_dir)
    last_closed, *months = [
        shift_month(window.last_month, offset) for offset in range(-3, 1)
    ]
    folder = out or create_scratch_folder(spark, "books")
    initial_window = ReportingWindow(window.first_month, last_closed)
    monthly_close = MonthlyClose(
        data.customers, priced_versions(data), folder, initial_window
    )
    monthly_close.open()
    for month in [*months, window.last_month]:
        monthly_close.close(month)
    return monthly_close.statement(months)


def restate_closed_months(
    spark: SparkSession,
    data_dir: str,
    window: ReportingWindow = DEFAULT_WINDOW,
    out: str | None = None,
) -> DataFrame:
    """Restate previously closed months with the last nine months of plan changes.

    Revision 0 holds the changes received by the close. Each later revision applies a three-month
    batch.
    """
    data = Dataset(spark, data_dir)
    folder = out or create_scratch_folder(spark, "restated")
    cutoffs = [shift_month(window.last_month, offset) for offset in (-8, -5, -2)]
    closed_window = ReportingWindow(window.first_month, shift_month(cutoffs[0], -1))
    tables = RestatedMrrTables(data.plans, folder, closed_window)
    initial, *restated = map(
        tables.apply, merges.split_by_arrival_date(data.plan_changes, cutoffs)
    )
    initial = initial.withColumns(dict.fromkeys(RESTATEMENT_COLUMNS, F.lit(0)))
    return union_all(
        bridge.select(F.lit(revision).alias("revision"), "*")
        for revision, bridge in enumerate([initial, *restated])
    )

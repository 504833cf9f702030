"""Tests for the refresh pipeline from JSON files to extracts: quality gate, restarts and CLI."""

from __future__ import annotations

from pathlib import Path

import pytest

from revloom import Dataset, ReportingWindow
from revloom.cli import main
from revloom.plans import warehouse
from revloom.plans.refresh import RefreshJob, StepError, StepRecord
from revloom.queries import billing, jobs, revenue
from tests import books
from tests.books import CLEAN_WINDOW, day
from tests.comparison import assert_rows_equal

# The SQL definition of each materialized model.
DEFINITIONS = {
    "int_month_spine": "parts/month_spine",
    "int_subscriptions_history": "subscriptions_history",
    "int_customer_months": "customer_months",
    "dim_customers": "dim_customers",
    "fct_invoices": "fct_invoices",
    "mart_mrr": "mrr_snapshot",
    "mart_mrr_movements": "mrr_movements",
    "mart_churn": "churn_by_month",
    "mart_cohort_retention": "cohort_retention",
}


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


def test_materialized_models_include_catalog_metadata(spark, tidy_data, tmp_path):
    catalog = jobs.warehouse_catalog(
        spark.newSession(), tidy_data, CLEAN_WINDOW, out=str(tmp_path)
    )
    entries = {(row.model, row.column_name): row for row in catalog.collect()}
    assert len(entries) == 87
    assert all(
        row.model_description and row.column_description for row in entries.values()
    )
    # Four of the 56 column tests are on raw tables, which are not models.
    assert sum(len(row.tests.split(",")) for row in entries.values() if row.tests) == 52
    key_entry = entries["dim_customers", "customer_id"]
    assert key_entry[2:6] == (1, "string", 7, "not_null,relationships,unique")
    assert entries["int_customer_months", "plan_name"][2:6] == (3, "string", 42, None)
    reloaded = spark.newSession().read.parquet(f"{tmp_path}/mart_mrr.parquet")
    assert "never sum across months" in reloaded.schema["total_mrr"].metadata["model"]


def test_resume_reruns_only_incomplete_steps(spark, tidy_data, tmp_path, monkeypatch):
    def make_job(window=CLEAN_WINDOW):
        return RefreshJob.of_uploads(
            Dataset(spark, tidy_data).source_files, str(tmp_path), window
        )

    def simulate_cluster_failure(*_):
        raise OSError("no executors left")

    with pytest.raises(StepError, match="until 'load' is done"):
        make_job().run_step("build")
    make_job().run(until="build")
    raw_mtimes = get_file_mtimes(tmp_path / "raw")

    with monkeypatch.context() as patch, pytest.raises(
        StepError, match="'build' failed"
    ):
        patch.setattr(warehouse.panel, "stored_runs", simulate_cluster_failure)
        make_job().run_step("build")
    assert make_job().progress()["build"].state == "started"

    make_job().resume(until="build")
    warehouse_mtimes = get_file_mtimes(tmp_path / "warehouse")
    progress = make_job().resume()
    assert [(step.attempt, step.state) for step in progress.values()] == [
        (1, "done"),
        (3, "done"),
        (4, "done"),
        (4, "done"),
    ]
    assert (
        get_file_mtimes(tmp_path / "raw"),
        get_file_mtimes(tmp_path / "warehouse"),
    ) == (raw_mtimes, warehouse_mtimes)
    bridge_file = f"{tmp_path}/extracts/mrr_movements.csv"
    exported = spark.read.csv(bridge_file, header=True, inferSchema=True)
    assert_rows_equal(exported, revenue.mrr_movements(spark, tidy_data, CLEAN_WINDOW))

    other_window = ReportingWindow(day("2024-01-01"), day("2024-12-31"))
    assert make_job(other_window).progress() == {"load": StepRecord(1, "done", 65)}
    assert_rows_equal(
        billing.billing_summary(spark, f"{tmp_path}/raw"),
        billing.billing_summary(spark, tidy_data),
    )


@pytest.mark.usefixtures("spark")
def test_cli_skips_export_when_data_tests_fail(tmp_path, capsys):
    uploads = tmp_path / "uploads"
    tables = books.make_clean_tables()
    (uploads / "invoices").mkdir(parents=True)
    for name in ("customers", "plans", "subscriptions", "subscription_events"):
        (uploads / f"{name}.json").write_text(
            books.as_json(name, tables[f"raw_{name}"], indent=2)
        )
    for file_stem in ("first", "again"):
        body = books.as_json("invoices", tables["raw_invoices"])
        (uploads / f"invoices/{file_stem}.json").write_text(body)

    assert main(["refresh", str(uploads), str(tmp_path / "out")]) == 1
    lines = [line.split()[:3] for line in capsys.readouterr().out.splitlines()]
    assert lines[0] == ["load", "done", "94"]
    assert lines[2:] == [["test", "failed", "58"], ["export", "skipped", "0"]]
    assert (
        main(["refresh", str(uploads), str(tmp_path / "out"), "--only", "export"]) == 1
    )
    assert not (tmp_path / "out/extracts").exists()


def test_raw_tables_round_trip_through_json(spark, odd_data, tmp_path):
    jobs.write_json_tables(spark, odd_data, out=f"{tmp_path}/json")
    assert (
        main(
            ["refresh", f"{tmp_path}/json", str(tmp_path), "--lines", "--until", "load"]
        )
        == 0
    )
    for name, source in Dataset(spark, odd_data).source_tables().items():
        loaded = spark.read.parquet(f"{tmp_path}/raw/raw_{name}.parquet")
        assert_rows_equal(loaded, source.drop("loaded_at"))


def test_cli_lists_queries_and_saves_results(spark, tidy_data, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "mrr_movements" in capsys.readouterr().out
    window_args = ["--start", "2024-01-16", "--end", "2024-06-16"]
    output_path = str(tmp_path / "saved")
    assert (
        main(["query", "run_rate", tidy_data, *window_args, "--save", output_path]) == 0
    )
    assert_rows_equal(
        spark.read.parquet(output_path),
        revenue.run_rate(spark, tidy_data, CLEAN_WINDOW),
    )

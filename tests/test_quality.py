"""Quality checks detect injected errors, and quarantining preserves every input row."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from revloom import Dataset
from revloom.operators.tables import create_small_table, table_diff
from revloom.plans import quarantine
from revloom.quality import marts
from revloom.quality.suite import (
    ColumnExpectation,
    ValidationResult,
    run_check_suite,
    column_tests,
)
from revloom.queries import models, revenue
from revloom.sources.storage import pin
from tests.books import CLEAN_WINDOW, day
from tests.comparison import assert_rows_equal

MARCH = day("2024-03-01")
APRIL = day("2024-04-01")


def update_where(df, condition, column, value):
    return df.withColumn(
        column, F.when(F.expr(condition), value).otherwise(F.col(column))
    )


@pytest.fixture(scope="module")
def panel(spark, tidy_data):
    return pin(models.customer_months(spark, tidy_data, CLEAN_WINDOW))


@pytest.fixture(scope="module")
def issues(spark, tidy_data):
    customers = Dataset(spark, tidy_data).customers
    cancels = models.cancellations(spark, tidy_data)

    def collect_issues(panel):
        issue_rows = marts.check_customer_months(
            panel, customers, cancels, CLEAN_WINDOW
        ).collect()
        count_df = marts.count_panel_issues(panel, customers, cancels, CLEAN_WINDOW)
        assert count_df.first().failures == len(issue_rows)
        return issue_rows

    return collect_issues


def test_valid_table_has_no_issues(panel, issues):
    assert_rows_equal(issues(panel), [])


def test_duplicate_row_fails_grain_and_row_count_checks(panel, issues):
    duplicate = panel.filter("customer_id = 'C1' AND month_start = '2024-03-01'")
    expected = [("C1", MARCH, "duplicate_row"), (None, None, "wrong_size")]
    assert_rows_equal(issues(panel.union(duplicate)), expected)


def test_reports_each_invalid_flag_and_count(panel, issues):
    april_filter = "customer_id = '{}' AND month_start = '2024-04-01'".format
    corrupted = update_where(panel, april_filter("C1"), "is_active", False)
    corrupted = update_where(
        corrupted, april_filter("C2"), "versions_live_at_month_end", 2
    )
    corrupted = update_where(corrupted, april_filter("C3"), "is_active", True)
    assert_rows_equal(
        issues(corrupted),
        [
            ("C1", APRIL, "billed_inactive"),
            ("C2", APRIL, "multiple_live"),
            ("C3", APRIL, "active_after_cancel"),
        ],
    )


def test_reconciliation_flags_mismatched_and_missing_months(spark, tidy_data):
    bridge = pin(revenue.mrr_movements(spark, tidy_data, CLEAN_WINDOW))
    snapshot = revenue.mrr_snapshot(spark, tidy_data, CLEAN_WINDOW)
    unbalanced = update_where(bridge, "month = '2024-03-01'", "new_mrr", 1)
    assert_rows_equal(marts.check_bridge_sums(unbalanced).select("month"), [(MARCH,)])
    reconciliation = marts.check_mrr_reconciles(unbalanced, snapshot)
    assert_rows_equal(
        reconciliation.filter("NOT sums_match").select("month"), [(MARCH,)]
    )
    unmatched = marts.check_bridge_matches_snapshot(
        bridge.filter(F.col("month") != MARCH), snapshot.filter(F.col("month") != APRIL)
    )
    assert_rows_equal(unmatched.select("month"), [(MARCH,), (APRIL,)])


def test_suite_supports_custom_checks(spark):
    tables = {
        "parents": create_small_table(spark, [("a",), (None,)], "code string"),
        "children": create_small_table(
            spark, zip(["a", "a", "b", "b", "", None, None]), "code string"
        ),
    }
    expectation = ColumnExpectation(
        "children", "code", unique=True, not_null=True, found_in="parents", one_of=["a"]
    )
    blank_check = run_check_suite(
        {"blank_codes": tables["children"].filter("code = ''")}
    )
    result = ValidationResult.of(
        column_tests(tables, [expectation]).unionByName(blank_check)
    )
    assert not result.passed
    assert result.failures == {
        "children.code unique": 2,
        "children.code not_null": 2,
        "children.code relationships": 3,
        "children.code accepted_values": 2,
        "blank_codes invariant": 1,
    }


def test_nulls_are_counted_once_with_or_without_shared_scan(spark):
    df = create_small_table(
        spark, [("a", "b", None), ("a", "x", None)], "p string, q string, n int"
    )
    expectations = [
        ColumnExpectation("shared", column, one_of=["a", "b"]) for column in "pq"
    ]
    expectations += [
        ColumnExpectation(model, "n", not_null=True) for model in ("shared", "alone")
    ]
    assert ValidationResult.of(
        column_tests({"shared": df, "alone": df}, expectations)
    ).failures == {
        "shared.p accepted_values": 0,
        "shared.q accepted_values": 1,
        "shared.n not_null": 2,
        "alone.n not_null": 2,
    }


def test_table_diff_counts_duplicates_and_is_null_safe(spark):
    before = create_small_table(spark, zip([None, 1, 1, 1, 2]), "n int")
    after = create_small_table(spark, zip([None, 1, 2, 3]), "n int")
    assert_rows_equal(table_diff(before, after), [("before", 1, 2), ("after", 3, 1)])


def test_union_of_clean_and_quarantined_rows_equals_input(
    spark, odd_data, tidy_data, tmp_path
):
    data = Dataset(spark, odd_data)
    for name, stored in quarantine.quarantine(
        data.source_tables(), str(tmp_path)
    ).items():
        clean = spark.read.parquet(f"{tmp_path}/{name}/outcome=kept")
        assert_rows_equal(clean, clean.dropDuplicates(clean.columns[:1]))
        quarantined = quarantine.quarantined_rows(stored).drop("outcome")
        assert_rows_equal(clean.union(quarantined), data.table(name))
    rerun = quarantine.quarantine(
        Dataset(spark, tidy_data).source_tables(), str(tmp_path)
    )
    counts = quarantine.outcome_counts(rerun).drop("table_name")
    assert_rows_equal(counts, [("kept", 11), ("kept", 15), ("kept", 29)])

"""Every query matches its reference SQL definition on both sample data and dirty data."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from revloom.queries.catalog import all_queries, has_sql
from tests.comparison import assert_matches_sql

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if has_sql(name)]
SLOW_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)
UNPARTITIONED_WINDOW = re.compile(
    r"windowspecdefinition\((\S+ (ASC|DESC)|specifiedwindowframe)"
)


def _run_checks_concurrently(request, check):
    """Check the selected queries concurrently, since planning dominates runtime on small inputs."""
    selected_tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    query_names = [test.callspec.params["name"] for test in selected_tests]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {name: pool.submit(check, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


def _assert_query_matches_sql(session, data_dir, query_name):
    result = QUERIES[query_name](session, data_dir)
    assert_matches_sql(result, data_dir, query_name)
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not [operator for operator in SLOW_OPERATORS if operator in plan]
    assert not UNPARTITIONED_WINDOW.search(plan)


@pytest.fixture(scope="module")
def sample_checks(request, spark, sample_data):
    yield from _run_checks_concurrently(
        request, lambda name: _assert_query_matches_sql(spark, sample_data, name)
    )


@pytest.fixture(scope="module")
def odd_checks(request, crowded, odd_data):
    yield from _run_checks_concurrently(
        request, lambda name: _assert_query_matches_sql(crowded, odd_data, name)
    )


@pytest.fixture(scope="module")
def empty_results(request, spark, empty_data):
    yield from _run_checks_concurrently(
        request, lambda name: QUERIES[name](spark, empty_data).collect()
    )


# Queries whose row count does not depend on the data. All others return no rows for empty input.
FIXED_ROW_COUNTS = {
    1: "kpi_report logo_retention customer_churn_rate early_churn_hazard plan_change_summary "
    "billing_summary publish_checked",
    3: "month_close",
    4: "resume_refresh",
    5: "row_counts load_raw_json write_json_tables",
    6: "export_csv_extracts full_refresh_run",
    12: "signup_seasonality",
    14: "build_warehouse",
    18: "period_bridge",
    25: "revenue_retention",
    37: "mrr_movements change_log_bridge run_rate mrr_growth billed_vs_mrr billing_restatement "
    "check_mrr_reconciles",
    41: "dashboard_csv_files",
    42: "profile_marts",
    59: "data_test_suite",
    87: "warehouse_catalog",
    112: "restate_closed_months",
    148: "movement_series",
    185: "repair_mrr_impact",
    1097: "daily_mrr",
}


@pytest.mark.parametrize("name", QUERIES)
def test_empty_input_returns_expected_row_count(empty_results, name):
    expected = sum(
        count for count, names in FIXED_ROW_COUNTS.items() if name in names.split()
    )
    assert len(empty_results[name].result()) == expected

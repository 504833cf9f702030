"""Hand-calculated expected results for versions that start and end on calendar boundaries."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from revloom import DEFAULT_WINDOW, Dataset, ReportingWindow
from revloom.operators import history, panel, timeline
from revloom.operators import revenue as operators
from revloom.quality import versions as version_checks
from revloom.queries import (
    billing,
    inputs,
    models,
    quality,
    retention,
    revenue,
    versions,
)
from tests import books
from tests.books import CLEAN_WINDOW, day
from tests.comparison import assert_rows_equal

THIRTEEN_MONTHS = ReportingWindow(day("2024-03-01"), day("2025-03-16"))


def test_month_end_mrr_and_activity(spark, tidy_data):
    mrr_by_customer = {}
    for row in sorted(models.customer_months(spark, tidy_data, CLEAN_WINDOW).collect()):
        mrr_by_customer.setdefault(row.customer_id, []).append(
            row.mrr if row.is_active else None
        )
    assert mrr_by_customer == {
        "C1": [29, 29, 29, 29, 29, 29],
        "C2": [29, 29, 99, 99, 29, 29],
        "C3": [99, 99, 99, None, None, None],
        "C4": [None, 0, None, None, None, None],
        "C5": [None, None, 29, 99, 0, None],
        "C6": [99, 99, 99, 99, 99, 99],
        "C7": [99, 99, 99, 99, 0, None],
    }


@pytest.mark.parametrize("query", [revenue.mrr_movements, revenue.change_log_bridge])
def test_mrr_bridge(spark, tidy_data, query):
    assert_rows_equal(
        query(spark, tidy_data, CLEAN_WINDOW),
        [
            (day("2024-01-01"), 355, 355, 0, 0, 0, 355, 5, 0, 0),
            (day("2024-02-01"), 355, 0, 0, 0, 0, 0, 5, 5, 0),
            (day("2024-03-01"), 454, 29, 70, 0, 0, 99, 6, 5, 0),
            (day("2024-04-01"), 425, 0, 70, 0, -99, -29, 5, 6, 1),
            (day("2024-05-01"), 157, 0, 0, -70, -198, -268, 3, 5, 2),
            (day("2024-06-01"), 157, 0, 0, 0, 0, 0, 3, 3, 0),
        ],
    )


def test_existing_customers_count_as_new_in_first_month(spark, tidy_data):
    march_window = ReportingWindow(day("2024-03-10"), day("2024-03-11"))
    bridge_df = revenue.mrr_movements(spark, tidy_data, march_window)
    assert_rows_equal(bridge_df.select("new_mrr", "ending_mrr"), [(454, 454)])


def test_yearly_ending_mrr_is_last_balance_not_monthly_sum(spark, tidy_data):
    yearly_df = revenue.period_bridge(spark, tidy_data, CLEAN_WINDOW).filter(
        "grain = 'year'"
    )
    assert_rows_equal(
        yearly_df, [("year", day("2024-01-01"), 384, 140, -70, -297, 157, 2.0)]
    )


def test_only_customers_with_cancel_event_are_churned(spark, tidy_data):
    churned_df = models.dim_customers(spark, tidy_data).filter(
        "customer_status = 'churned'"
    )
    assert_rows_equal(
        churned_df.select("customer_id"), [("C3",), ("C4",), ("C5",), ("C7",)]
    )


def test_churn_uses_last_plan_and_first_signup(spark, tidy_data):
    assert_rows_equal(
        retention.churn_by_month(spark, tidy_data),
        [
            (day("2024-02-01"), "Enterprise", 1, 15.0),
            (day("2024-04-01"), "Pro", 1, 75.0),
            (day("2024-05-01"), "Pro", 2, 105.5),
        ],
    )


def test_retention_is_zero_for_fully_churned_cohort_and_null_for_future_months(
    spark, tidy_data
):
    heatmap_df = retention.retention_heatmap(spark, tidy_data, CLEAN_WINDOW)
    assert_rows_equal(
        heatmap_df.select(heatmap_df.columns[:8]),
        [
            (day("2024-01-01"), 5, 100.0, 100.0, 100.0, 80.0, 80.0, 60.0),
            (day("2024-02-01"), 1, 100.0, 0.0, 0.0, 0.0, 0.0, None),
            (day("2024-03-01"), 1, 100.0, 100.0, 100.0, 0.0, None, None),
        ],
    )


def test_billing_day_returns_to_31st_after_short_month(spark, tidy_data):
    schedule = billing.billing_schedule(spark, tidy_data, CLEAN_WINDOW).collect()
    assert (len(schedule), sum(row.amount for row in schedule)) == (29, 2571)
    dates = sorted(
        f"{row.invoice_date:%m-%d}" for row in schedule if row.subscription_id == "V01"
    )
    assert dates == ["01-31", "02-29", "03-31", "04-30", "05-31"]


def test_cancellation_on_day_90_counts_as_early_churn(spark, tidy_data):
    hazard_df = retention.early_churn_hazard(spark, tidy_data, CLEAN_WINDOW)
    assert hazard_df.first()[:4] == (3, 1, 540, 198)


def test_gross_retention_excludes_expansion(spark, tidy_data):
    data = Dataset(spark, tidy_data)
    retention_df = operators.revenue_retention(
        data.customers, inputs.priced_versions(data), CLEAN_WINDOW, 3
    )
    assert min(retention_df.collect()) == (
        day("2024-01-01"),
        5,
        355,
        326,
        256,
        91.8,
        72.1,
    )


def test_growth_and_kpis_use_twelve_month_lookback(spark, tidy_data):
    growth_df = revenue.mrr_growth(spark, tidy_data, THIRTEEN_MONTHS).dropna()
    assert_rows_equal(growth_df, [(day("2025-03-01"), 157, 454, -65.4)])
    kpi_df = revenue.kpi_report(spark, tidy_data, THIRTEEN_MONTHS)
    assert_rows_equal(kpi_df, [(157, 1884, 3, -65.4, 57.1, 34.6, 34.6, 100.0)])


def test_signup_seasonality_uses_off_peak_baseline(spark, tidy_data):
    # Of 1,066 eligible days, 93 are in January and 75 in September. The other 898 have two signups.
    months = {
        row[0]: row for row in retention.signup_seasonality(spark, tidy_data).collect()
    }
    assert months[1] == pytest.approx((1, 5, 93, 5 / 93, 5 / 93 / (2 / 898)))
    assert months[9] == (9, 0, 75, 0.0, 0.0)


def test_regional_churn_has_wide_confidence_intervals_for_small_groups(
    spark, tidy_data
):
    by_region = (
        retention.churn_by_segment(spark, tidy_data).filter("level = 3").collect()
    )
    assert {row.region: row[4:] for row in by_region} == {
        "US": pytest.approx((3, 2, 0.6667, 0.2077, 0.9385), abs=1e-4),
        "EU": pytest.approx((2, 1, 0.5, 0.0945, 0.9055), abs=1e-4),
        "APAC": pytest.approx((1, 1, 1, 0.2065, 1), abs=1e-4),
        "LATAM": pytest.approx((1, 0, 0, 0, 0.7935), abs=1e-4),
    }


def test_survival_curve_includes_censored_customers(spark, tidy_data):
    assert_rows_equal(
        retention.churn_survival_curve(spark, tidy_data, CLEAN_WINDOW),
        [
            (1, 90, 3, 1, 2 / 3),
            (2, 75, 3, 1, 2 / 3),
            (2, 121, 2, 1, 1 / 3),
            (3, 15, 1, 1, 0.0),
        ],
    )


def test_ranks_customers_by_paid_amount_within_region(spark, tidy_data):
    top_df = billing.top_paying_customers(spark, tidy_data).filter("region = 'US'")
    expected = [
        (1, "C7", 396, 396 / 838),
        (2, "C3", 297, 297 / 838),
        (3, "C1", 145, 145 / 838),
    ]
    assert_rows_equal(top_df.drop("invoice_year", "region"), expected)


def test_late_invoices_restate_month_and_match_as_of_version(spark, tmp_path):
    tables = books.make_clean_tables()
    loaded_at = datetime(2024, 5, 1)
    tables["raw_invoices"] += [
        ("V10-2024-03-16", "V10", day("2024-03-16"), 99, "USD", "refunded", loaded_at),
        ("misbilled", "V02", day("2024-03-01"), 29, "USD", "paid", loaded_at),
        ("after_cancel", "V05", day("2024-04-01"), 99, "USD", "failed", loaded_at),
    ]
    data_dir = books.write_tables(tmp_path, tables)
    march_df = billing.billing_restatement(spark, data_dir, CLEAN_WINDOW).filter(
        "month = '2024-03-01'"
    )
    assert_rows_equal(march_df.drop("month"), [(6, 7, 454, 384, -70)])
    assert_rows_equal(
        quality.invoice_version_as_of(spark, data_dir),
        [
            ("misbilled", day("2024-03-01"), "V02", "C2", "V03", 99),
            ("after_cancel", day("2024-04-01"), "V05", "C3", None, None),
        ],
    )


def test_repair_queries_report_swapped_dates(spark, tmp_path):
    tables = books.make_clean_tables()
    valid_row = tables["raw_subscriptions"][5]
    tables["raw_subscriptions"][5] = (
        *valid_row[:4],
        valid_row[5],
        valid_row[4],
        valid_row[6],
    )
    data_dir = books.write_tables(tmp_path, tables)
    repaired_df = versions.repair_subscription_history(spark, data_dir, CLEAN_WINDOW)
    changed_df = repaired_df.filter("changes LIKE '%dates_swapped%'")
    assert repaired_df.count() == 11
    assert_rows_equal(
        changed_df.select(Dataset(spark, data_dir).subscriptions.columns), [valid_row]
    )
    log_df = versions.subscription_repair_log(spark, data_dir, CLEAN_WINDOW)
    assert_rows_equal(
        log_df.select("subscription_id", "old_value", "new_value", "reason"),
        [
            ("V06", "2024-02-20", "2024-02-05", "dates_swapped"),
            ("V06", "2024-02-05", "2024-02-20", "dates_swapped"),
        ],
    )


def test_derived_versions_and_events_match_source_tables(spark, tidy_data):
    data = Dataset(spark, tidy_data)
    versions_df = versions.scd2_versions(spark, tidy_data).drop("change_id")
    assert_rows_equal(versions_df, data.subscriptions.select(versions_df.columns))
    events_df = versions.lifecycle_events(spark, tidy_data)
    assert_rows_equal(events_df, data.events.select(events_df.columns))


def test_decimal_prices_preserve_precision(spark, tidy_data):
    data = Dataset(spark, tidy_data)
    price = (F.col("monthly_price") + Decimal("0.99")).cast("decimal(10,2)")
    priced_df = history.with_plan(
        data.subscriptions, data.plans.withColumn("monthly_price", price)
    )
    runs_df = timeline.revenue_runs(data.customers, priced_df, CLEAN_WINDOW)
    counts_df = timeline.count_customers_by_month(
        runs_df, CLEAN_WINDOW, "mrr", "prev_mrr"
    )
    june_row = max(operators.mrr_movements(counts_df, CLEAN_WINDOW).collect())
    assert june_row.ending_mrr == Decimal("159.97")


@pytest.mark.parametrize(
    ("query", "column"),
    [
        (models.customer_months, "month_start"),
        (revenue.mrr_snapshot, "month"),
        (revenue.daily_mrr, "day"),
        (retention.cohort_retention, "active_month"),
        (billing.billing_restatement, "month"),
    ],
)
def test_shorter_window_matches_filtered_default_window(spark, odd_data, query, column):
    window = ReportingWindow(day("2024-02-01"), day("2025-03-31"))
    assert_rows_equal(
        query(spark, odd_data, window),
        query(spark, odd_data).filter(window.covers(column)),
    )


def test_dirty_change_log_yields_valid_scd2_versions_and_matching_bridge(
    spark, odd_data
):
    versions_df = versions.scd2_versions(spark, odd_data)
    versions_df = versions_df.withColumn(
        "subscription_id", F.col("change_id").cast("string")
    )
    assert_rows_equal(version_checks.check_no_overlap(versions_df), [])
    assert_rows_equal(version_checks.check_scd2_current(versions_df), [])

    priced_df = history.with_plan(versions_df, Dataset(spark, odd_data).plans)
    runs_df = timeline.revenue_runs(
        versions_df.select("customer_id").distinct(), priced_df, DEFAULT_WINDOW
    )
    counts_df = timeline.count_customers_by_month(
        runs_df, DEFAULT_WINDOW, "mrr", "prev_mrr"
    )
    bridge_df = operators.mrr_movements(counts_df, DEFAULT_WINDOW)
    assert_rows_equal(bridge_df, revenue.change_log_bridge(spark, odd_data))


def test_collapse_and_explode_runs_round_trip_over_multi_year_window(spark, odd_data):
    window = ReportingWindow(day("2014-03-01"), day("2030-02-01"))
    months_df = models.customer_months(spark, odd_data, window).filter("is_active")
    months_df = months_df.select("customer_id", "mrr", "month_start")
    assert_rows_equal(
        timeline.explode_runs(
            timeline.collapse_into_runs(months_df, window, "mrr"), window
        ),
        months_df,
    )


def test_single_month_matches_filtered_customer_months(spark, odd_data):
    data = Dataset(spark, odd_data)
    month = day("2025-02-01")
    expected_df = models.customer_months(spark, odd_data).filter(
        F.col("month_start") == month
    )
    assert_rows_equal(
        panel.single_month(data.customers, inputs.priced_versions(data), month),
        expected_df,
    )


def test_window_rejects_end_before_start():
    with pytest.raises(ValueError, match="before its start"):
        ReportingWindow(day("2024-02-01"), day("2024-01-31"))

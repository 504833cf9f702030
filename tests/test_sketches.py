"""Sketch estimates match exact results within their stated error bounds."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from revloom.queries import billing
from tests.comparison import run_sql_definition, run_sql


@pytest.fixture(params=["odd_data", "large_data"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_distinct_billed_customers(spark, folder):
    row_counts = Counter()
    customers_by_period = defaultdict(set)
    for invoice in run_sql_definition(folder, "fct_invoices"):
        month = invoice["invoice_month"]
        quarter = month.replace(month=month.month - (month.month - 1) % 3)
        periods = {
            "month": month,
            "quarter": quarter,
            "year": month.replace(month=1),
            "all": None,
        }
        for period in periods.items() if invoice["customer_id"] is not None else ():
            row_counts[period] += 1
            customers_by_period[period].add(invoice["customer_id"])

    result = billing.approx_billed_customers(spark, folder).collect()
    assert {row[:2]: row.row_count for row in result} == row_counts
    for row in result:
        exact_count = len(customers_by_period[row[:2]])
        assert abs(row.billed_customers - exact_count) <= max(2, 0.03 * exact_count)


def test_heavy_hitter_subscriptions(spark, folder):
    statement = (
        "SELECT subscription_id, count(subscription_id) FROM raw_invoices GROUP BY ALL"
    )
    exact_counts = dict(run_sql(folder, statement)[1])
    exact_total = sum(exact_counts.values())
    result = billing.approx_heavy_subscriptions(spark, folder).collect()
    assert {row[0] for row in result} >= {
        key for key, count in exact_counts.items() if count > 0.002 * exact_total
    }
    for key, estimate, total_rows in result:
        assert exact_counts[key] >= 0.001 * exact_total
        assert abs(estimate - exact_counts[key]) <= 0.0005 * exact_total
        assert total_rows == exact_total


def test_lifetime_paid_percentiles(spark, folder):
    summaries = run_sql_definition(folder, "customer_lifetime_summary")
    paid_by_customer = {row["customer_id"]: row["paid_amount"] for row in summaries}
    paid_by_cohort = defaultdict(list)
    for customer in run_sql_definition(folder, "dim_customers"):
        if customer["signup_date"]:
            paid_by_cohort[customer["signup_cohort_month"]].append(
                paid_by_customer[customer["customer_id"]]
            )

    result = sorted(billing.approx_lifetime_paid_quantiles(spark, folder).collect())
    percentiles = (25, 50, 75, 90, 99)
    assert [row[:2] for row in result] == [
        (month, p) for month in sorted(paid_by_cohort) for p in percentiles
    ]
    for month, percentile, cohort_size, estimate in result:
        amounts = paid_by_cohort[month]
        assert cohort_size == len(amounts) and estimate in amounts
        assert (
            sum(amount < estimate for amount in amounts)
            <= (percentile / 100 + 0.001) * cohort_size
        )
        assert (
            sum(amount <= estimate for amount in amounts)
            >= (percentile / 100 - 0.001) * cohort_size
        )

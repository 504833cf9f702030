"""Test models against brute-force fits, optimality conditions and held-out outcomes."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from revloom import DEFAULT_WINDOW, Dataset
from revloom.learning import hazard, risk, segments
from revloom.learning.convergence import fit_until_converged
from revloom.learning.transitions import PriceMarkovChain
from revloom.operators.tables import create_small_table
from revloom.queries import predictions
from revloom.queries.inputs import priced_versions
from revloom.window import shift_month
from tests import books
from tests.books import day
from tests.comparison import assert_rows_equal, run_sql_definition

SCORING_DAY = day("2026-03-16")


@pytest.fixture(params=["odd_data", "sample_data"])
def folder(request):
    return request.getfixturevalue(request.param)


def to_pandas(df) -> pd.DataFrame:
    return pd.DataFrame(df.collect(), columns=df.columns)


def write_tables_as_of(cutoff, tmp_path) -> str:
    """Write the dirty tables with subscription and invoice data after ``cutoff`` masked or dropped.

    Subscription status and current flags are cleared to prevent leakage. Later versions keep
    their customer ID because labels come from the cancel events that reference them.
    """
    tables = books.make_dirty_tables(seed=7)
    next_midnight = datetime(*cutoff.timetuple()[:3]) + timedelta(days=1)
    tables["raw_subscriptions"] = [
        (
            (
                subscription_id,
                customer_id,
                plan_id,
                None,
                start,
                end if end and end <= cutoff else None,
                False,
            )
            if start <= cutoff
            else (
                subscription_id,
                customer_id,
                None,
                None,
                day("2099-01-01"),
                None,
                False,
            )
        )
        for subscription_id, customer_id, plan_id, _, start, end, _ in tables[
            "raw_subscriptions"
        ]
    ]
    invoices = tables["raw_invoices"]
    tables["raw_invoices"] = [
        row for row in invoices if row[2] <= cutoff and row[-1] < next_midnight
    ]
    return books.write_tables(tmp_path, tables)


def test_lifetime_value_matches_value_iteration(spark, folder):
    months = run_sql_definition(folder, "customer_mrr_changes")
    transitions = Counter((row["prev_mrr"], row["mrr"]) for row in months)
    levels = {level for _, level in transitions if level}
    observations = Counter(row["prev_mrr"] for row in months)
    ltv = dict.fromkeys(levels, 0.0)
    for _ in range(4000):
        future_ltv = {
            a: sum(transitions[a, b] / observations[a] * ltv[b] for b in levels)
            for a in levels
        }
        ltv = {a: a + 0.99 * future_ltv[a] for a in levels}
    expected = [
        (a, observations[a], transitions[a, 0] / observations[a], ltv[a])
        for a in levels
    ]
    assert_rows_equal(predictions.plan_lifetime_value(spark, folder), expected)


def test_price_level_first_seen_in_last_month_is_absorbing_state(spark, tmp_path):
    tables = books.make_clean_tables()
    tables["raw_subscriptions"] = [
        ("V1", "C1", 1, "active", day("2026-09-02"), None, True)
    ]
    data_dir = books.write_tables(tmp_path, tables)
    assert_rows_equal(
        predictions.plan_lifetime_value(spark, data_dir), [(29, 0, 0.0, 2900.0)]
    )
    projection_df = predictions.mrr_runoff_projection(spark, data_dir)
    assert_rows_equal(
        projection_df, [(months_ahead, 29, 1.0, 29.0) for months_ahead in range(1, 25)]
    )


def test_hazard_model_counts_every_month_and_maximises_likelihood(spark, folder):
    customers = {
        row["customer_id"]: row for row in run_sql_definition(folder, "stg_customers")
    }
    observations, churned = Counter(), Counter()
    for row in run_sql_definition(folder, "customer_mrr_changes"):
        signup_date, size_band = map(
            customers[row["customer_id"]].get, ("signup_date", "employee_size_band")
        )
        is_early = signup_date is not None and row["month_start"] <= shift_month(
            signup_date, 3
        )
        if row["prev_mrr"]:
            observations[row["prev_mrr"], is_early, size_band] += 1
            churned[row["prev_mrr"], is_early, size_band] += row["mrr"] == 0
    result_df = predictions.churn_hazard_model(spark, folder)
    expected = [(*key, count, churned[key]) for key, count in observations.items()]
    assert_rows_equal(result_df.drop("fitted_rate"), expected)

    # The maximum-likelihood fit is the unique additive model that matches each category's observed churn.
    cells_pdf = to_pandas(result_df)
    design_matrix = pd.get_dummies(
        cells_pdf[list(hazard.FEATURES)].astype(str)
    ).to_numpy(float)
    residuals = cells_pdf.observations * cells_pdf.fitted_rate - cells_pdf.churned
    assert design_matrix.T @ residuals == pytest.approx(0, abs=1e-4)
    log_odds = np.log(cells_pdf.fitted_rate / (1 - cells_pdf.fitted_rate)).to_numpy()
    assert design_matrix @ np.linalg.lstsq(design_matrix, log_odds)[0] == pytest.approx(
        log_odds, abs=1e-6
    )


def test_hazard_model_handles_separation_by_single_category(spark):
    cells = [
        (20, False, "a", 10**10, 10**8),
        (20, False, "b", 2, 0),
        (20, False, None, 1, 1),
    ]
    cells.append((75, True, "a", 8, 2))
    feature_schema = "prev_mrr long, early boolean, employee_size_band string"
    schema = f"{feature_schema}, observations long, churned long"
    fitted_rows = hazard.fit_churn_hazard_model(
        create_small_table(spark, cells, schema)
    ).collect()
    rates = {row[:-1]: row.fitted_rate for row in fitted_rows}
    assert rates == pytest.approx(dict(zip(cells, [0.01, 0, 1, 0.25])), abs=1e-3)
    assert (rates[cells[1]], rates[cells[2]]) == (0, 1)


def test_hazard_model_handles_separation_by_feature_combination(spark):
    cells = [
        (20, False, "a", 900, 0),
        (20, False, "b", 900, 90),
        (75, False, "a", 900, 450),
    ]
    cells.append((75, False, "b", 900, 900))
    base_schema = (
        "prev_mrr long, early boolean, employee_size_band string, observations long"
    )
    fitted_df = hazard.fit_churn_hazard_model(
        create_small_table(spark, cells, f"{base_schema}, churned long")
    )
    rates = {row[:-1]: row.fitted_rate for row in fitted_df.collect()}
    assert rates == pytest.approx(dict(zip(cells, [0, 0.1, 0.5, 1])), abs=1e-3)


def test_fit_raises_when_not_converged(spark):
    features = array_to_vector(F.array(F.sin("id"), F.sqrt("id"))).alias("features")
    training_df = spark.range(50).select(
        features, (F.col("id") % 7 > 4).cast("double").alias("label")
    )
    with pytest.raises(RuntimeError, match="did not converge in 2"):
        fit_until_converged(
            LogisticRegression(tol=1e-12), training_df, most_iterations=2
        )


def test_markov_chain_rejects_too_many_price_levels(spark):
    counts_df = spark.range(1500).selectExpr(
        "id AS mrr",
        "id AS prev_mrr",
        "1 AS customers",
        "DATE '2026-09-01' AS month_start",
    )
    with pytest.raises(ValueError, match="at most 1000 price levels"):
        PriceMarkovChain.fit(counts_df, DEFAULT_WINDOW)


def test_weibull_parameters_maximise_likelihood_per_plan(spark, folder):
    first_versions = run_sql_definition(folder, "parts/first_versions")
    plan_by_customer = {row["customer_id"]: row["plan_id"] for row in first_versions}
    tenures_pdf = pd.DataFrame(run_sql_definition(folder, "parts/tenures")).query(
        "tenure > 0"
    )
    tenures_pdf["plan_id"] = tenures_pdf.customer_id.map(plan_by_customer)
    known_plan_ids = {row["plan_id"] for row in run_sql_definition(folder, "stg_plans")}
    fitted_rows = predictions.time_to_churn_model(spark, folder).collect()
    assert {row.plan_id for row in fitted_rows} == known_plan_ids & set(
        tenures_pdf.plan_id
    )

    for plan_id, customer_count, cancel_count, shape, scale in fitted_rows:
        plan_pdf = tenures_pdf[tenures_pdf.plan_id == plan_id]
        assert (customer_count, cancel_count) == (
            len(plan_pdf),
            plan_pdf.canceled.sum(),
        )
        if plan_pdf.tenure[plan_pdf.canceled].nunique() < 10:
            assert shape is None and scale is None
            continue
        # Both partial derivatives of the log-likelihood are zero at the optimum.
        log_t = np.log(plan_pdf.tenure / scale)
        cumulative_hazard = np.exp(shape * log_t)
        assert cumulative_hazard.sum() == pytest.approx(cancel_count, rel=1e-9)
        shape_gradient = (
            cancel_count / shape
            + log_t[plan_pdf.canceled].sum()
            - (cumulative_hazard * log_t).sum()
        )
        assert shape_gradient == pytest.approx(0, abs=1e-7)


def test_risk_scores_are_calibrated_and_meet_holdout_auc_threshold(spark, large_data):
    scores_pdf = to_pandas(predictions.churn_risk_scores(spark, large_data))
    n_pos = scores_pdf.churned.sum()
    n_neg = (~scores_pdf.churned).sum()
    auc = (
        scores_pdf.risk.rank()[scores_pdf.churned].sum() - n_pos * (n_pos + 1) / 2
    ) / (n_pos * n_neg)
    assert auc >= 0.68
    assert scores_pdf.risk.mean() == pytest.approx(scores_pdf.churned.mean(), abs=0.015)


def test_scored_customers_match_at_risk_population(spark, odd_data):
    active_ids = {
        row["customer_id"]
        for row in run_sql_definition(odd_data, "stg_subscriptions")
        if row["valid_from"] <= SCORING_DAY < (row["valid_to"] or day("9999-12-31"))
    } & {row["customer_id"] for row in run_sql_definition(odd_data, "stg_customers")}
    days_to_cancel = [
        (row["customer_id"], (row["cancel_date"] - SCORING_DAY).days)
        for row in run_sql_definition(odd_data, "cancellations")
    ]
    already_churned, churned_by_horizon = (
        {key for key, days in days_to_cancel if days <= limit} for limit in (0, 180)
    )
    scores = predictions.churn_risk_scores(spark, odd_data).collect()
    assert_rows_equal(
        [row[:2] for row in scores],
        [(key, key in churned_by_horizon) for key in active_ids - already_churned],
    )
    assert all(0 <= row.risk <= 1 for row in scores)


def test_risk_features_do_not_leak_future_data(spark, odd_data, tmp_path):
    def build_features(data_dir):
        data = Dataset(spark, data_dir)
        tables = (data.customers, priced_versions(data), data.events, data.invoices)
        return risk.customers_at_risk(*tables, SCORING_DAY)

    assert_rows_equal(
        build_features(write_tables_as_of(SCORING_DAY, tmp_path)),
        build_features(odd_data),
    )


def test_segments_are_compact_and_converged(spark, folder):
    result_df = predictions.customer_segments(spark, folder)
    summaries = run_sql_definition(folder, "customer_lifetime_summary")
    billed_customers = [
        [row[name] for name in result_df.columns[:-1]]
        for row in summaries
        if row["invoices"]
    ]
    assert_rows_equal(result_df.drop("segment"), billed_customers)

    pdf = to_pandas(result_df)
    log_avg_paid = np.log1p(pdf.paid_amount.clip(lower=0) / pdf.invoices)
    points = np.column_stack(
        [np.log(pdf.invoices), pdf.failed_invoices / pdf.invoices, log_avg_paid]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(pdf.segment) == set(range(5))
    centroids = np.array(
        [points[pdf.segment == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == pdf.segment).mean() >= 0.99
    assert squared_distances[pdf.index, pdf.segment].sum() <= (points**2).sum() / 2


@pytest.mark.parametrize("sizes", [[3], [1, 2], [1, 1000, 1001, 1002, 1003]])
def test_low_cardinality_input_gets_one_segment_per_distinct_point(spark, sizes):
    rows = [(size, 0, 20 * size) for size in sizes * 2]
    payments_df = create_small_table(
        spark, rows, "invoices long, failed_invoices long, paid_amount long"
    )
    assignments_df = (
        segments.segment_customers(payments_df).select("invoices", "segment").distinct()
    )
    assert_rows_equal(assignments_df, zip(sizes, range(5)))


def test_segmentation_logs_low_explained_variance(spark, caplog):
    rows = [(size, 0, 20 * size) for size in (1, 2, 3)]
    payments_df = create_small_table(
        spark, rows, "invoices long, failed_invoices long, paid_amount long"
    )
    assert (
        segments.segment_customers(payments_df, segments=3).count() == 3
        and not caplog.text
    )
    corner_points = [
        (n, n * failed, n * paid)
        for n in (1, 9)
        for failed in (0, 1)
        for paid in (0, 9)
    ]
    segments.segment_customers(
        create_small_table(spark, corner_points, payments_df.schema.toDDL()), segments=2
    )
    assert "of the variance" in caplog.text


def test_forecast_outperforms_naive_baseline(spark, large_data):
    backtest_pdf = to_pandas(predictions.mrr_forecast_backtest(spark, large_data))
    errors = (
        backtest_pdf[["forecast_mrr", "baseline_mrr"]]
        .sub(backtest_pdf.actual_mrr, axis=0)
        .abs()
        .sum()
    )
    assert errors.forecast_mrr < 0.3 * errors.baseline_mrr


def test_forecast_covers_all_regions_and_does_not_leak_future_data(
    spark, odd_data, tmp_path
):
    result_df = predictions.mrr_forecast_backtest(spark, odd_data)
    cutoff_month = day("2026-03-01")
    mrr = {
        (row["segment"], row["month"]): row["ending_mrr"]
        for row in run_sql_definition(odd_data, "segment_bridge")
        if row["dimension"] == "region"
    }
    expected = [
        (*key, actual, mrr[key[0], cutoff_month])
        for key, actual in mrr.items()
        if key[1] > cutoff_month
    ]
    assert_rows_equal(
        result_df.where("forecast_mrr BETWEEN 0 AND 1e9").drop("forecast_mrr"), expected
    )

    as_of_df = predictions.mrr_forecast_backtest(
        spark, write_tables_as_of(day("2026-03-31"), tmp_path)
    )
    assert_rows_equal(as_of_df.drop("actual_mrr"), result_df.drop("actual_mrr"))

"""Lifetime value, projections, churn models and customer segments."""

from __future__ import annotations

from dateutil.relativedelta import relativedelta
from pyspark.sql import DataFrame, SparkSession

from revloom.learning import forecast, hazard, lifetimes, risk, segments
from revloom.learning.transitions import PriceMarkovChain
from revloom.operators.billing import payments_by_customer
from revloom.operators.revenue import bridge_by
from revloom.queries.inputs import life_table, priced_versions, revenue_counts
from revloom.sources.dataset import Dataset
from revloom.window import DEFAULT_WINDOW, ReportingWindow


def _fit_price_chain(data: Dataset, window: ReportingWindow) -> PriceMarkovChain:
    return PriceMarkovChain.fit(revenue_counts(data, window, "prev_mrr"), window)


def plan_lifetime_value(
    spark: SparkSession, data_dir: str, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Estimate a customer's discounted revenue until churn at each price level."""
    return _fit_price_chain(Dataset(spark, data_dir), window).lifetime_values()


def mrr_runoff_projection(
    spark: SparkSession, data_dir: str, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Project the 24-month runoff of current paying customers at the observed transition rates."""
    return _fit_price_chain(Dataset(spark, data_dir), window).runoff()


def churn_hazard_model(
    spark: SparkSession, data_dir: str, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Model monthly churn probability by price level, early tenure and company size."""
    columns = ("prev_mrr", "cohort_month", "employee_size_band")
    customer_counts = revenue_counts(Dataset(spark, data_dir), window, *columns)
    return hazard.fit_churn_hazard_model(hazard.hazard_counts(customer_counts))


def time_to_churn_model(
    spark: SparkSession, data_dir: str, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Fit a Weibull distribution to the days until cancellation for each starting plan."""
    data = Dataset(spark, data_dir)
    return lifetimes.fit_time_to_churn_model(life_table(data, window), data.plans)


def churn_risk_scores(
    spark: SparkSession, data_dir: str, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Score each active customer's risk of cancelling within 180 days, with the actual outcome.

    The model trains on a snapshot from 12 months before the as-of date and scores one from six
    months before it, so both sets of labels are complete and the training labels precede the
    scoring date.
    """
    data = Dataset(spark, data_dir)
    tables = (data.customers, priced_versions(data), data.events, data.invoices)
    training, scoring = (
        risk.customers_at_risk(
            *tables, window.as_of - relativedelta(months=months_back)
        )
        for months_back in (12, 6)
    )
    return risk.score_churn_risk(training, scoring)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign billed customers to five segments by billing volume, invoice value and failed payments."""
    data = Dataset(spark, data_dir)
    payments = payments_by_customer(data.invoices, data.subscriptions).drop(
        "last_paid_date"
    )
    return segments.segment_customers(
        payments.join(data.customers, "customer_id", "left_semi")
    )


def mrr_forecast_backtest(
    spark: SparkSession, data_dir: str, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Backtest each region's MRR forecast against actuals for the window's last six months."""
    customer_counts = revenue_counts(
        Dataset(spark, data_dir), window, "prev_mrr", "region"
    )
    return forecast.backtest(bridge_by(customer_counts, ["region"]), "region", window)

"""Near-term churn risk scoring for active customers, trained on an earlier snapshot's outcomes."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revloom.functions.dates import live_on, is_loaded_before
from revloom.functions.measures import coalesce_zero, sum_or_zero
from revloom.learning.convergence import fit_until_converged
from revloom.operators.billing import has_status
from revloom.operators.customers import SEGMENT_COLUMNS, with_first_cancel
from revloom.operators.staging import latest_deliveries
from revloom.sources.storage import pin

# Churn is highest in a customer's first months and stabilises after about this many days.
_SETTLING_DAYS = 120
# Smooth short payment histories with a prior of this many invoices at the baseline failure rate.
_PRIOR_INVOICES, _USUAL_FAILURE_RATE = 10, 0.05
# L2 penalty relative to the summed loss, so its effect shrinks as the training set grows.
_REGULARIZATION_STRENGTH = 10.0


def _aggregate_payment_history(invoices: DataFrame, as_of: date) -> DataFrame:
    known_invoices = invoices.filter(
        is_loaded_before(as_of) & (F.col("invoice_date") <= as_of)
    )
    return (
        latest_deliveries(
            known_invoices, "invoice_id", "subscription_id", has_status("failed")
        )
        .groupBy("subscription_id")
        .agg(F.count("*").alias("invoices"), F.count_if("failed").alias("failures"))
    )


def _build_features() -> dict[str, Column]:
    """Build the feature expressions, keyed by name.

    Price and company size are both numeric and categorical, so rare levels share the overall trend.
    """
    categorical_cols = [*SEGMENT_COLUMNS, "price"]
    employees = F.regexp_extract("employee_size_band", "[0-9]{1,9}", 0).try_cast(
        "double"
    )
    smoothed_failures = F.col("failures") + _PRIOR_INVOICES * _USUAL_FAILURE_RATE
    failure_rate = smoothed_failures / (F.col("invoices") + _PRIOR_INVOICES)
    return {
        **{
            name: F.coalesce(F.col(name).cast("string"), F.lit("<null>"))
            for name in categorical_cols
        },
        "log_price": F.log1p(coalesce_zero("price") / 10),
        "log_employees": F.log1p(coalesce_zero(employees)),
        "months_to_settle": F.greatest(_SETTLING_DAYS - F.col("age_days"), F.lit(0))
        / 30,
        "failure_multiple": failure_rate / _USUAL_FAILURE_RATE,
    }


def customers_at_risk(
    customers: DataFrame,
    history: DataFrame,
    events: DataFrame,
    invoices: DataFrame,
    as_of: date,
    horizon_days: int = 180,
) -> DataFrame:
    """Return features and the ``churned`` label for active, uncancelled customers on ``as_of``.

    Features are point-in-time: they use only data dated and loaded by ``as_of``. A version's end
    date is used only to check whether it had expired. Its status and current flag are ignored to
    avoid target leakage.
    """
    is_active = live_on(as_of)
    customer_stats = (
        history.filter(F.col("valid_from") <= as_of)
        .join(_aggregate_payment_history(invoices, as_of), "subscription_id", "left")
        .groupBy("customer_id")
        .agg(
            F.bool_or(is_active).alias("is_live"),
            F.max(F.when(is_active, F.col("monthly_price"))).alias("price"),
            F.datediff(F.lit(as_of), F.min("valid_from")).alias("age_days"),
            *[sum_or_zero(name).alias(name) for name in ("invoices", "failures")],
        )
    )
    active_customers = customers.join(customer_stats.filter("is_live"), "customer_id")
    with_cancel_dates = with_first_cancel(active_customers, events, history)
    days_to_cancel = F.datediff("first_cancel_date", F.lit(as_of))
    return with_cancel_dates.filter(
        days_to_cancel.isNull() | (days_to_cancel > 0)
    ).select(
        "customer_id",
        (days_to_cancel <= horizon_days).eqNullSafe(True).alias("churned"),
        *[value.alias(name) for name, value in _build_features().items()],
    )


def score_churn_risk(train_df: DataFrame, scoring_df: DataFrame) -> DataFrame:
    """Fit a logistic regression on ``train_df`` and predict ``risk`` for ``scoring_df``.

    Categorical features are hashed, so null and unseen values need no vocabulary or extra pass.
    """
    labelled_df = pin(train_df.withColumn("label", F.col("churned").cast("double")))
    row_count, churn_rate = labelled_df.agg(F.count("*"), F.avg("label")).first()
    if churn_rate in (None, 0.0, 1.0):
        return scoring_df.select(
            "customer_id", "churned", F.lit(churn_rate or 0.0).alias("risk")
        )
    hasher = FeatureHasher(
        inputCols=list(_build_features()), outputCol="features", numFeatures=2**13
    )
    estimator = LogisticRegression(
        regParam=_REGULARIZATION_STRENGTH / row_count, standardization=False
    )
    model = fit_until_converged(estimator, hasher.transform(labelled_df))
    risk = vector_to_array(F.col("probability"))[1].alias("risk")
    return model.transform(hasher.transform(scoring_df)).select(
        "customer_id", "churned", risk
    )

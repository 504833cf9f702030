"""Logistic model of monthly churn probability by price level, early tenure and company size.

All features are categorical, so the counts per combination are sufficient statistics. Spark
aggregates customer-months into those counts in one pass, so training never rescans the source data.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revloom.functions.dates import calendar_months_between
from revloom.functions.measures import sum_or_zero
from revloom.learning.convergence import fit_until_converged
from revloom.sources.storage import pin

FEATURES = ("prev_mrr", "early", "employee_size_band")


def hazard_counts(customer_counts: DataFrame, early_months: int = 3) -> DataFrame:
    """Count customer-months with opening MRR, and those that churned, per feature combination.

    The input must include ``mrr``, ``prev_mrr``, ``cohort_month`` and ``employee_size_band``.
    """
    is_early = (
        calendar_months_between("cohort_month", "month_start") <= early_months
    ).eqNullSafe(True)
    return (
        customer_counts.filter(F.col("prev_mrr") > 0)
        .withColumn("early", is_early)
        .groupBy(*FEATURES)
        .agg(
            sum_or_zero("customers").alias("observations"),
            sum_or_zero("customers", F.col("mrr") == 0).alias("churned"),
        )
    )


def _separated_rate(feature: str) -> Column:
    """Return 0 or 1 for a category that never or always churns, and null otherwise.

    These categories are perfectly separated, so their coefficients have no finite estimate.
    """
    by_category = Window.partitionBy(feature)
    churned, observations = (
        F.sum(name).over(by_category) for name in ("churned", "observations")
    )
    return F.when(churned == 0, 0.0).when(churned == observations, 1.0)


def fit_churn_hazard_model(counts: DataFrame) -> DataFrame:
    """Fit an unpenalised additive logistic model to :func:`hazard_counts` and add ``fitted_rate``.

    Perfectly separated combinations have a known rate of 0 or 1. They carry no information about
    the other combinations and are excluded from training.
    """
    cells = pin(
        counts.withColumn("fitted_rate", F.coalesce(*map(_separated_rate, FEATURES)))
    )
    if cells.filter(F.isnull("fitted_rate")).isEmpty():
        return cells
    string_cols, index_cols, onehot_cols = (
        [f"{name}_{stage}" for name in FEATURES] for stage in range(3)
    )
    stringified = cells.withColumns(
        {
            string_col: F.to_json(F.struct(name))
            for name, string_col in zip(FEATURES, string_cols)
        }
    )
    stages = [
        StringIndexer(inputCols=string_cols, outputCols=index_cols),
        OneHotEncoder(
            inputCols=index_cols, outputCols=onehot_cols, handleInvalid="keep"
        ),
        VectorAssembler(inputCols=onehot_cols, outputCol="features"),
    ]
    encoded = Pipeline(stages=stages).fit(stringified).transform(stringified)
    outcomes = F.posexplode(
        F.array(F.col("observations") - F.col("churned"), "churned")
    )
    train_df = encoded.filter(F.isnull("fitted_rate")).select(
        "*", outcomes.alias("label", "weight")
    )
    estimator = LogisticRegression(family="binomial", weightCol="weight", tol=1e-12)
    scored = fit_until_converged(estimator, train_df).transform(encoded)
    rate = F.coalesce("fitted_rate", vector_to_array(F.col("probability"))[1])
    return scored.select(*counts.columns, rate.alias("fitted_rate"))

"""Weibull survival models per starting plan, fitted by maximum likelihood with right-censoring."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revloom.operators.skew import join_dimension

# Search for the shape between e**-16 and e**16, bisecting to the limit of double precision.
_LOG_SHAPE_RANGE = 16.0
_BISECTION_STEPS = 56


def _weighted_exposure(
    shape: Column, weight_fn: Callable[[Column], Column | int] = lambda _: 1
) -> Column:
    """Sum ``weight_fn(ln t) * t ** shape`` over customers, where t is tenure / maximum tenure."""

    def accumulate(acc: Column, entry: Column) -> Column:
        log_t = entry["log_tenure"]
        return acc + entry["customers"] * F.exp(shape * log_t) * weight_fn(log_t)

    return F.aggregate("days", F.lit(0.0), accumulate)


def _estimate_shape() -> Column:
    """Estimate the shape by bisection on the profile log-likelihood's decreasing derivative."""

    def bisect(log_shape: Column, step: Column) -> Column:
        shape = F.exp(log_shape)
        weighted_mean_log_t = _weighted_exposure(
            shape, lambda log_t: log_t
        ) / _weighted_exposure(shape)
        slope = (
            1 / shape
            + F.try_divide("log_tenure_of_cancels", "cancels")
            - weighted_mean_log_t
        )
        return log_shape + F.signum(slope) * _LOG_SHAPE_RANGE / F.pow(2.0, step)

    steps = F.sequence(F.lit(1), F.lit(_BISECTION_STEPS))
    return F.exp(F.aggregate(steps, F.lit(0.0), bisect))


def fit_time_to_churn_model(
    life_table: DataFrame, plans: DataFrame, min_tenures: int = 10
) -> DataFrame:
    """Fit ``shape`` and ``scale_days`` for each known plan in a life table.

    A shape below 1 means the churn hazard decreases with tenure. Plans with fewer than
    ``min_tenures`` distinct cancellation tenures get null parameters. The life table has one row per
    plan and day, so each plan is aggregated into one row and fitted with a native Spark expression.
    """
    valid_df = join_dimension(
        life_table.filter(F.col("tenure_days") > 0), plans, "plan_id", "left_semi"
    )
    max_tenure = F.max("tenure_days").over(Window.partitionBy("plan_id"))
    cancels = F.col("cancels")
    by_plan = (
        valid_df.withColumn("log_tenure", F.log(F.col("tenure_days") / max_tenure))
        .groupBy("plan_id")
        .agg(
            F.collect_list(F.struct("log_tenure", "customers")).alias("days"),
            F.max("tenure_days").alias("longest"),
            F.sum("customers").alias("customers"),
            F.sum(cancels).alias("cancels"),
            F.count_if(cancels > 0).alias("cancel_tenures"),
            F.sum(cancels * F.col("log_tenure")).alias("log_tenure_of_cancels"),
        )
        .withColumn(
            "shape", F.when(F.col("cancel_tenures") >= min_tenures, _estimate_shape())
        )
    )
    shape = F.col("shape")
    scale = F.col("longest") * F.pow(
        F.try_divide(_weighted_exposure(shape), cancels), 1 / shape
    )
    return by_plan.select(
        "plan_id", "customers", "cancels", "shape", scale.alias("scale_days")
    )

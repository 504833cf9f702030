"""Forecast MRR by rolling the bridge forward: MRR retained from the previous month plus new MRR."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revloom.functions.measures import coalesce_zero, sum_or_zero
from revloom.operators.tables import union_all
from revloom.sources.storage import pin
from revloom.window import ReportingWindow, shift_month


def forecast_mrr(
    bridge: DataFrame, group_col: str, train_window: ReportingWindow, months: int
) -> DataFrame:
    """Forecast MRR per ``group_col`` for the given number of months after ``train_window``.

    Each group's monthly net retention rate and average new MRR come from its last twelve months.
    Seasonality of new MRR is pooled across all groups because small groups are too noisy.
    """
    month = F.col("month")
    last_month = train_window.last_month
    # Exclude the first month: it counts all existing customers as new, which overstates new MRR.
    after_first_month = month > train_window.first_month
    is_recent = after_first_month & (month > shift_month(last_month, -12))
    in_full_years = month > shift_month(
        last_month, -12 * ((train_window.months - 1) // 12)
    )
    seasonal_total = F.sum(F.when(in_full_years, F.col("new_mrr"))).over(
        Window.partitionBy(F.month(month))
    )

    opening_mrr = F.col("ending_mrr") - F.col("net_new_mrr")
    retained_mrr = F.col("ending_mrr") - F.col("new_mrr")
    seasonal_entries = F.collect_list(
        F.when(is_recent, F.struct(F.month(month), "season"))
    )
    fitted = (
        bridge.filter(train_window.covers("month"))
        .withColumn("season", seasonal_total)
        .groupBy(group_col)
        .agg(
            F.max_by("ending_mrr", month).alias("baseline_mrr"),
            F.try_divide(
                sum_or_zero(retained_mrr, is_recent),
                sum_or_zero(opening_mrr, is_recent),
            ).alias("carried"),
            coalesce_zero(F.avg(F.when(is_recent, F.col("new_mrr")))).alias(
                "usual_new"
            ),
            F.avg(F.when(is_recent, F.col("season"))).alias("usual_season"),
            F.map_from_entries(seasonal_entries).alias("seasons"),
        )
    )

    def roll_forward(mrr: Column, months_ahead: Column) -> Column:
        month_total = F.try_element_at(
            "seasons", F.month(F.add_months(F.lit(last_month), months_ahead))
        )
        seasonal_index = F.coalesce(
            F.try_divide(month_total, F.col("usual_season")), F.lit(1.0)
        )
        return (
            mrr * F.coalesce("carried", F.lit(1.0))
            + F.col("usual_new") * seasonal_index
        )

    steps = F.sequence(F.lit(1), "ahead")
    baseline_mrr = F.col("baseline_mrr").cast("double")
    return fitted.withColumn(
        "ahead", F.explode(F.sequence(F.lit(1), F.lit(months)))
    ).select(
        group_col,
        F.add_months(F.lit(last_month), "ahead").alias("month"),
        "baseline_mrr",
        F.aggregate(steps, baseline_mrr, roll_forward).alias("forecast_mrr"),
    )


def backtest(
    bridge: DataFrame, group_col: str, window: ReportingWindow, months: int = 6
) -> DataFrame:
    """Hold out the window's last ``months`` and return their forecast and actual MRR."""
    bridge = pin(bridge)
    cutoff = shift_month(window.last_month, -months)
    forecast = forecast_mrr(
        bridge, group_col, ReportingWindow(window.first_month, cutoff), months
    )
    actual = bridge.filter(F.col("month") > cutoff).withColumnRenamed(
        "ending_mrr", "actual_mrr"
    )
    measures = ("actual_mrr", "baseline_mrr", "forecast_mrr")
    grouped = union_all([actual, forecast]).groupBy(group_col, "month")
    return grouped.agg(*[F.max(name).alias(name) for name in measures])

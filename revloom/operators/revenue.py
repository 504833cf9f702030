"""Monthly recurring revenue (MRR): the bridge, the snapshot and the metrics derived from them.

MRR is a month-end balance. It is additive across customers, plans and regions, but not months.
A ``monthly_counts`` argument is the weighted customer-month table described in :mod:`.timeline`.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revloom.functions.dates import to_month_index, explode_periods
from revloom.functions.measures import percent, rounded_ratio, sum_or_zero
from revloom.operators import timeline
from revloom.window import ReportingWindow, shift_month

MOVEMENTS = ("new", "expansion", "contraction", "churned")
MOVEMENT_COLUMNS = tuple(f"{name}_mrr" for name in MOVEMENTS)


def classify_movement() -> Column:
    """Classify the change from ``prev_mrr`` to ``mrr``. Reactivated customers count as new."""
    mrr, prev_mrr = F.col("mrr"), F.col("prev_mrr")
    return (
        F.when((prev_mrr == 0) & (mrr > 0), "new")
        .when((prev_mrr > 0) & (mrr > prev_mrr), "expansion")
        .when((mrr > 0) & (mrr < prev_mrr), "contraction")
        .when((mrr == 0) & (prev_mrr > 0), "churned")
        .otherwise("none")
    )


def customer_mrr_changes(runs: DataFrame, window: ReportingWindow) -> DataFrame:
    """Explode revenue ``runs`` into customer-months with MRR, previous MRR and movement type."""
    customer_months = timeline.explode_runs(
        runs.select("customer_id", "start", "stop", "mrr", "prev_mrr"), window
    )
    return customer_months.select(
        "customer_id",
        "month_start",
        "mrr",
        "prev_mrr",
        classify_movement().alias("movement"),
    )


def bridge_by(monthly_counts: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Compute the bridge by month and ``groups`` from counts by ``mrr`` and ``prev_mrr``."""
    customers = F.col("customers")
    movement = F.col("movement")
    mrr_change = (F.col("mrr") - F.col("prev_mrr")) * customers
    classified = monthly_counts.withColumn("movement", classify_movement())
    return classified.groupBy(*groups, F.col("month_start").alias("month")).agg(
        sum_or_zero(F.col("mrr") * customers).alias("ending_mrr"),
        *[
            sum_or_zero(mrr_change, movement == name).alias(f"{name}_mrr")
            for name in MOVEMENTS
        ],
        sum_or_zero(mrr_change).alias("net_new_mrr"),
        sum_or_zero(customers, F.col("mrr") > 0).alias("active_customers"),
        sum_or_zero(customers, F.col("prev_mrr") > 0).alias("starting_customers"),
        sum_or_zero(customers, movement == "churned").alias("churned_customers"),
    )


def mrr_movements(monthly_counts: DataFrame, window: ReportingWindow) -> DataFrame:
    """Compute the MRR bridge: each month's new, expansion, contraction and churned MRR."""
    return bridge_by(timeline.pad_with_month_spine(monthly_counts, window))


def segment_bridge(
    runs: DataFrame, window: ReportingWindow, columns: Sequence[str]
) -> DataFrame:
    """Compute the bridge per value of each of the customer ``columns`` in one pass over runs."""
    run_columns = ["start", "stop", "mrr", "prev_mrr"]
    by_segment = runs.unpivot(run_columns, list(columns), "dimension", "segment")
    monthly_counts = timeline.count_customers_by_month(
        by_segment, window, "dimension", "segment", "mrr", "prev_mrr"
    )
    return bridge_by(monthly_counts, ["dimension", "segment"]).select(
        "dimension",
        "segment",
        "month",
        "ending_mrr",
        *MOVEMENT_COLUMNS,
        "active_customers",
    )


def mrr_snapshot(
    monthly_counts: DataFrame, groups: Sequence[str] = ("region",)
) -> DataFrame:
    """Aggregate month-end customers and MRR by plan and ``groups``, including free plans."""
    subscribed = monthly_counts.filter(F.col("plan_name").isNotNull())
    return subscribed.groupBy(
        F.col("month_start").alias("month"), "plan_name", *groups
    ).agg(
        F.sum("customers").alias("customer_count"),
        F.sum(F.col("mrr") * F.col("customers")).alias("total_mrr"),
    )


def mrr_trend_by_plan(snapshot: DataFrame) -> DataFrame:
    """Sum month-end MRR per plan across the snapshot's other dimensions."""
    return snapshot.groupBy("month", "plan_name").agg(
        F.sum("total_mrr").alias("total_mrr")
    )


def revenue_concentration(snapshot: DataFrame) -> DataFrame:
    """Compute each plan's share of customers and MRR per month."""
    share_cols = {"customer_share_pct": "customer_count", "mrr_share_pct": "total_mrr"}
    by_plan = snapshot.groupBy("month", "plan_name").agg(
        *[F.sum(measure).alias(measure) for measure in share_cols.values()]
    )
    month_window = Window.partitionBy("month")
    return by_plan.withColumns(
        {
            name: percent(measure, F.sum(measure).over(month_window))
            for name, measure in share_cols.items()
        }
    )


def plan_migration_matrix(
    monthly_counts: DataFrame, window: ReportingWindow
) -> DataFrame:
    """Aggregate customers and MRR change per plan transition between consecutive month ends."""
    has_plan = F.coalesce("prev_plan_name", "plan_name").isNotNull()
    mrr_change = (F.col("mrr") - F.col("prev_mrr")) * F.col("customers")
    return (
        monthly_counts.filter(has_plan & (F.col("month_start") > window.first_month))
        .groupBy(
            F.col("month_start").alias("month"),
            F.col("prev_plan_name").alias("from_plan"),
            F.col("plan_name").alias("to_plan"),
        )
        .agg(
            F.sum("customers").alias("customers"), F.sum(mrr_change).alias("mrr_change")
        )
    )


def run_rate(bridge: DataFrame) -> DataFrame:
    """Compute the annual run rate and MRR per paying customer for each month."""
    return bridge.select(
        "month",
        "ending_mrr",
        F.col("active_customers").alias("paying_customers"),
        (F.col("ending_mrr") * 12).alias("annual_run_rate"),
        F.try_divide("ending_mrr", "active_customers").alias("mrr_per_customer"),
    )


def mrr_growth(bridge: DataFrame, months: int = 12) -> DataFrame:
    """Compute MRR growth versus ``months`` months earlier. Expects one bridge row per month."""
    month_in_cycle = to_month_index("month") % months
    prior_mrr = F.lag("ending_mrr").over(
        Window.partitionBy(month_in_cycle).orderBy("month")
    )
    with_prior = bridge.select("month", "ending_mrr", prior_mrr.alias("prior_year_mrr"))
    mrr_change = F.col("ending_mrr") - F.col("prior_year_mrr")
    return with_prior.withColumn("growth_pct", percent(mrr_change, "prior_year_mrr"))


def period_bridge(bridge: DataFrame, window: ReportingWindow) -> DataFrame:
    """Roll up the bridge by quarter, year and full window: sum movements, keep the last balance."""
    periods = bridge.select(
        "*", explode_periods("month", ("quarter", "year"), window.first_month)
    )
    by_period = periods.groupBy("grain", "period_start").agg(
        *[F.sum(name).alias(name) for name in MOVEMENT_COLUMNS],
        F.max_by("ending_mrr", "month").alias("ending_mrr"),
    )
    ratio = rounded_ratio("expansion_mrr", -F.col("contraction_mrr"))
    return by_period.withColumn("expansion_ratio", ratio)


def movement_series(bridge: DataFrame) -> DataFrame:
    """Unpivot the bridge to one row per month and movement, for charting."""
    renamed = bridge.withColumnsRenamed(dict(zip(MOVEMENT_COLUMNS, MOVEMENTS)))
    return renamed.unpivot("month", list(MOVEMENTS), "movement", "amount")


def compare_bridges(reported: DataFrame, restated: DataFrame) -> DataFrame:
    """Compare monthly ending MRR and movements. The difference is restated minus reported."""
    measures = ["ending_mrr", *MOVEMENT_COLUMNS]
    reported_long = reported.unpivot("month", measures, "measure", "reported")
    restated_long = restated.unpivot("month", measures, "measure", "restated")
    joined = reported_long.join(restated_long, ["month", "measure"], "full").fillna(0)
    return joined.withColumn("difference", F.col("restated") - F.col("reported"))


def revenue_retention(
    customers: DataFrame, history: DataFrame, window: ReportingWindow, months: int = 12
) -> DataFrame:
    """Compute net and gross MRR retention of each month's paying customers ``months`` later."""
    runs = timeline.look_ahead_runs(customers, history, window, months).filter(
        F.col("mrr") > 0
    )
    monthly_counts = timeline.pad_with_month_spine(
        timeline.count_customers_by_month(runs, window, "mrr", "later_mrr"), window
    )
    weight = F.col("customers")
    by_month = (
        monthly_counts.filter(
            F.col("month_start") <= shift_month(window.last_month, -months)
        )
        .groupBy(F.col("month_start").alias("base_month"))
        .agg(
            sum_or_zero(weight).alias("base_customers"),
            sum_or_zero(weight * F.col("mrr")).alias("base_mrr"),
            sum_or_zero(weight * F.col("later_mrr")).alias("later_mrr"),
            sum_or_zero(weight * F.least("mrr", "later_mrr")).alias("capped_mrr"),
        )
    )
    return by_month.withColumns(
        {
            "net_retention_pct": percent("later_mrr", "base_mrr"),
            "gross_retention_pct": percent("capped_mrr", "base_mrr"),
        }
    )


def daily_mrr(
    customers: DataFrame, history: DataFrame, window: ReportingWindow
) -> DataFrame:
    """Compute MRR, paying customers and day-over-day MRR change for each day of the window.

    Deltas are emitted only for the days on which a customer's MRR changes. They are aggregated to
    one row per day, and that small result is exploded over later days to give cumulative totals.
    """
    padded_window = ReportingWindow(window.start - timedelta(days=1), window.end)
    mrr, prev_mrr = F.col("mrr"), F.col("prev_mrr")
    deltas = timeline.daily_runs(customers, history, padded_window).select(
        "start",
        (mrr - prev_mrr).alias("change"),
        ((mrr > 0).cast("int") - (prev_mrr > 0).cast("int")).alias("joined"),
    )
    seed_row = customers.sparkSession.sql("SELECT 0 AS start")
    return (
        deltas.unionByName(seed_row, allowMissingColumns=True)
        .groupBy("start")
        .agg(
            sum_or_zero("change").alias("change"), sum_or_zero("joined").alias("joined")
        )
        .withColumn("position", F.explode(F.sequence("start", F.lit(window.days))))
        .filter(F.col("position") > 0)
        .groupBy(F.date_add(F.lit(padded_window.start), "position").alias("day"))
        .agg(
            sum_or_zero("change").alias("mrr"),
            sum_or_zero("joined").alias("paying_customers"),
            sum_or_zero("change", F.col("position") == F.col("start")).alias(
                "mrr_change"
            ),
        )
    )

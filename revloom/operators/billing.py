"""Billing and payment metrics. Except in the invoice fact, invoices are deduplicated to the latest.

Where possible, invoices are pre-aggregated per version before joining the version table, so
a reseller's millions of invoices become one row ahead of the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revloom.functions.dates import arrival_timestamp, truncate_to_month
from revloom.functions.measures import percent, sum_or_zero
from revloom.operators.customers import owners
from revloom.operators.skew import join_dimension, get_shuffle_partitions
from revloom.operators.staging import latest_deliveries, with_replacement_time
from revloom.operators.tables import union_all
from revloom.operators.timeline import pad_with_month_spine
from revloom.sources.schemas import INVOICE_STATUSES
from revloom.sources.storage import pin
from revloom.window import ReportingWindow


def has_status(status: str) -> Column:
    """Return a boolean column, aliased to ``status``, that flags invoices with that exact status."""
    return (F.col("status") == status).alias(status)


def fct_invoices(
    invoices: DataFrame,
    history: DataFrame,
    *keep: str,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Enrich every invoice row with month, customer and plan; the last two are null for orphans."""
    version_dim = history.select("subscription_id", "customer_id", "plan_name")
    return join_dimension(
        invoices, version_dim, "subscription_id", skewed_like=skewed_like
    ).select(
        "invoice_id",
        "subscription_id",
        "customer_id",
        "plan_name",
        "invoice_date",
        truncate_to_month("invoice_date").alias("invoice_month"),
        "amount",
        "currency",
        "status",
        *keep,
    )


def billing_summary(invoices: DataFrame) -> DataFrame:
    """Return invoice count, amount and share of the count by status, plus a grand total row."""
    by_status = pin(
        latest_deliveries(invoices, "invoice_id", "status", "amount")
        .groupBy("status")
        .agg(
            F.count("*").alias("invoices"), sum_or_zero("amount").alias("total_amount")
        )
    )
    overall = by_status.agg(
        *[sum_or_zero(name).alias(name) for name in ("invoices", "total_amount")]
    )
    summary = union_all(
        df.select(F.lit(is_total).alias("is_total"), "*")
        for is_total, df in [(False, by_status), (True, overall)]
    )
    return summary.withColumn(
        "share_pct", percent("invoices", overall.select("invoices").scalar())
    )


def payments_by_version(invoices: DataFrame) -> DataFrame:
    """Return invoice count, failure count, amount paid and last payment date per billed version."""
    columns = [
        "subscription_id",
        "invoice_date",
        "amount",
        *map(has_status, ["paid", "failed"]),
    ]
    return (
        latest_deliveries(invoices, "invoice_id", *columns)
        .groupBy("subscription_id")
        .agg(
            F.count("*").alias("invoices"),
            F.count_if("failed").alias("failed_invoices"),
            sum_or_zero("amount", F.col("paid")).alias("paid_amount"),
            F.max(F.when(F.col("paid"), F.col("invoice_date"))).alias("last_paid_date"),
        )
    )


def payment_totals() -> list[Column]:
    """Return aggregate expressions that roll :func:`payments_by_version` up to a coarser grain."""
    return [
        *[
            sum_or_zero(name).alias(name)
            for name in ("invoices", "failed_invoices", "paid_amount")
        ],
        F.max("last_paid_date").alias("last_paid_date"),
    ]


def payments_by_customer(invoices: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Roll :func:`payments_by_version` up to one row per invoiced customer."""
    payments = payments_by_version(invoices).join(
        owners(subscriptions), "subscription_id"
    )
    return payments.groupBy("customer_id").agg(*payment_totals())


def billed_vs_mrr(
    bridge: DataFrame, invoices: DataFrame, window: ReportingWindow
) -> DataFrame:
    """Compare contracted MRR with the amounts invoiced, paid, failed and refunded in each month."""
    status_flags = [has_status(status) for status in INVOICE_STATUSES]
    month = truncate_to_month("invoice_date").alias("month")
    latest_invoices = latest_deliveries(
        invoices, "invoice_id", month, "amount", *status_flags
    )
    combined = latest_invoices.filter(window.covers("month")).unionByName(
        bridge.select("month", "ending_mrr"), allowMissingColumns=True
    )
    by_month = combined.groupBy("month").agg(
        sum_or_zero("ending_mrr").alias("ending_mrr"),
        sum_or_zero("amount").alias("billed_amount"),
        *[
            sum_or_zero("amount", F.col(status)).alias(f"{status}_amount")
            for status in INVOICE_STATUSES
        ],
    )
    return by_month.withColumn(
        "billing_gap", F.col("billed_amount") - F.col("ending_mrr")
    )


def billing_restatement(invoices: DataFrame, window: ReportingWindow) -> DataFrame:
    """Compare each month's billing as of month-end close with its current values.

    A delivery is valid from its arrival until the invoice's next delivery. These validity intervals
    allow all months to be computed in one pass, instead of one pass per closing date.
    """
    deliveries = invoices.select(
        "invoice_id",
        "loaded_at",
        truncate_to_month("invoice_date").alias("month_start"),
        F.when(F.col("status") == "paid", F.col("amount")).alias("paid"),
    )
    intervals = with_replacement_time(deliveries, "invoice_id")
    closed_at = F.add_months("month_start", 1).cast("timestamp_ntz")
    is_latest = F.col("invoice_id").isNotNull() & F.col("replaced_at").isNull()
    is_valid_at_close = (arrival_timestamp() < closed_at) & (
        is_latest | (F.col("replaced_at") >= closed_at)
    )
    by_month = (
        pad_with_month_spine(intervals.filter(window.covers("month_start")), window)
        .groupBy(F.col("month_start").alias("month"))
        .agg(
            F.count_if(is_valid_at_close).alias("closing_invoices"),
            F.count_if(is_latest).alias("final_invoices"),
            sum_or_zero("paid", is_valid_at_close).alias("closing_paid"),
            sum_or_zero("paid", is_latest).alias("final_paid"),
        )
    )
    return by_month.withColumn(
        "paid_restated", F.col("final_paid") - F.col("closing_paid")
    )


def _paid_by_customer_and_year(
    invoices: DataFrame, subscriptions: DataFrame
) -> DataFrame:
    year = F.year("invoice_date").alias("invoice_year")
    columns = ["subscription_id", year, "amount", has_status("paid")]
    return (
        latest_deliveries(invoices, "invoice_id", *columns)
        .filter("paid")
        .groupBy("subscription_id", "invoice_year")
        .agg(F.sum("amount").alias("amount"))
        .join(owners(subscriptions), "subscription_id")
        .groupBy("customer_id", "invoice_year")
        .agg(sum_or_zero("amount").alias("paid_amount"))
    )


def top_paying_customers(
    invoices: DataFrame, subscriptions: DataFrame, customers: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` customers by amount paid per year and region, with their share of its total.

    Customers can be skewed to one region, so each group is ranked and summed in hash shards first.
    Only the top ``top_n`` rows of each shard enter the final ranking.
    """
    payments = _paid_by_customer_and_year(invoices, subscriptions).join(
        customers.select("customer_id", "region"), "customer_id"
    )
    rank_order = [F.desc("paid_amount"), "customer_id"]
    group_window = Window.partitionBy("invoice_year", "region")
    shard_window = Window.partitionBy("invoice_year", "region", "shard")
    top_per_shard = (
        payments.withColumn(
            "shard",
            F.pmod(F.xxhash64("customer_id"), F.lit(get_shuffle_partitions(payments))),
        )
        .withColumns(
            {
                "shard_place": F.row_number().over(shard_window.orderBy(*rank_order)),
                "shard_total": F.sum("paid_amount").over(shard_window),
            }
        )
        .filter(F.col("shard_place") <= top_n)
    )
    group_total = F.sum(F.when(F.col("shard_place") == 1, F.col("shard_total"))).over(
        group_window
    )
    return top_per_shard.select(
        "invoice_year",
        "region",
        F.row_number().over(group_window.orderBy(*rank_order)).alias("place"),
        "customer_id",
        "paid_amount",
        F.try_divide("paid_amount", group_total).alias("share"),
    ).filter(F.col("place") <= top_n)

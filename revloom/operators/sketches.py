"""Approximate aggregates using mergeable sketches, which shuffle a few kilobytes, not every key."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revloom.functions.dates import truncate_to_month, explode_periods
from revloom.functions.measures import coalesce_zero
from revloom.operators.billing import payments_by_customer
from revloom.operators.cohorts import with_cohort
from revloom.operators.customers import owners
from revloom.operators.skew import join_dimension, get_shuffle_partitions

# 2**14 HyperLogLog buckets give a standard error of 0.8%.
_LOG2_BUCKETS = 14
# A frequent-items sketch tracking n items has a count error below this factor * total rows / n.
_FREQUENT_ITEMS_ERROR = 4


def _with_merge_group(df: DataFrame) -> DataFrame:
    """Add ``merge_group`` for a two-stage merge, so no task receives every input split's sketch."""
    return df.withColumn(
        "merge_group", F.spark_partition_id() % min(get_shuffle_partitions(df), 1000)
    )


def billed_customers(invoices: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Estimate distinct billed customers per month, quarter, year and overall.

    Sketches are built once per month and merged for the longer periods.
    """
    customer_lookup = owners(subscriptions).filter(F.col("customer_id").isNotNull())
    invoice_months = invoices.select(
        "subscription_id", truncate_to_month("invoice_date").alias("month")
    )
    merge_aggs = [
        F.sum("row_count").alias("row_count"),
        F.hll_union_agg("sketch").alias("sketch"),
    ]
    periods = (
        _with_merge_group(
            join_dimension(invoice_months, customer_lookup, "subscription_id", "inner")
        )
        .groupBy("month", "merge_group")
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg("customer_id", _LOG2_BUCKETS).alias("sketch"),
        )
        .select("*", explode_periods("month", ("month", "quarter", "year"), None))
        .groupBy("grain", "period_start")
        .agg(*merge_aggs)
    )
    return periods.withColumn("billed_customers", F.hll_sketch_estimate("sketch")).drop(
        "sketch"
    )


def find_heavy_hitters(df: DataFrame, key: str, min_share: float = 0.002) -> DataFrame:
    """Find values of ``key`` in more than ``min_share`` of rows with a non-null key, in one scan.

    There are no false negatives, nothing below ``min_share / 2`` is reported, and the error in
    ``estimated_rows`` is less than ``min_share / 4`` of those rows.
    """
    max_tracked = F.lit(math.ceil(_FREQUENT_ITEMS_ERROR / (min_share / 4)))
    top_k = F.lit(math.ceil(2 / min_share))
    sketch = (
        _with_merge_group(df.select(key).filter(F.col(key).isNotNull()))
        .groupBy("merge_group")
        .agg(
            F.count("*").alias("rows"),
            F.call_function("approx_top_k_accumulate", F.col(key), max_tracked).alias(
                "sketch"
            ),
        )
        .groupBy(F.lit(key).alias("sketched"))
        .agg(
            F.sum("rows").alias("total_rows"),
            F.call_function("approx_top_k_combine", F.col("sketch"), max_tracked).alias(
                "sketch"
            ),
        )
    )
    top_items = F.call_function("approx_top_k_estimate", F.col("sketch"), top_k)
    return sketch.select(
        F.inline(top_items).alias(key, "estimated_rows"), "total_rows"
    ).filter(F.col("estimated_rows") >= 0.75 * min_share * F.col("total_rows"))


def lifetime_paid_quantiles(
    customers: DataFrame,
    subscriptions: DataFrame,
    invoices: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
) -> DataFrame:
    """Estimate percentiles of customer lifetime payments per cohort, within 0.1% rank error."""
    cohort_members = with_cohort(customers.filter(F.col("signup_date").isNotNull()))
    payments = cohort_members.join(
        payments_by_customer(invoices, subscriptions), "customer_id", "left"
    )
    fractions = [percentile / 100 for percentile in percentiles]
    by_cohort = payments.groupBy("cohort_month").agg(
        F.count("*").alias("customers"),
        F.percentile_approx(coalesce_zero("paid_amount"), fractions, 2000).alias(
            "amounts"
        ),
    )
    percentile_amounts = F.explode(
        F.map_from_arrays(F.lit(list(percentiles)), "amounts")
    )
    return by_cohort.select(
        "*", percentile_amounts.alias("percentile", "paid_amount")
    ).select("cohort_month", "percentile", "customers", "paid_amount")

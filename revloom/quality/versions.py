"""SCD Type 2 integrity checks on subscription versions. Each check returns its violations."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revloom.functions.measures import sum_or_zero
from revloom.operators.history import VERSION_ORDER
from revloom.operators.ordering import with_shifted_columns
from revloom.operators.skew import join_dimension, get_shuffle_partitions

_LOG2_BUCKET_DAYS = 6


def _drop_null_customers(subscriptions: DataFrame) -> DataFrame:
    return subscriptions.filter(F.col("customer_id").isNotNull())


def _periods(subscriptions: DataFrame) -> DataFrame:
    """Convert versions to periods with ``start`` and ``stop`` in epoch days.

    ``proper`` flags valid periods (``start < stop``). An invalid (empty or reversed) period can
    overlap only valid ones, which must start before both of its dates.
    """
    start = F.unix_date("valid_from")
    stop = F.unix_date(F.coalesce("valid_to", F.lit(date.max)))
    period_cols = (
        start.alias("start"),
        stop.alias("stop"),
        (start < stop).alias("proper"),
    )
    return _drop_null_customers(subscriptions).select(
        "customer_id", "subscription_id", *period_cols
    )


def _bucket(day: Column | str) -> Column:
    return F.shiftright(day, _LOG2_BUCKET_DAYS)


def check_no_overlap(subscriptions: DataFrame, block_size: int = 1000) -> DataFrame:
    """Return each customer's overlapping version pairs, where each starts before the other ends.

    In an overlapping pair one version starts within the other, so the range join matches a version
    only to those that start in the 64-day buckets it spans. To mitigate skew, a customer's versions
    are also salted into blocks with a target size of ``block_size``, which spreads their pairs
    across tasks. The number of blocks is capped at the shuffle partition count.
    """
    periods = _periods(subscriptions)
    customer_stats = periods.groupBy("customer_id").agg(
        F.count("*").alias("versions"), F.max("start").alias("last_start")
    )
    versions = join_dimension(
        periods, customer_stats.filter(F.col("versions") > 1), "customer_id", "inner"
    )
    num_blocks = F.least(
        F.ceil(F.col("versions") / block_size), F.lit(get_shuffle_partitions(periods))
    )
    buckets = F.sequence(
        _bucket("start"), _bucket(F.least(F.col("stop") - 1, "last_start"))
    )
    version = F.struct("start", "subscription_id", "stop")
    earlier_versions = (
        versions.filter("proper")
        .withColumn("bucket", F.explode(buckets))
        .withColumn("block", F.explode(F.sequence(F.lit(0), num_blocks - 1)))
        .select("customer_id", "bucket", "block", version.alias("earlier"))
    )
    later_versions = versions.select(
        "customer_id",
        _bucket("start").alias("bucket"),
        F.pmod(F.xxhash64("subscription_id"), num_blocks).alias("block"),
        version.alias("later"),
    )
    earlier, later = F.col("earlier"), F.col("later")
    pairs = earlier_versions.join(
        later_versions, ["customer_id", "bucket", "block"]
    ).filter(
        (earlier < later)
        & (later["start"] < earlier["stop"])
        & (earlier["start"] < later["stop"])
    )
    ids = earlier["subscription_id"], later["subscription_id"]
    first = F.least(*ids).alias("first_version")
    second = F.greatest(*ids).alias("second_version")
    return pairs.select("customer_id", first, second)


def _count_valid_period_overlaps(periods: DataFrame) -> DataFrame:
    """Count overlaps between valid periods with a sweep line.

    Periods that start on the same day overlap each other and every earlier period still active.
    """
    endpoints = F.posexplode(F.array("start", "stop")).alias("ending", "day")
    starts = F.col("starts")
    running_window = Window.partitionBy("customer_id").orderBy("day")
    still_active = F.sum(starts - F.col("stops")).over(running_window) - starts
    return (
        periods.filter("proper")
        .select("customer_id", endpoints)
        .groupBy("customer_id", "day")
        .agg(F.sum(1 - F.col("ending")).alias("starts"), F.sum("ending").alias("stops"))
        .select(
            (starts * still_active + F.shiftright(starts * (starts - 1), 1)).alias(
                "failures"
            )
        )
    )


def _count_invalid_period_overlaps(periods: DataFrame) -> DataFrame:
    """Count pairs where a valid period starts before an invalid one stops and stops after it starts.

    One day number is less than another if it has a 0 at the most significant bit where they differ.
    Grouping by that bit position and the prefix above it enforces the first condition, and a
    running sum counts the pairs that also meet the second.
    """
    is_valid = F.col("proper")
    start = F.col("start")
    stop = F.col("stop")
    stop_ranges = (
        periods.filter(~is_valid)
        .groupBy("customer_id")
        .agg(
            (F.min(stop) - 1).alias("base"),
            (F.max(stop) - F.min(stop) + 1).alias("span"),
        )
    )
    offset = F.when(is_valid, start).otherwise(stop) - F.col("base")
    higher_bits = F.call_function("shiftright", F.col("early"), F.col("bit") + 1).alias(
        "prefix"
    )
    sort_day = F.when(is_valid, stop - 1).otherwise(start).alias("late")
    running_window = Window.partitionBy("customer_id", "bit", "prefix").orderBy(
        F.desc("late")
    )
    return (
        join_dimension(periods, stop_ranges, "customer_id", "inner")
        .withColumn("early", F.greatest(F.least(offset, "span"), F.lit(0)))
        .withColumn("bit", F.explode(F.sequence(F.lit(0), F.length(F.bin("span")) - 1)))
        .filter((F.getbit("early", "bit") == 0) == is_valid)
        .groupBy("customer_id", "bit", higher_bits, sort_day)
        .agg(F.count_if(is_valid).alias("outer"), F.count_if(~is_valid).alias("inner"))
        .select(
            (F.col("inner") * F.sum("outer").over(running_window)).alias("failures")
        )
    )


def count_overlaps(subscriptions: DataFrame) -> DataFrame:
    """Return one row with the number of pairs that :func:`check_no_overlap` lists, as ``failures``.

    The count comes from running sums with at most one row per day, so no pairs are materialized.
    """
    periods = _periods(subscriptions)
    counts = _count_valid_period_overlaps(periods).union(
        _count_invalid_period_overlaps(periods)
    )
    return counts.agg(sum_or_zero("failures").alias("failures"))


def check_scd2_contiguous(subscriptions: DataFrame) -> DataFrame:
    """Return versions that do not end on the day the customer's next version starts."""
    lead_cols = {
        "next_subscription_id": "subscription_id",
        "next_valid_from": "valid_from",
    }
    versions = _drop_null_customers(subscriptions).select(
        "customer_id", *VERSION_ORDER, "valid_to"
    )
    end = F.col("valid_to")
    next_start = F.col("next_valid_from")
    issue = (
        F.when(end.isNull(), "left_open")
        .when(end < next_start, "gap")
        .otherwise("overlap")
    )
    return (
        with_shifted_columns(versions, "customer_id", VERSION_ORDER, 1, lead_cols)
        .filter(next_start.isNotNull() & ~end.eqNullSafe(next_start))
        .select(
            "subscription_id",
            "customer_id",
            "valid_to",
            *lead_cols,
            issue.alias("issue"),
        )
    )


def check_scd2_current(subscriptions: DataFrame) -> DataFrame:
    """Return customers whose current flags or last end date contradict their cancellation status."""
    version = F.struct(
        *VERSION_ORDER,
        F.col("status").eqNullSafe("canceled").alias("left"),
        F.isnull("valid_to").alias("open"),
    )
    by_customer = (
        _drop_null_customers(subscriptions)
        .groupBy("customer_id")
        .agg(
            F.max(version).alias("last"), F.count_if("is_current").alias("current_rows")
        )
    )
    is_canceled = F.col("last.left")
    return by_customer.select(
        "customer_id",
        F.col("last.subscription_id").alias("last_subscription_id"),
        "current_rows",
        (F.col("current_rows") != (~is_canceled).cast("long")).alias("count_wrong"),
        (F.col("last.open") == is_canceled).alias("end_wrong"),
    ).filter(F.col("count_wrong") | F.col("end_wrong"))

"""Hot keys are distributed across tasks without changing results, and scans skip unneeded data."""

from __future__ import annotations

import random
from datetime import date, timedelta
from itertools import accumulate, combinations, islice
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from revloom import Dataset
from revloom.operators import skew
from revloom.operators.ordering import with_global_row_number, with_shifted_columns
from revloom.operators.tables import collect_summary, create_small_table
from revloom.quality.versions import check_no_overlap, count_overlaps
from revloom.queries import jobs, models, revenue
from revloom.session import run_concurrently
from revloom.sources.storage import (
    LOCAL_SCRATCH_DIR,
    pin,
    create_scratch_folder,
    temporary_scratch,
)
from tests.books import day
from tests.comparison import assert_matches_sql, assert_rows_equal

NUM_ROWS = 24_000


@pytest.fixture(scope="module")
def wide(spark):
    """Return a session with broadcast joins and adaptive query execution disabled."""
    session = spark.newSession()
    settings = {
        skew.SMALL_TABLE_BYTES_CONF: 0,
        skew.HOT_KEY_ROWS_CONF: 500,
        "spark.sql.adaptive.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": 24,
    }
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


@pytest.fixture(scope="module")
def facts(wide):
    """Return a skewed fact table: 1/3 key 0, 1/3 null keys and 1/3 evenly distributed keys."""
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, 0).when(row_id % 3 == 1, row_id % 1000)
    return wide.range(NUM_ROWS, numPartitions=24).withColumn("key", key)


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def max_partition_share(df) -> float:
    partition_counts = (
        df.withColumn("task", F.spark_partition_id()).groupBy("task").count()
    )
    sizes = [size for _, size in partition_counts.collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_distributes_hot_and_null_keys(wide, facts, how):
    dimension = wide.range(900).selectExpr("CAST(id AS int) AS key", "'x' AS tag")
    unsalted = facts.join(dimension, "key", how)
    salted = skew.join_dimension(facts, dimension, "key", how)
    assert_rows_equal(salted, unsalted)
    assert max_partition_share(unsalted) > 0.3
    assert max_partition_share(salted) < 0.2


def test_dimension_is_broadcast_only_within_size_limit(spark, crowded, odd_data):
    assert "BroadcastHashJoin" in get_physical_plan(
        models.fct_invoices(spark, odd_data)
    )
    assert "Broadcast" not in get_physical_plan(models.fct_invoices(crowded, odd_data))


def test_shuffled_hash_join_is_used_only_for_small_dimension_partitions(
    spark, odd_data
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(skew.HOT_KEY_ROWS_CONF, 100)
    data = Dataset(session, odd_data)
    versions = data.subscriptions.drop("status")
    for divisor, strategy in [(2, "ShuffledHashJoin"), (8, "SortMergeJoin")]:
        session.conf.set(
            skew.SMALL_TABLE_BYTES_CONF, skew.estimate_input_bytes(versions) // divisor
        )
        joined = skew.join_dimension(data.invoices, versions, "subscription_id")
        assert strategy in get_physical_plan(joined) and "salt" in get_physical_plan(
            joined
        )
        assert_rows_equal(
            joined, data.invoices.join(versions, "subscription_id", "left")
        )


@pytest.mark.parametrize("step", [-1, 1])
def test_lag_and_lead_are_parallelized_within_hot_key(facts, step):
    shifted = with_shifted_columns(facts, "key", ["id"], step, {"beside": "id"})
    window = Window.partitionBy("key").orderBy("id")
    assert_rows_equal(
        shifted, facts.withColumn("beside", F.lead("id", step).over(window))
    )
    assert max_partition_share(shifted) < 0.2


def test_row_numbers_and_running_totals_continue_across_range_partitions(facts):
    result = with_global_row_number(
        facts, [F.asc_nulls_last("key"), "id"], "place", {"earlier": "id"}
    )
    sorted_rows = sorted(
        facts.collect(), key=lambda row: (row.key is None, row.key, row.id)
    )
    prefix_sums = accumulate((row.id for row in sorted_rows), initial=0)
    expected = [
        (*row, row_num, next(prefix_sums))
        for row_num, row in enumerate(sorted_rows, start=1)
    ]
    assert_rows_equal(result, expected)


def test_results_are_unchanged_after_losing_shuffle_output_mid_read(wide, facts):
    dimension = (
        wide.range(900).withColumn("key", F.col("id")).withColumnRenamed("id", "tag")
    )
    repartitioned = facts.repartition("id")
    for result in (
        skew.join_dimension(repartitioned, dimension, "key"),
        with_shifted_columns(repartitioned, "key", ["id"], 1, {"beside": "id"}),
    ):
        expected = result.collect()
        row_iterator = result.toLocalIterator()
        first_half = list(islice(row_iterator, len(expected) // 2))
        spark_env = wide.sparkContext._jsc.sc().env()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        assert_rows_equal([*first_half, *row_iterator], expected)


def test_replicate_rows_distributes_large_counts_across_partitions(wide):
    copy_counts = wide.range(2).withColumn("copies", F.col("id") * NUM_ROWS + 1)
    replicated = skew.replicate_rows(copy_counts, "copies")
    assert_rows_equal(replicated.groupBy("id").count(), copy_counts)
    assert max_partition_share(replicated) < 0.2


def test_overlaps_are_independent_of_block_size(spark, odd_data):
    pairs = check_no_overlap(Dataset(spark, odd_data).subscriptions, block_size=1)
    assert_matches_sql(pairs, odd_data, "check_no_overlap")


def test_counts_billions_of_overlaps_without_materializing_pairs(spark):
    num_rows = 100_000
    versions = spark.range(num_rows).select(
        F.col("id").cast("string").alias("subscription_id"),
        F.lit("C1").alias("customer_id"),
        F.date_add(F.lit(day("2024-01-01")), (F.col("id") % 20).cast("int")).alias(
            "valid_from"
        ),
        F.lit(None).cast("date").alias("valid_to"),
    )
    assert count_overlaps(versions).first().failures == num_rows * (num_rows - 1) // 2


def test_overlaps_match_brute_force_with_empty_and_reversed_intervals(spark):
    rng, rows = random.Random(3), []
    for i in range(400):
        start = day("1969-06-01") + timedelta(days=rng.randrange(400))
        end = rng.choice(
            [None, *[start + timedelta(days=n) for n in (-90, -1, 0, 1, 64, 200)]]
        )
        rows.append((f"V{i:03d}", rng.choice("AAAB"), start, end))
    schema = (
        "subscription_id string, customer_id string, valid_from date, valid_to date"
    )
    versions = create_small_table(spark, rows, schema)
    expected_pairs = [
        (a[1], a[0], b[0])
        for a, b in combinations(rows, 2)
        if a[1] == b[1] and a[2] < (b[3] or date.max) and b[2] < (a[3] or date.max)
    ]
    assert_rows_equal(check_no_overlap(versions, block_size=50), expected_pairs)
    assert count_overlaps(versions).first().failures == len(expected_pairs)


def make_single_customer_versions(spark, num_rows: int, duration_expr: str):
    """Generate versions that start within a 1,000-day range and last ``duration_expr`` days."""
    return spark.range(num_rows).selectExpr(
        "string(id) AS subscription_id",
        "'C1' AS customer_id",
        "date_from_unix_date(pmod(hash(id), 1000)) AS valid_from",
        f"date_add(valid_from, int({duration_expr})) AS valid_to",
    )


def test_overlap_count_is_exact_for_hot_key_with_reversed_intervals(spark):
    versions = make_single_customer_versions(
        spark, 300_000, "if(id % 20 = 0, -(id % 97), 1 + id % 311)"
    )
    bounds = versions.select(
        F.unix_date("valid_from") + 100, F.unix_date("valid_to") + 100
    ).toArrow()
    starts, ends = (column.to_numpy() for column in bounds.columns)
    histogram = np.zeros((1500, 1500), np.int64)
    np.add.at(histogram, (starts, ends), 1)
    # cumulative_counts[i, j] is the number of versions with start <= i and end >= j.
    cumulative_counts = histogram.cumsum(axis=0)[:, ::-1].cumsum(axis=1)[:, ::-1]
    expected = (
        cumulative_counts[ends - 1, starts + 1].sum() - (starts < ends).sum()
    ) // 2
    assert count_overlaps(versions).first().failures == expected


def test_many_empty_intervals_yield_no_pairs_and_avoid_array_aggregation(spark):
    pairs = check_no_overlap(make_single_customer_versions(spark, 60_000, "-(id % 97)"))
    assert "collect_" not in get_physical_plan(pairs)
    assert pairs.isEmpty()


def test_data_tests_share_scans_of_largest_table(spark, tidy_data):
    scans = (
        jobs.data_test_suite(spark, tidy_data)
        ._jdf.queryExecution()
        .sparkPlan()
        .collectLeaves()
    )
    scan_paths = [
        scans.apply(n).relation().location().rootPaths() for n in range(scans.size())
    ]
    assert (
        1 <= sum("int_customer_months" in paths.toString() for paths in scan_paths) <= 3
    )


def test_invoice_month_filter_uses_data_skipping(spark, sample_data):
    session = spark.newSession()
    session.conf.set("parquet.page.row.count.limit", 200)
    jobs.build_warehouse(session, sample_data)
    invoices = session.table("fct_invoices")
    june_invoices = invoices.filter("invoice_month = DATE '2025-06-01'")
    rows = june_invoices.collect()
    scan = june_invoices._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert (
        0
        < len(rows)
        <= scan.metrics().apply("numOutputRows").value()
        < invoices.count() / 10
    )


def test_month_explode_uses_all_cores(spark, sample_data):
    session = spark.newSession()
    num_cores = min(spark.sparkContext.defaultParallelism, 32)
    session.conf.set("spark.sql.shuffle.partitions", num_cores)
    assert (
        len(pin(models.customer_months(session, sample_data)).inputFiles()) == num_cores
    )


@pytest.mark.parametrize("query", [models.month_end_state, models.customer_months])
def test_months_are_exploded_after_last_shuffle(crowded, odd_data, query):
    post_shuffle, _, pre_shuffle = get_physical_plan(
        query(crowded, odd_data)
    ).partition("Exchange")
    assert (
        "explode(sequence(" in post_shuffle
        and "explode(sequence(start" not in pre_shuffle
    )


def test_mrr_bridge_prunes_unused_columns(spark, sample_data):
    plan = get_physical_plan(revenue.mrr_movements(spark, sample_data))
    assert "ReadSchema: struct<customer_id:string>" in plan
    assert "is_current" not in plan and "Window" not in plan


def test_cancel_filter_is_pushed_down(spark, sample_data):
    assert "EqualTo(event_type,cancel)" in get_physical_plan(
        models.dim_customers(spark, sample_data)
    )


def test_pin_writes_to_shared_checkpoint_dir(spark):
    files = pin(spark.range(3)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(urlparse(checkpoint_dir).path in path for path in files)


def test_temporary_scratch_deletes_only_its_own_checkpoints_on_exit(spark):
    def get_checkpoint_dir(df) -> Path:
        return Path(urlparse(df.inputFiles()[0]).path).parent

    retained_dir = get_checkpoint_dir(pin(spark.range(1)))
    with temporary_scratch():
        temp_dir = get_checkpoint_dir(
            run_concurrently(spark, {"job": lambda: pin(spark.range(1))})["job"]
        )
        assert temp_dir.exists()
    assert retained_dir.exists() and not temp_dir.exists()
    assert get_checkpoint_dir(pin(spark.range(1))).exists()


def test_local_scratch_falls_back_to_env_var_then_warehouse_dir(
    spark, tmp_path, monkeypatch
):
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    settings = {"spark.sql.warehouse.dir": str(tmp_path / "warehouse")}
    session = SimpleNamespace(
        sparkContext=context, conf=settings, _jvm=spark._jvm, _jsc=spark._jsc
    )
    monkeypatch.setenv(LOCAL_SCRATCH_DIR, str(tmp_path / "named"))
    assert Path(create_scratch_folder(session, "trial")).parent.name == "named"
    monkeypatch.delenv(LOCAL_SCRATCH_DIR)
    assert Path(create_scratch_folder(session, "trial")).parent.name == "warehouse"


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(sparkContext=context, conf={}), "trial")


def test_oversized_summary_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="at most 3 things"):
        collect_summary(spark.range(4), 3, "things")

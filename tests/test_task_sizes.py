"""Memory-intensive stages scale their task count with input size so task size stays bounded."""

from __future__ import annotations

from collections.abc import Callable
from uuid import uuid4

import pytest
from pyspark.sql import functions as F

from revloom import Dataset
from revloom.operators import skew
from revloom.operators.ordering import with_global_row_number
from revloom.operators.profiles import profile_columns
from revloom.operators.staging import latest_deliveries
from revloom.operators.task_sizes import checkpoint_in_small_tasks, estimate_num_tasks
from revloom.plans.month_close import MonthlyClose
from revloom.queries import models
from revloom.queries.inputs import priced_versions
from revloom.sources.storage import pin
from revloom.window import DEFAULT_WINDOW
from tests.comparison import assert_rows_equal

NUM_ROWS = 40_000


@pytest.fixture
def narrow(spark):
    """Return a session that defaults to a single shuffle partition."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 1)
    session.conf.set(skew.SMALL_TABLE_BYTES_CONF, 0)
    session.conf.set(skew.TASK_BYTES_CONF, 2**15)
    return session


def max_shuffle_records_per_task(spark, action: Callable[[], object]) -> int:
    context, tag = spark.sparkContext, uuid4().hex
    context.addJobTag(tag)
    try:
        action()
    finally:
        context.removeJobTag(tag)
    jvm_sc = context._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        context.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stage_tasks = [
        jvm_sc.statusStore().taskList(stage, 0, 1000)
        for job in jobs
        for stage in job.stageIds
    ]
    metrics = (
        tasks.apply(n).taskMetrics().get()
        for tasks in stage_tasks
        for n in range(tasks.size())
    )
    return max(task.shuffleReadMetrics().recordsRead() for task in metrics)


def test_distinct_count_is_distributed_across_tasks(narrow):
    ids = pin(
        narrow.range(NUM_ROWS).selectExpr("id", "if(id % 4 = 0, NULL, 'x') AS flag")
    )
    expected = [
        ("ids", "id", NUM_ROWS, 0, NUM_ROWS, "0", str(NUM_ROWS - 1), "0", 1, False),
        (
            "ids",
            "flag",
            NUM_ROWS,
            NUM_ROWS // 4,
            1,
            "x",
            "x",
            "x",
            NUM_ROWS * 3 // 4,
            True,
        ),
    ]
    max_records = max_shuffle_records_per_task(
        narrow, lambda: assert_rows_equal(profile_columns({"ids": ids}), expected)
    )
    assert 0 < max_records < NUM_ROWS / 3


def test_session_conf_is_restored_even_after_failure(narrow):
    narrow.conf.set("spark.sql.files.maxPartitionBytes", "77m")
    ids = pin(narrow.range(NUM_ROWS))
    original_conf = narrow.conf.getAll
    assert estimate_num_tasks(ids) > 1
    assert checkpoint_in_small_tasks(ids).count() == NUM_ROWS
    with pytest.raises(Exception, match="halfway"):
        checkpoint_in_small_tasks(
            ids.filter(F.assert_true(F.col("id") != 5, "halfway").isNull())
        )
    assert narrow.conf.getAll == original_conf


def test_task_estimate_defaults_to_one_for_unknown_input_size(narrow):
    df = narrow.createDataFrame(narrow.sparkContext.parallelize([(1,)]), "id bigint")
    assert estimate_num_tasks(df) == 1


def test_monthly_close_initialization_limits_rows_per_task(
    narrow, sample_data, tmp_path
):
    narrow.conf.set(skew.TASK_ROWS_CONF, 10_000)
    data = Dataset(narrow, sample_data)
    monthly_close = MonthlyClose(
        data.customers, priced_versions(data), str(tmp_path), DEFAULT_WINDOW
    )
    monthly_close.open()
    task_id = F.regexp_extract(F.input_file_name(), r"part-(\d+)", 1)
    rows_per_task = (
        monthly_close.months.read()
        .select(task_id.alias("task"))
        .groupBy("task")
        .count()
    )
    assert max(count for _, count in rows_per_task.collect()) < 12_500
    assert_rows_equal(
        monthly_close.months.read(), models.customer_months(narrow, sample_data)
    )


def test_global_row_numbering_is_distributed_across_tasks(narrow):
    ids = pin(narrow.range(NUM_ROWS))
    expected = [(n, NUM_ROWS - n) for n in range(NUM_ROWS)]
    max_records = max_shuffle_records_per_task(
        narrow,
        lambda: assert_rows_equal(
            with_global_row_number(ids, [F.desc("id")], "seq"), expected
        ),
    )
    assert 0 < max_records < NUM_ROWS / 3


@pytest.mark.parametrize("redelivered", [2, NUM_ROWS // 2])
def test_feed_deduplication_is_distributed_across_tasks(narrow, redelivered):
    feed = pin(
        narrow.range(NUM_ROWS).selectExpr(
            f"if(id < {redelivered}, NULL, id) AS key",
            "string(id) AS status",
            "CAST(timestamp_seconds(id) AS timestamp_ntz) AS loaded_at",
        )
    )
    num_tasks = narrow.sparkContext.defaultParallelism + 4
    narrow.conf.set(skew.TASK_BYTES_CONF, skew.estimate_input_bytes(feed) // num_tasks)
    narrow.conf.set(skew.HOT_KEY_ROWS_CONF, 1000)
    expected = [
        (None, str(redelivered - 1)),
        *[(n, str(n)) for n in range(redelivered, NUM_ROWS)],
    ]
    max_records = max_shuffle_records_per_task(
        narrow,
        lambda: assert_rows_equal(latest_deliveries(feed, "key", "status"), expected),
    )
    assert 0 < max_records < NUM_ROWS / 3

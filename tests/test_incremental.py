"""Test that merges match a full rebuild despite out-of-order, replayed or interrupted batches."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from revloom import Dataset, ReportingWindow
from revloom.operators.tables import create_small_table
from revloom.plans.merges import InvoiceFact, VersionHistory, history_changes
from revloom.plans.month_close import MonthlyClose
from revloom.plans.restatement import RESTATEMENT_COLUMNS, RestatedMrrTables
from revloom.plans.upserts import LatestRecordTable, UpsertTable
from revloom.queries import models, revenue
from revloom.queries.inputs import priced_versions
from revloom.sources.committed import RETAINED_VERSIONS_CONF, TransactionalTable
from revloom.sources.key_ranges import ROWS_PER_FILE_CONF
from revloom.sources.storage import Journal
from tests.books import CLEAN_WINDOW, day
from tests.comparison import assert_matches_sql, assert_rows_equal


def make_out_of_order_batches(df):
    """Split the rows into three batches regardless of arrival order, then replay the first."""
    bucket = F.pmod(F.hash("loaded_at"), F.lit(3))
    return [df.filter(bucket == bucket_id) for bucket_id in (2, 0, 1, 2)]


def test_invoice_upsert_is_order_independent_and_idempotent(spark, odd_data, tmp_path):
    data = Dataset(spark, odd_data)
    for batch_df in make_out_of_order_batches(data.invoices):
        InvoiceFact(spark, str(tmp_path)).upsert(batch_df, priced_versions(data))
    fact = InvoiceFact(spark, str(tmp_path))
    assert_matches_sql(fact.read(), odd_data, "invoice_fact_upsert")
    assert fact.table.stored.commits() == 3


def test_upsert_replaces_rows_with_null_loaded_at(spark, odd_data, tmp_path):
    data = Dataset(spark, odd_data)
    fact = InvoiceFact(spark, str(tmp_path))
    null_loaded_at_df = data.invoices.withColumn(
        "loaded_at", F.lit(None).cast("timestamp_ntz")
    )
    for batch_df in (null_loaded_at_df, null_loaded_at_df, data.invoices):
        fact.upsert(batch_df, priced_versions(data))
    assert_matches_sql(fact.read(), odd_data, "invoice_fact_upsert")


def test_failed_upsert_leaves_last_commit_readable(
    spark, odd_data, tmp_path, monkeypatch
):
    def simulate_cluster_failure(*_):
        raise OSError("no executors left")

    data = Dataset(spark, odd_data)
    fact = InvoiceFact(spark, str(tmp_path))
    fact.upsert(make_out_of_order_batches(data.invoices)[0], priced_versions(data))
    committed_rows = fact.read().collect()
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Journal, "append", simulate_cluster_failure)
        fact.upsert(data.invoices, priced_versions(data))
    assert_rows_equal(fact.read(), committed_rows)
    assert len(fact.table.stored.unused_folders()) == 1
    fact.upsert(data.invoices, priced_versions(data))
    assert_matches_sql(fact.read(), odd_data, "invoice_fact_upsert")


def test_scd2_merge_is_order_independent_and_idempotent(spark, odd_data, tmp_path):
    history = VersionHistory(spark, str(tmp_path))
    for batch_df in make_out_of_order_batches(Dataset(spark, odd_data).plan_changes):
        history.merge(batch_df)
    assert_matches_sql(history.read(), odd_data, "scd2_versions")
    assert history.table.stored.commits() == 3


def test_backdated_changes_update_insert_and_delete_versions(spark, tmp_path):
    jan = day("2024-01-01")
    feb = day("2024-02-01")
    mar = day("2024-03-01")
    schema = "change_id bigint, customer_id string, change_date date, plan_id bigint"
    history = VersionHistory(spark, str(tmp_path))
    initial_changes = [(1, "A", jan, 1), (2, "A", mar, 1), (3, "B", jan, 1)]
    history.merge(create_small_table(spark, initial_changes, schema))
    before_df = history.read()
    history.merge(
        create_small_table(spark, [(4, "A", feb, 2), (5, "B", jan, None)], schema)
    )
    assert_rows_equal(
        history_changes(before_df, history.read()).drop("status", "is_current"),
        [
            ("A", jan, 1, feb, "updated"),
            ("A", feb, 2, mar, "inserted"),
            ("A", mar, 1, None, "inserted"),
            ("B", jan, 1, None, "deleted"),
        ],
    )


def test_compaction_keeps_latest_records(spark, odd_data, tmp_path):
    table = LatestRecordTable(spark, str(tmp_path), "event_id", compact_after=2)
    for batch_id, batch_df in enumerate(
        make_out_of_order_batches(Dataset(spark, odd_data).events)
    ):
        table.upsert(batch_df, lambda df: df, batch_id)
    assert len(table.stored.folders()) == 2 and table.stored.holds(3)
    assert_matches_sql(table.read(), odd_data, "parts/current_events")


def test_compaction_keeps_last_written_row_per_key(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), "id bigint, writer int", ["id"], compact_after=2
    )
    for batch_id in (0, 1, 2, 3, 1):
        table.upsert(
            spark.range(batch_id, batch_id + 2).withColumn("writer", F.lit(batch_id)),
            batch_id,
        )
    assert len(table.stored.folders()) <= 2
    assert_rows_equal(table.read(), [(0, 0), (1, 1), (2, 2), (3, 3), (4, 3)])


def test_single_row_batch_prunes_unrelated_files(
    small_files, sample_data, tmp_path, files_opened
):
    data = Dataset(small_files, sample_data)
    fact = InvoiceFact(small_files, f"{tmp_path}/fact")
    history = VersionHistory(small_files, f"{tmp_path}/history")
    fact.upsert(data.invoices.limit(5000), priced_versions(data))
    history.merge(data.plan_changes)
    files_opened.clear()
    fact.upsert(data.invoices.limit(1), priced_versions(data))
    history.merge(data.plan_changes.orderBy(F.desc("customer_id")).limit(1))
    assert len(files_opened) == 2
    assert all(1 <= opened <= 2 and total > 40 for opened, total in files_opened)


@pytest.mark.parametrize("kind", ["bigint", "string"])
def test_read_keys_finds_all_rows_at_and_between_file_boundaries(spark, tmp_path, kind):
    session = spark.newSession()
    session.conf.set(ROWS_PER_FILE_CONF, 3)
    table = TransactionalTable(session, str(tmp_path), key="id")
    for step in (2, 7):
        table.append(session.range(0, 60, step).select(F.col("id").cast(kind)))
    stored_keys = [row.id for row in table.read().collect()]
    for lookup_ids in ([], [None], [-1, 99], [0, 58], [5, 6, 14, 15, 35], range(60)):
        keys = [str(n) if kind == "string" and n is not None else n for n in lookup_ids]
        matched_df = table.read_keys(
            create_small_table(session, zip(keys), f"id {kind}")
        )
        assert_rows_equal(matched_df, [(key,) for key in stored_keys if key in keys])


def test_writer_applies_retention_limit_only_to_its_own_versions(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(RETAINED_VERSIONS_CONF, 2)
    TransactionalTable(session, str(tmp_path)).replace(session.range(100))
    table = TransactionalTable(session, str(tmp_path))
    snapshots = []
    for row_count in range(6):
        snapshots.append(table.read())
        table.replace(session.range(row_count))
    assert len(table.unused_folders()) == 3
    assert [df.count() for df in (snapshots[0], *snapshots[-2:], table.read())] == [
        100,
        3,
        4,
        5,
    ]


def test_restatements_match_rebuild_despite_reordering_replays_and_failures(
    spark, odd_data, tmp_path, monkeypatch
):
    def simulate_cluster_failure(*_):
        raise OSError("no executors left")

    data = Dataset(spark, odd_data)
    closed_window = ReportingWindow(day("2024-01-01"), day("2025-06-30"))
    mrr_tables = RestatedMrrTables(data.plans, str(tmp_path), closed_window)
    first_df, interrupted_df, third_df, replayed_df = make_out_of_order_batches(
        data.plan_changes
    )
    mrr_tables.apply(first_df)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(mrr_tables.bridge, "replace", simulate_cluster_failure)
        mrr_tables.apply(interrupted_df)
    mrr_tables.apply(third_df)
    batch_customer_ids = {row.customer_id for row in third_df.collect()}
    assert {
        row.customer_id for row in mrr_tables.months.stored.last_written().collect()
    } <= batch_customer_ids
    statement_df = mrr_tables.apply(replayed_df)
    assert mrr_tables.months.stored.commits() == mrr_tables.bridge.commits() == 3
    assert_rows_equal(statement_df.select(*RESTATEMENT_COLUMNS).distinct(), [(0, 0, 0)])
    stored_df = statement_df.drop(*RESTATEMENT_COLUMNS)
    assert_rows_equal(
        stored_df,
        revenue.change_log_bridge(spark, odd_data, closed_window).select(
            stored_df.columns
        ),
    )


def test_reading_table_without_commits_requires_schema(spark, tmp_path):
    assert TransactionalTable(spark, str(tmp_path), "id bigint").read().isEmpty()
    with pytest.raises(FileNotFoundError):
        TransactionalTable(spark, str(tmp_path)).read()


def test_monthly_close_leaves_other_partitions_unchanged(spark, tidy_data, tmp_path):
    def list_other_partition_files():
        return {
            path
            for path in Path(tmp_path).rglob("*.parquet")
            if "2024-06" not in str(path)
        }

    data = Dataset(spark, tidy_data)
    may = day("2024-05-01")
    june = day("2024-06-01")
    opening_window = ReportingWindow(CLEAN_WINDOW.start, day("2024-04-30"))
    versions_df = priced_versions(data)
    monthly_close = MonthlyClose(
        data.customers, versions_df, str(tmp_path), opening_window
    )
    monthly_close.open()
    with pytest.raises(ValueError, match="Close 2024-05 before 2024-06"):
        monthly_close.close(june)
    monthly_close.close(may)
    files_before = list_other_partition_files()

    # A provisional close without C6's version still uses C6's stored May MRR of 99 as its opening balance.
    incomplete_df = versions_df.filter("customer_id <> 'C6'")
    MonthlyClose(data.customers, incomplete_df, str(tmp_path), opening_window).close(
        june
    )
    assert_rows_equal(
        monthly_close.statement([june]), [(june, 7, 157, 0, 0, 0, -99, 58)]
    )

    monthly_close.close(june)
    assert list_other_partition_files() == files_before
    assert_rows_equal(
        monthly_close.bridge.read(),
        revenue.mrr_movements(spark, tidy_data, CLEAN_WINDOW),
    )
    assert_rows_equal(
        monthly_close.months.read(),
        models.customer_months(spark, tidy_data, CLEAN_WINDOW),
    )

"""Streaming results match batch results despite restarts, crashes and out-of-order input."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import StreamingQueryException

from revloom import Dataset
from revloom.queries import streams
from revloom.queries.inputs import priced_versions
from revloom.sources.committed import RETAINED_VERSIONS_CONF
from revloom.sources.storage import Journal, create_scratch_folder
from revloom.streaming.ingest import JsonIngest
from revloom.streaming.totals import DailyBookings, InvoiceQuality
from tests import books
from tests.comparison import assert_matches_sql, assert_rows_equal

DIRTY_TABLES = books.make_dirty_tables(seed=11)
FEEDS = {
    "stream_json_ingest": ["source_files"],
    "stream_event_dedup": ["raw_subscription_events"],
    "stream_billing_by_month": ["raw_invoices"],
    "stream_current_plan": ["plan_changes"],
    "stream_daily_mrr_bookings": ["raw_subscription_events"],
    "stream_signup_first_payment": ["raw_subscription_events", "raw_invoices"],
    "stream_invoice_quality": ["raw_invoices"],
}


@pytest.mark.parametrize("name", FEEDS)
def test_output_is_exactly_once_across_restarts_and_replays(
    spark, tmp_path, monkeypatch, name
):
    static_tables = {
        table: DIRTY_TABLES[table] for table in ("raw_plans", "raw_subscriptions")
    }
    data_dir = books.write_tables(tmp_path / "data", static_tables)
    original_append = Journal.append

    def write_batch(batch_index):
        for feed in FEEDS[name]:
            books.add_file(data_dir, feed, DIRTY_TABLES[feed][batch_index::3])

    def run_stream():
        return getattr(streams, name)(spark, data_dir, out=str(tmp_path / "out"))

    def commit_then_crash(journal, record):
        original_append(journal, record)
        raise OSError("stopped before Spark could note that the batch was done")

    write_batch(0)
    assert_matches_sql(run_stream(), data_dir, name)
    write_batch(1)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Journal, "append", commit_then_crash)
        run_stream()
    write_batch(2)
    assert_matches_sql(run_stream(), data_dir, name)


def test_running_stream_keeps_output_up_to_date(spark, odd_data, tmp_path):
    data = Dataset(spark, odd_data)
    one_file_per_batch = data.stream("raw_invoices", batch_bytes=1)
    job = InvoiceQuality(one_file_per_batch, priced_versions(data), str(tmp_path))
    query = job.start(every="1 second")
    try:
        query.processAllAvailable()
        assert job.totals.commits() == 3
        assert_matches_sql(job.read(), odd_data, "stream_invoice_quality")
    finally:
        query.stop()


@pytest.mark.parametrize(
    "name", ["stream_billing_by_month", "stream_daily_mrr_bookings"]
)
def test_single_row_batch_reads_one_state_file(
    small_files, tmp_path, files_opened, name
):
    data_dir, (feed,) = books.write_tables(tmp_path / "data", DIRTY_TABLES), FEEDS[name]
    getattr(streams, name)(small_files, data_dir, out=str(tmp_path / "out"))
    *payload, loaded_at = DIRTY_TABLES[feed][0]
    books.add_file(data_dir, feed, [(*payload, loaded_at.replace(year=2040))])
    totals = getattr(streams, name)(small_files, data_dir, out=str(tmp_path / "out"))
    assert_matches_sql(totals, data_dir, name)
    ((num_opened, num_stored),) = files_opened
    assert num_opened == 1 and num_stored >= 8


def test_stream_cleans_up_expired_versions_and_scratch_dirs(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(RETAINED_VERSIONS_CONF, 1)
    data = Dataset(
        session, books.write_tables(tmp_path / "data", DIRTY_TABLES, files=5)
    )
    scratch_root = Path(urlparse(create_scratch_folder(session, "marker")).path).parent
    entries_before = set(scratch_root.iterdir())
    events = data.stream("raw_subscription_events", batch_bytes=1)
    job = DailyBookings(events, data.plans, str(tmp_path / "out"))
    assert_matches_sql(job.catch_up(), data.folder, "stream_daily_mrr_bookings")
    assert (job.totals.commits(), len(job.totals.unused_folders())) == (5, 1)
    assert set(scratch_root.iterdir()) == entries_before


def test_stream_handles_edge_case_files_like_batch_load(spark, tmp_path):
    files = books.make_source_file_rows(
        [("invoices", body) for body in books.EDGE_CASE_UPLOADS]
    )
    data = Dataset(
        spark, books.write_tables(tmp_path / "data", {"source_files": files})
    )
    job = JsonIngest(data.stream("source_files"), str(tmp_path / "out"))
    expected = [("rejected", 0), ("rejected", 0), ("loaded", 2), ("loaded", 3)]
    assert_rows_equal(job.catch_up().select("outcome", "row_count"), expected)
    invoices = job.tables["raw_invoices"].read()
    assert_rows_equal(invoices.select("invoice_id", "amount"), books.EDGE_CASE_INVOICES)


def test_ingested_rows_have_source_schema_and_file_id(spark, odd_data, tmp_path):
    data = Dataset(spark, odd_data)
    job = JsonIngest(data.stream("source_files"), str(tmp_path))
    job.catch_up()
    invoices = job.tables["raw_invoices"].read()
    assert invoices.dtypes == [("file_id", "bigint"), *data.invoices.dtypes]
    assert_rows_equal(
        invoices.drop("file_id", "loaded_at"), data.invoices.drop("loaded_at")
    )
    assert job.tables["rejected_files"].read().count() == 7

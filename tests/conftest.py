"""Shared pytest fixtures for Spark sessions and test datasets."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from revloom.operators.skew import HOT_KEY_ROWS_CONF, SMALL_TABLE_BYTES_CONF
from revloom.session import build_session
from revloom.sources.committed import TransactionalTable
from revloom.sources.key_ranges import ROWS_PER_FILE_CONF
from tests import books


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def crowded(spark) -> SparkSession:
    """Return a session that forces the large-table and skew-handling code paths on small data."""
    session = spark.newSession()
    session.conf.set(SMALL_TABLE_BYTES_CONF, 0)
    session.conf.set(HOT_KEY_ROWS_CONF, 5)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


@pytest.fixture(scope="session")
def small_files(spark) -> SparkSession:
    """Return a session that splits even small keyed tables across many files."""
    session = spark.newSession()
    session.conf.set(ROWS_PER_FILE_CONF, 50)
    return session


@pytest.fixture
def files_opened(monkeypatch) -> list[tuple[int, int]]:
    """Record (files scanned, total files) for each ``TransactionalTable.read_keys`` call."""
    file_counts = []
    original_read_keys = TransactionalTable.read_keys

    def read_keys_spy(table, batch):
        df = original_read_keys(table, batch)
        table_files = set(table.read().inputFiles())
        file_counts.append(
            (len(table_files.intersection(df.inputFiles())), len(table_files))
        )
        return df

    monkeypatch.setattr(TransactionalTable, "read_keys", read_keys_spy)
    return file_counts


@pytest.fixture(scope="session")
def sample_data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory) -> str:
    return books.write_tables(
        tmp_path_factory.mktemp("odd"), books.make_dirty_tables(seed=7), files=3
    )


@pytest.fixture(scope="session")
def tidy_data(tmp_path_factory) -> str:
    return books.write_tables(
        tmp_path_factory.mktemp("tidy"), books.make_clean_tables()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    empty_tables = {name: [] for name in books.make_clean_tables()}
    return books.write_tables(tmp_path_factory.mktemp("empty"), empty_tables)

"""The first layer over the raw tables: business columns, and the current state of a feed.

A feed delivers an id again when it is corrected, and sometimes for no reason. The last delivery
to arrive is the id's current state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from revloom.functions.dates import arrival_timestamp
from revloom.operators.ordering import with_shifted_columns
from revloom.operators.task_sizes import aggregate_in_small_tasks
from revloom.sources.schemas import SOURCE_SCHEMAS


def stage_table(raw: DataFrame, table: str) -> DataFrame:
    """Every row of a raw table, with only the business columns of source table ``table``."""
    return raw.select(*SOURCE_SCHEMAS[table].names)


def latest_deliveries(feed: DataFrame, key: str, *columns: Column | str) -> DataFrame:
    """One row per ``key``, with ``columns`` (default: all) of its last row to arrive.

    This is an aggregate, so an id delivered millions of times shrinks before the shuffle. Without
    text columns it runs in a hash table and skips both sorts, so pass a test such as
    ``status == 'paid'`` rather than the text itself where that is all you need.
    """
    rows = feed.select(key, arrival_timestamp(), *(columns or feed.drop(key).columns))
    names = rows.columns[2:]
    if not any(isinstance(rows.schema[name].dataType, StringType) for name in names):
        return rows.groupBy(key).agg(
            *[F.max_by(name, "arrival").alias(name) for name in names]
        )
    latest = F.max_by(F.struct(*names), "arrival").alias("latest")
    return aggregate_in_small_tasks(rows, key, latest).select(key, "latest.*")


def with_replacement_time(feed: DataFrame, key: str) -> DataFrame:
    """Add ``replaced_at``, when the id's next delivery arrived. It is null on one row per id."""
    dated = feed.select("*", arrival_timestamp())
    following = {"replaced_at": "arrival"}
    return with_shifted_columns(
        dated, key, ["arrival"], 1, following, skewed_like=feed
    ).drop("arrival")

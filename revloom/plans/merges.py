"""Incrementally merge late-arriving and corrected rows into stored tables.

Each batch is one atomic commit. Merges are idempotent, and batches may arrive in any order.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revloom.functions.dates import is_loaded_before
from revloom.operators.billing import fct_invoices
from revloom.operators.history import latest_daily_changes, opened_versions
from revloom.operators.tables import union_all
from revloom.plans.upserts import LatestRecordTable, UpsertTable
from revloom.sources.storage import pin, temporary_scratch


def split_by_arrival_date(df: DataFrame, cutoffs: Sequence[date]) -> list[DataFrame]:
    """Split rows by arrival date into batches before, between and after ascending ``cutoffs``."""
    batches = []
    for cutoff in cutoffs:
        batches.append(df.filter(is_loaded_before(cutoff)))
        df = df.filter(~is_loaded_before(cutoff))
    return [*batches, df]


class InvoiceFact:
    """Invoice fact table holding the most recently delivered record for each invoice."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = LatestRecordTable(spark, folder, "invoice_id")

    def read(self) -> DataFrame:
        return self.table.read()

    def upsert(self, invoices: DataFrame, history: DataFrame) -> None:
        """Insert new invoices and update those that have a newer record in ``invoices``."""

        def build_facts(latest_df: DataFrame) -> DataFrame:
            return fct_invoices(latest_df, history, "loaded_at", skewed_like=invoices)

        self.table.upsert(invoices, build_facts)


class VersionHistory:
    """Subscription version history (SCD Type 2) maintained from a plan change log.

    Each customer's last change of the day is stored even if it opens no version, because a
    backdated change can make it relevant later. Versions are soft-deleted by setting
    ``opens_version`` to false.
    """

    _COLUMNS = (
        "customer_id string, valid_from date, change_id bigint, plan_id bigint, valid_to date, "
        "status string, is_current boolean, opens_version boolean"
    )

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = UpsertTable(
            spark, folder, self._COLUMNS, ["customer_id", "valid_from"]
        )

    def read(self) -> DataFrame:
        return opened_versions(self.table.read())

    def merge(self, changes: DataFrame) -> None:
        """Recompute the history of the customers in ``changes`` and upsert the changed rows."""
        with temporary_scratch():
            existing_df = pin(self.table.read(near=changes))
            log_df = union_all(
                [existing_df.withColumnRenamed("valid_from", "change_date"), changes]
            )
            self.table.upsert(latest_daily_changes(log_df).subtract(existing_df))


def history_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two histories, marking each version 'inserted', 'deleted', 'updated' or 'unchanged'."""
    join_keys = ["customer_id", "valid_from"]
    values = F.struct("plan_id", "valid_to", "status", "is_current")
    old, new = F.col("old"), F.col("new")
    action = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "deleted")
        .when(old.eqNullSafe(new), "unchanged")
        .otherwise("updated")
    )
    return (
        before.select(*join_keys, values.alias("old"))
        .join(after.select(*join_keys, values.alias("new")), join_keys, "full")
        .withColumn("shown", F.coalesce(new, old))
        .select(*join_keys, "shown.*", action.alias("action"))
    )

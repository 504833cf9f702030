"""Stateful streaming jobs for subscription data.

Each is a streaming aggregation, so rows for a hot key are partially aggregated before the shuffle.
Every batch is materialized first, even on replay, because Spark commits state as the batch is read.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revloom.functions.measures import coalesce_zero
from revloom.operators.customers import owners
from revloom.operators.history import with_plan
from revloom.operators.skew import join_dimension
from revloom.operators.tables import union_all
from revloom.plans.upserts import UpsertTable
from revloom.sources.committed import TransactionalTable
from revloom.sources.schemas import SOURCE_SCHEMAS
from revloom.sources.storage import pin
from revloom.streaming.job import StreamJob


class DistinctEvents(StreamJob):
    """Appends deduplicated events with their customer ID. A correction counts as a new event."""

    def __init__(
        self, events: DataFrame, subscriptions: DataFrame, folder: str
    ) -> None:
        schema = SOURCE_SCHEMAS["subscription_events"]
        # In a stream, current_timestamp() is the micro-batch timestamp and is stable on replay.
        grouped = events.withColumn("seen", F.current_timestamp()).groupBy(
            *schema.names
        )
        is_new = (F.min("seen") == F.max("seen")).alias("is_new")
        super().__init__(grouped.agg(is_new).filter("is_new").drop("is_new"), folder)
        self._owners = owners(subscriptions)
        schema_ddl = f"{schema.toDDL()}, customer_id string"
        self.table = TransactionalTable(
            events.sparkSession, f"{folder}/events", schema_ddl
        )

    def commit(self, rows: DataFrame, batch_id: int) -> None:
        enriched = join_dimension(pin(rows), self._owners, "subscription_id")
        self.table.append(enriched.select(*rows.columns, "customer_id"), batch_id)

    def read(self) -> DataFrame:
        return self.table.read()


class CurrentPlans(StreamJob):
    """Maintains each customer's plan and MRR on ``as_of``. Plan changes may arrive out of order."""

    def __init__(
        self, changes: DataFrame, plans: DataFrame, folder: str, as_of: date
    ) -> None:
        by_customer = changes.filter(F.col("change_date") <= as_of).groupBy(
            "customer_id"
        )
        latest_change = F.max(F.struct("change_date", "change_id", "plan_id")).alias(
            "deciding"
        )
        super().__init__(
            by_customer.agg(latest_change).select("customer_id", "deciding.*"), folder
        )
        self._plans = plans
        schema_ddl = (
            "customer_id string, change_id bigint, change_date date, plan_id bigint, "
            "status string, mrr bigint"
        )
        self.table = UpsertTable(
            changes.sparkSession, f"{folder}/plans", schema_ddl, ["customer_id"]
        )

    def commit(self, rows: DataFrame, batch_id: int) -> None:
        current_plans = with_plan(pin(rows), self._plans).select(
            "customer_id",
            "change_id",
            "change_date",
            "plan_id",
            F.when(F.isnull("plan_id"), "canceled").otherwise("active").alias("status"),
            coalesce_zero("monthly_price").alias("mrr"),
        )
        self.table.upsert(current_plans, batch_id)

    def read(self) -> DataFrame:
        return self.table.read()


class FirstPayments(StreamJob):
    """Matches each signup to its first payment within ``days``, regardless of arrival order.

    A stream-stream join would keep every invoice row in state indefinitely. Here the state per
    subscription version is two sets, signup dates and payment dates, each with at most one entry
    per calendar day.
    """

    def __init__(
        self, events: DataFrame, invoices: DataFrame, folder: str, days: int = 45
    ) -> None:
        signups = events.filter(F.col("event_type") == "signup").select(
            "subscription_id", "event_date"
        )
        payments = invoices.filter(
            (F.col("status") == "paid") & (F.col("amount") > 0)
        ).select("subscription_id", "invoice_date")
        signup_date = F.col("signup_date")
        dates_in_window = F.filter(
            "paid_days", lambda day: F.datediff(day, signup_date).between(0, days)
        )
        matched = (
            union_all([signups, payments])
            .filter(F.isnotnull("subscription_id"))
            .groupBy("subscription_id")
            .agg(
                F.collect_set("event_date").alias("signup_days"),
                F.collect_set("invoice_date").alias("paid_days"),
            )
            .withColumn("signup_date", F.explode("signup_days"))
            .select(
                "subscription_id",
                signup_date,
                F.array_min(dates_in_window).alias("first_paid_date"),
            )
            .withColumn("days_to_pay", F.datediff("first_paid_date", signup_date))
        )
        super().__init__(matched, folder)
        keys = ["subscription_id", "signup_date"]
        schema_ddl = matched.schema.toDDL()
        self.table = UpsertTable(
            events.sparkSession, f"{folder}/signups", schema_ddl, keys
        )

    def commit(self, rows: DataFrame, batch_id: int) -> None:
        self.table.upsert(pin(rows), batch_id)

    def read(self) -> DataFrame:
        return self.table.read()

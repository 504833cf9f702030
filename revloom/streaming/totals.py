"""Running totals over streams that contain duplicate and corrected records."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from revloom.functions.measures import coalesce_zero
from revloom.operators.billing import fct_invoices
from revloom.operators.skew import join_dimension
from revloom.plans.upserts import LatestRecordTable
from revloom.quality.checks import with_price_issue
from revloom.sources.committed import TransactionalTable
from revloom.sources.schemas import EVENT_TYPES, INVOICE_STATUSES
from revloom.streaming.job import StreamJob


class RunningTotals(StreamJob):
    """Maintains sums of ``measures`` by ``groups`` (DDL). The first measure must be a row count."""

    def __init__(
        self, rows: DataFrame, folder: str, groups: str, measures: Sequence[str]
    ) -> None:
        super().__init__(rows, folder)
        self._groups = StructType.fromDDL(groups).names
        self._measures = measures
        schema_ddl = ", ".join([groups, *[f"{name} bigint" for name in measures]])
        self.totals = TransactionalTable(
            rows.sparkSession, f"{folder}/totals", schema_ddl
        )

    def read(self) -> DataFrame:
        return self.totals.read()

    def _add(self, deltas: DataFrame, batch_id: int) -> None:
        updated_totals = (
            self.totals.read()
            .unionByName(deltas.select(*self._groups, *self._measures))
            .groupBy(*self._groups)
            .agg(*[F.sum(name).alias(name) for name in self._measures])
        )
        self.totals.replace(
            updated_totals.filter(F.col(self._measures[0]) > 0), batch_id
        )


class RestatedTotals(RunningTotals):
    """Running totals that count only the latest record for each ``key``.

    A ledger table stores each key's current contribution. Each batch upserts into the ledger, then
    adds the new entries to the totals and subtracts those they replaced. If the job fails between
    the two writes, the replay reuses the ledger change that was already committed.
    """

    def __init__(
        self,
        rows: DataFrame,
        folder: str,
        key: str,
        groups: str,
        measures: Sequence[str],
    ) -> None:
        super().__init__(rows, folder, groups, measures)
        self._entry = [key, "loaded_at", *self._groups, *measures]
        self.ledger = LatestRecordTable(rows.sparkSession, f"{folder}/ledger", key)

    @abstractmethod
    def _value(self, latest: DataFrame, batch_rows: DataFrame) -> DataFrame:
        """Add group and measure columns to ``latest``, the latest records in ``batch_rows``."""

    def commit(self, rows: DataFrame, batch_id: int) -> None:
        def build_ledger_entries(latest: DataFrame) -> DataFrame:
            return self._value(latest, rows).select(self._entry)

        self.ledger.upsert(rows, build_ledger_entries, batch_id)
        added, replaced = self.ledger.last_change()
        reversals = replaced.withColumns(
            {name: -F.col(name) for name in self._measures}
        )
        self._add(added.unionByName(reversals), batch_id)


class BillingByMonth(RestatedTotals):
    """Invoice counts and amounts by month, plan and status. Corrections replace earlier records."""

    def __init__(self, invoices: DataFrame, history: DataFrame, folder: str) -> None:
        groups = "invoice_month date, plan_name string, status string"
        super().__init__(
            invoices, folder, "invoice_id", groups, ("invoices", "total_amount")
        )
        self._history = history

    def _value(self, latest: DataFrame, batch_rows: DataFrame) -> DataFrame:
        facts = fct_invoices(latest, self._history, "loaded_at", skewed_like=batch_rows)
        invoice_count = F.lit(1).cast("long")
        return facts.withColumns(
            {"invoices": invoice_count, "total_amount": coalesce_zero("amount")}
        )


class DailyBookings(RestatedTotals):
    """MRR change by day and event type. Late or corrected events restate that day's totals."""

    def __init__(self, events: DataFrame, plans: DataFrame, folder: str) -> None:
        groups = "event_date date, event_type string"
        super().__init__(events, folder, "event_id", groups, ("events", "mrr_change"))
        self._plans = plans

    def _value(self, latest: DataFrame, batch_rows: DataFrame) -> DataFrame:
        for prefix in ("old", "new"):
            join_key = f"{prefix}_plan_id"
            price_col = f"{prefix}_price"
            prices = self._plans.select("plan_id", "monthly_price").toDF(
                join_key, price_col
            )
            latest = join_dimension(latest, prices, join_key, skewed_like=batch_rows)
        # Keep unknown event types with zero measures, so they still supersede earlier records.
        event_count = (
            F.col("event_type").isin(*EVENT_TYPES).eqNullSafe(True).cast("long")
        )
        mrr_change = coalesce_zero("new_price") - coalesce_zero("old_price")
        return latest.withColumns(
            {"events": event_count, "mrr_change": event_count * mrr_change}
        )


class InvoiceQuality(RunningTotals):
    """Counts total, late, future-dated, orphaned, invalid-status and mispriced rows by load date."""

    def __init__(
        self,
        invoices: DataFrame,
        history: DataFrame,
        folder: str,
        late_after_days: int = 7,
    ) -> None:
        delay_days = F.datediff("load_day", "invoice_date")
        self._flags = {
            "row_count": F.lit(True),
            "late_rows": delay_days > late_after_days,
            "future_rows": delay_days < 0,
            "orphan_rows": F.col("issue") == "no_version",
            "bad_status_rows": ~F.col("status").isin(*INVOICE_STATUSES),
            "wrong_price_rows": F.col("issue") == "wrong_amount",
        }
        super().__init__(invoices, folder, "load_day date", tuple(self._flags))
        self._history = history

    def commit(self, rows: DataFrame, batch_id: int) -> None:
        checked = with_price_issue(rows, self._history).withColumn(
            "load_day", F.to_date("loaded_at")
        )
        counts = {
            name: flag.eqNullSafe(True).cast("long")
            for name, flag in self._flags.items()
        }
        self._add(checked.withColumns(counts), batch_id)

"""Restate previously reported months for late-arriving and backdated plan changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revloom.functions.measures import coalesce_zero, sum_or_zero
from revloom.operators.history import with_plan
from revloom.operators.revenue import MOVEMENT_COLUMNS, bridge_by
from revloom.operators.tables import union_all
from revloom.operators.timeline import explode_runs, pad_with_month_spine
from revloom.plans.upserts import UpsertTable
from revloom.sources.committed import TransactionalTable
from revloom.sources.storage import temporary_scratch
from revloom.window import ReportingWindow

RESTATEMENT_COLUMNS = ("restated_customers", "mrr_raised", "mrr_lowered")

_GRAIN = ["customer_id", "month_start"]
_MEASURES = ("ending_mrr", *MOVEMENT_COLUMNS)
_CUSTOMER_MONTH_SCHEMA = (
    "customer_id string, month_start date, "
    "change struct<change_date: date, change_id: bigint, plan_id: bigint>, "
    "mrr bigint, prev_mrr bigint, was_mrr bigint, was_prev_mrr bigint, revision int"
)


class RestatedMrrTables:
    """A customer-month table and MRR bridge for ``closed_window``, maintained from a change log.

    Each customer-month stores the effective plan change and its MRR before restatement. A batch
    rewrites rows only for the customers it contains, and the delta is applied to the bridge.
    Batches are idempotent and may arrive in any order. An interrupted batch is completed by the
    next one.
    """

    def __init__(
        self, plans: DataFrame, folder: str, closed_window: ReportingWindow
    ) -> None:
        spark = plans.sparkSession
        measures_ddl = ", ".join(f"{name} bigint" for name in _MEASURES)
        self.months = UpsertTable(
            spark, f"{folder}/customer_months", _CUSTOMER_MONTH_SCHEMA, _GRAIN
        )
        self.bridge = TransactionalTable(
            spark, f"{folder}/bridge", f"month date, {measures_ddl}"
        )
        self._plans = plans
        self._closed = closed_window

    def apply(self, changes: DataFrame) -> DataFrame:
        """Apply a batch of changes and return the stored bridge with monthly restatement totals."""
        self._settle()
        with temporary_scratch():
            self.months.upsert(self._restated(changes))
        restated_df = pad_with_month_spine(self._settle(), self._closed)
        mrr_delta = F.col("mrr") - F.col("was_mrr")
        return (
            union_all(
                [
                    self.bridge.read(),
                    restated_df.withColumnRenamed("month_start", "month"),
                ]
            )
            .groupBy("month")
            .agg(
                *[sum_or_zero(name).alias(name) for name in _MEASURES],
                F.count_if(mrr_delta != 0).alias("restated_customers"),
                sum_or_zero(mrr_delta, mrr_delta > 0).alias("mrr_raised"),
                sum_or_zero(mrr_delta, mrr_delta < 0).alias("mrr_lowered"),
            )
        )

    def _restated(self, changes: DataFrame) -> DataFrame:
        """Return the customer-month rows that differ after applying ``changes``."""
        closed_window = self._closed
        by_customer = Window.partitionBy("customer_id")
        start_index = F.greatest(closed_window.position("change_date"), F.lit(0))
        relevant_df = changes.filter(start_index < closed_window.months)
        incoming_runs_df = (
            relevant_df.groupBy("customer_id", start_index.alias("start"))
            .agg(F.max(F.struct("change_date", "change_id", "plan_id")).alias("change"))
            .withColumn(
                "stop",
                F.lead("start", 1, closed_window.months).over(
                    by_customer.orderBy("start")
                ),
            )
        )
        old_values = {
            f"was_{name}": F.col(name) for name in ("change", "mrr", "prev_mrr")
        }
        existing_df = self.months.read(near=relevant_df).withColumns(old_values)
        merged_df = (
            union_all([explode_runs(incoming_runs_df, closed_window), existing_df])
            .groupBy(*_GRAIN)
            .agg(*[F.max(name).alias(name) for name in ("change", *old_values)])
        )
        is_unchanged = F.equal_null("change", "was_change") & F.equal_null(
            "prev_mrr", "was_prev_mrr"
        )
        return (
            with_plan(
                merged_df.withColumn("plan_id", F.col("change.plan_id")), self._plans
            )
            .withColumn("mrr", coalesce_zero("monthly_price"))
            .withColumn(
                "prev_mrr", F.lag("mrr", 1, 0).over(by_customer.orderBy("month_start"))
            )
            .filter(~is_unchanged)
            .select(*_GRAIN, "change", "mrr", "prev_mrr", "was_mrr", "was_prev_mrr")
            .fillna(0)
            .withColumn("revision", F.lit(self.bridge.commits()))
        )

    def _settle(self) -> DataFrame:
        """Apply pending customer-month deltas to the bridge and return the applied rows."""
        pending_df = self.months.stored.last_written().filter(
            F.col("revision") == self.bridge.commits()
        )
        if not pending_df.isEmpty():
            additions_df = pending_df.select(
                "month_start", "mrr", "prev_mrr", F.lit(1).alias("customers")
            )
            reversals_df = pending_df.select(
                "month_start", "was_mrr", "was_prev_mrr", F.lit(-1)
            )
            combined_df = union_all(
                [self.bridge.read(), bridge_by(additions_df.union(reversals_df))]
            )
            sums = [F.sum(name).alias(name) for name in _MEASURES]
            self.bridge.replace(combined_df.groupBy("month").agg(*sums))
        return pending_df

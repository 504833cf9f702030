"""Incrementally build the customer-month table and MRR bridge, one month at a time."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revloom.operators import panel, revenue, timeline
from revloom.operators.skew import TASK_ROWS_CONF, get_conf
from revloom.session import run_concurrently
from revloom.sources.storage import is_folder
from revloom.window import ReportingWindow, shift_month


class MonthlyTable:
    """A Parquet table with the schema of ``template_df``, partitioned by ``month_column``."""

    def __init__(self, template_df: DataFrame, path: str, month_column: str) -> None:
        self._spark = template_df.sparkSession
        self._schema = template_df.schema
        self._path, self._column = path, month_column

    def _folder(self, month: date) -> str:
        return f"{self._path}/{self._column}={month}"

    def has(self, month: date) -> bool:
        return is_folder(self._spark, self._folder(month))

    def read(self, months: Sequence[date] | None = None) -> DataFrame:
        """Read the whole table, or only the ``months`` partitions without listing the others."""
        paths = (
            [self._path]
            if months is None
            else map(self._folder, filter(self.has, months))
        )
        reader = self._spark.read.schema(self._schema).option("basePath", self._path)
        return reader.parquet(*paths).select(*self._schema.names)

    def write(self, df: DataFrame, keep_other_months: bool) -> None:
        mode = "dynamic" if keep_other_months else "static"
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", mode)
        writer.partitionBy(self._column).parquet(self._path)


class MonthlyClose:
    """Maintain the customer-month table and MRR bridge under ``folder``.

    Both are built from the current ``customers`` and priced ``history``, starting with a backfill
    of ``opening_window``. Each close reads one previously stored month and writes one, so its
    cost does not grow with the number of closed months.
    """

    def __init__(
        self,
        customers: DataFrame,
        history: DataFrame,
        folder: str,
        opening_window: ReportingWindow,
    ) -> None:
        self._customers = customers
        self._history = history
        self._opening = opening_window
        runs_df = timeline.revenue_runs(customers, history, opening_window)
        counts_df = timeline.count_customers_by_month(
            runs_df, opening_window, "mrr", "prev_mrr"
        )
        customer_months_df = panel.customer_months(customers, history, opening_window)
        self._opening_bridge = revenue.mrr_movements(counts_df, opening_window)
        self.months = MonthlyTable(
            customer_months_df, f"{folder}/customer_months", "month_start"
        )
        self.bridge = MonthlyTable(self._opening_bridge, f"{folder}/bridge", "month")

    def _opening_tasks(self) -> int | None:
        """Return the number of tasks for writing the opening period, or None if one is enough.

        Each task sorts its output by month before writing, and outputs far more rows than it reads.
        """
        row_count = self._customers.count() * self._opening.months
        num_tasks = ceil(row_count / get_conf(self._customers, TASK_ROWS_CONF))
        parallelism = self._customers.sparkSession.sparkContext.defaultParallelism
        return max(num_tasks, parallelism) if num_tasks > 1 else None

    def open(self) -> None:
        """Initialize both tables with the opening period, overwriting any existing data."""
        num_tasks = self._opening_tasks()
        opening_df = panel.customer_months(
            self._customers, self._history, self._opening, num_tasks
        )
        write_jobs = {
            "months": partial(self.months.write, opening_df, keep_other_months=False),
            "bridge": partial(
                self.bridge.write, self._opening_bridge, keep_other_months=False
            ),
        }
        run_concurrently(self._customers.sparkSession, write_jobs)

    def close(self, month: date) -> None:
        """Add or overwrite ``month``, using the previous month's stored MRR as opening balances.

        Later months are not restated; close them again in order if this month's figures change.
        """
        month, prev_month = shift_month(month, 0), shift_month(month, -1)
        has_balances = self.months.has(prev_month) or self._customers.isEmpty()
        if not (has_balances and self.bridge.has(prev_month)):
            raise ValueError(f"Close {prev_month:%Y-%m} before {month:%Y-%m}")
        window = ReportingWindow(month, month)
        closing_df = panel.single_month(self._customers, self._history, month)
        self.months.write(closing_df, keep_other_months=True)
        customer_mrr_df = (
            self.months.read([prev_month, month])
            .filter(F.col("mrr") > 0)
            .groupBy("customer_id")
            .agg(
                F.max(F.when(F.col("month_start") == month, F.col("mrr"))).alias("mrr"),
                F.max(F.when(F.col("month_start") == prev_month, F.col("mrr"))).alias(
                    "prev_mrr"
                ),
            )
            .fillna(0)
            .withColumns(
                {"month_start": F.lit(month), "customers": F.lit(1).cast("long")}
            )
        )
        self.bridge.write(
            revenue.mrr_movements(customer_mrr_df, window), keep_other_months=True
        )

    def statement(self, months: Sequence[date]) -> DataFrame:
        """Return the opening-to-ending MRR bridge and customer-month row counts for ``months``."""
        counts_df = (
            self.months.read(months)
            .groupBy(F.col("month_start").alias("month"))
            .agg(F.count("*").alias("stored_rows"))
        )
        opening_mrr = (F.col("ending_mrr") - F.col("net_new_mrr")).alias("opening_mrr")
        return (
            self.bridge.read(months)
            .join(counts_df, "month", "left")
            .fillna(0, "stored_rows")
            .select(
                "month",
                "stored_rows",
                opening_mrr,
                *revenue.MOVEMENT_COLUMNS,
                "ending_mrr",
            )
        )

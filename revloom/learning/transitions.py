"""A Markov chain over MRR levels, estimated from all customers' month-to-month transitions.

Spark counts the transitions. With one state per list price, the matrices are small enough to
process on the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revloom.functions.measures import sum_or_zero
from revloom.operators.tables import collect_summary, create_small_table
from revloom.window import ReportingWindow

_MAX_PRICE_LEVELS = 1000


@dataclass(frozen=True)
class PriceMarkovChain:
    """Monthly transition probabilities between MRR levels.

    ``steps[a, b]`` is the probability of moving from level a to b, and ``churn[a]`` is the
    probability of churning from level a.
    """

    spark: SparkSession
    level_type: str
    levels: list
    observed_months: np.ndarray
    steps: np.ndarray
    churn: np.ndarray
    customers_now: np.ndarray

    @classmethod
    def fit(
        cls, customer_counts: DataFrame, window: ReportingWindow
    ) -> PriceMarkovChain:
        """Estimate the chain from customer counts by ``mrr`` and ``prev_mrr``.

        A level with no observed outgoing transitions is treated as an absorbing state.
        """
        transitions = customer_counts.groupBy("prev_mrr", "mrr").agg(
            sum_or_zero("customers").alias("taken"),
            sum_or_zero("customers", F.col("month_start") == window.last_month).alias(
                "taken_last"
            ),
        )
        rows = collect_summary(
            transitions, _MAX_PRICE_LEVELS**2, "pairs of price levels"
        )
        states = sorted({0} | {row.mrr for row in rows})
        if len(states) > _MAX_PRICE_LEVELS:
            raise ValueError(f"Expected at most {_MAX_PRICE_LEVELS} price levels")
        state_index = {level: index for index, level in enumerate(states)}
        transition_counts = np.zeros((len(states), len(states)), dtype=np.int64)
        current_customers = np.zeros(len(states))
        for row in rows:
            transition_counts[state_index[row.prev_mrr], state_index[row.mrr]] = (
                row.taken
            )
            current_customers[state_index[row.mrr]] += row.taken_last

        observed = transition_counts.sum(axis=1)
        probabilities = transition_counts / np.maximum(observed, 1)[:, None] + np.diag(
            observed == 0
        )
        return cls(
            spark=customer_counts.sparkSession,
            level_type=dict(customer_counts.dtypes)["mrr"],
            levels=states[1:],
            observed_months=observed[1:],
            steps=probabilities[1:, 1:],
            churn=probabilities[1:, 0],
            customers_now=current_customers[1:],
        )

    def lifetime_values(self, discount_factor: float = 0.99) -> DataFrame:
        """Compute expected revenue until churn per level, using a monthly ``discount_factor``."""
        prices = np.array(self.levels, dtype=float)
        values = np.linalg.solve(
            np.eye(len(prices)) - discount_factor * self.steps, prices
        )
        return create_small_table(
            self.spark,
            zip(self.levels, self.observed_months, self.churn, values),
            f"mrr_level {self.level_type}, observed_months bigint, monthly_churn double, "
            "lifetime_value double",
        )

    def runoff(self, months: int = 24) -> DataFrame:
        """Project customers and MRR per level from the last month, assuming no new customers."""
        customers, rows = self.customers_now, []
        for months_ahead in range(1, months + 1):
            customers = customers @ self.steps
            rows += [
                (months_ahead, level, expected, expected * float(level))
                for level, expected in zip(self.levels, customers)
            ]
        return create_small_table(
            self.spark,
            rows,
            f"months_ahead int, mrr_level {self.level_type}, expected_customers double, "
            "expected_mrr double",
        )

"""The 59 data tests that a warehouse must pass before its extracts are published."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revloom.functions.measures import sum_or_zero
from revloom.operators.customers import cancellations
from revloom.operators.tables import union_with_labels, union_all
from revloom.quality.marts import check_mrr_reconciles, count_panel_issues
from revloom.quality.versions import count_overlaps
from revloom.sources import schemas
from revloom.window import ReportingWindow


@dataclass(frozen=True)
class ColumnExpectation:
    """Data quality constraints for one column. Each enabled option defines one test.

    ``found_in`` names the parent model for a referential integrity test: every non-null value must
    exist in the parent's column of the same name.
    """

    model: str
    column: str
    unique: bool = False
    not_null: bool = False
    found_in: str | None = None
    one_of: Sequence[str] = ()

    @property
    def kinds(self) -> list[str]:
        """The names of the enabled tests."""
        options = {
            "unique": self.unique,
            "not_null": self.not_null,
            "relationships": self.found_in,
            "accepted_values": self.one_of,
        }
        return [kind for kind, enabled in options.items() if enabled]


def _key(model: str, column: str, found_in: str | None = None) -> ColumnExpectation:
    return ColumnExpectation(
        model, column, unique=True, not_null=True, found_in=found_in
    )


# The 56 column tests, ordered by warehouse layer.
EXPECTATIONS = (
    _key("raw_customers", "customer_id"),
    _key("raw_subscriptions", "subscription_id"),
    _key("stg_customers", "customer_id"),
    _key("stg_plans", "plan_id"),
    _key("stg_subscriptions", "subscription_id"),
    ColumnExpectation(
        "stg_subscriptions", "customer_id", not_null=True, found_in="stg_customers"
    ),
    ColumnExpectation("stg_subscriptions", "plan_id", found_in="stg_plans"),
    ColumnExpectation(
        "stg_subscriptions", "status", one_of=schemas.SUBSCRIPTION_STATUSES
    ),
    _key("stg_subscription_events", "event_id"),
    ColumnExpectation(
        "stg_subscription_events", "subscription_id", found_in="stg_subscriptions"
    ),
    ColumnExpectation(
        "stg_subscription_events", "event_type", one_of=schemas.EVENT_TYPES
    ),
    _key("stg_invoices", "invoice_id"),
    ColumnExpectation("stg_invoices", "subscription_id", found_in="stg_subscriptions"),
    ColumnExpectation("stg_invoices", "status", one_of=schemas.INVOICE_STATUSES),
    _key("int_subscriptions_history", "subscription_id"),
    ColumnExpectation(
        "int_subscriptions_history", "customer_id", found_in="stg_customers"
    ),
    ColumnExpectation("int_subscriptions_history", "plan_id", found_in="stg_plans"),
    _key("int_month_spine", "month_start"),
    ColumnExpectation(
        "int_customer_months", "customer_id", not_null=True, found_in="stg_customers"
    ),
    ColumnExpectation(
        "int_customer_months", "month_start", not_null=True, found_in="int_month_spine"
    ),
    ColumnExpectation("int_customer_months", "mrr", not_null=True),
    ColumnExpectation("int_customer_months", "is_active", not_null=True),
    ColumnExpectation(
        "int_customer_months", "versions_live_at_month_end", not_null=True
    ),
    _key("dim_customers", "customer_id", found_in="stg_customers"),
    ColumnExpectation(
        "dim_customers", "customer_status", one_of=schemas.CUSTOMER_STATUSES
    ),
    _key("fct_invoices", "invoice_id"),
    ColumnExpectation(
        "fct_invoices", "subscription_id", found_in="int_subscriptions_history"
    ),
    ColumnExpectation(
        "fct_invoices", "customer_id", not_null=True, found_in="dim_customers"
    ),
    ColumnExpectation("mart_mrr", "month", not_null=True),
    ColumnExpectation(
        "mart_mrr", "plan_name", not_null=True, one_of=schemas.PLAN_NAMES
    ),
    ColumnExpectation("mart_mrr", "total_mrr", not_null=True),
    _key("mart_mrr_movements", "month"),
    ColumnExpectation("mart_mrr_movements", "ending_mrr", not_null=True),
    ColumnExpectation("mart_churn", "churn_month", not_null=True),
    ColumnExpectation("mart_churn", "plan_name", one_of=schemas.PLAN_NAMES),
    ColumnExpectation("mart_cohort_retention", "cohort_month", not_null=True),
    ColumnExpectation("mart_cohort_retention", "active_month", not_null=True),
    ColumnExpectation("mart_cohort_retention", "retention_pct", not_null=True),
)

_CATEGORY_GROUP = "<categories>"


def _result_struct(
    expectation: ColumnExpectation, kind: str, failures: Column
) -> Column:
    target = F.lit(f"{expectation.model}.{expectation.column}").alias("target")
    return F.struct(target, F.lit(kind).alias("kind"), failures.alias("failures"))


def _aggregate_results(df: DataFrame, results: Sequence[Column]) -> DataFrame:
    return df.agg(F.array(*results).alias("results")).select(F.inline("results"))


def _run_group_tests(
    models: Mapping[str, DataFrame],
    group: str,
    expectations: Sequence[ColumnExpectation],
    null_tests: Sequence[ColumnExpectation],
) -> DataFrame:
    """Evaluate a group of tests from the value counts of each column.

    This avoids joins, and partial aggregation reduces a heavily skewed value to one row per task.
    ``null_tests`` are not-null tests on other columns of the same models, which reuse these scans.
    """
    tested = [(exp.model, exp.column) for exp in expectations]
    parents = [(exp.found_in, exp.column) for exp in expectations if exp.found_in]
    sources = list(dict.fromkeys(tested + parents))
    tests_by_flag = {f"nulls_{index}": test for index, test in enumerate(null_tests)}
    null_scan_columns = dict(sources)

    def select_values(index: int, model: str, column: str) -> DataFrame:
        value_col = (
            F.col(column).cast("string") if group == _CATEGORY_GROUP else F.col(column)
        )
        flags = [
            F.isnull(test.column).alias(name)
            for name, test in tests_by_flag.items()
            if test.model == model and null_scan_columns[model] == column
        ]
        return models[model].select(
            value_col.alias("value"), F.lit(index).alias("source"), *flags
        )

    values = union_all(
        select_values(index, *source) for index, source in enumerate(sources)
    )
    value_counts = values.groupBy("value").agg(
        *[
            F.count_if(F.col("source") == n).alias(f"rows_{n}")
            for n in range(len(sources))
        ],
        *[F.count_if(name).alias(name) for name in tests_by_flag],
    )
    count_cols = {
        source: F.col(f"rows_{index}") for index, source in enumerate(sources)
    }

    value = F.col("value")
    results = [
        _result_struct(test, "not_null", sum_or_zero(name))
        for name, test in tests_by_flag.items()
    ]
    for exp in expectations:
        row_count, failures = count_cols[exp.model, exp.column], {}
        if exp.unique:
            failures["unique"] = F.count_if(value.isNotNull() & (row_count > 1))
        if exp.not_null:
            failures["not_null"] = sum_or_zero(row_count, value.isNull())
        if exp.found_in:
            is_orphan = count_cols[exp.found_in, exp.column] == 0
            failures["relationships"] = sum_or_zero(
                row_count, value.isNotNull() & is_orphan
            )
        if exp.one_of:
            failures["accepted_values"] = F.count_if(
                (row_count > 0) & ~value.isin(*exp.one_of)
            )
        results += [
            _result_struct(exp, kind, count) for kind, count in failures.items()
        ]
    return _aggregate_results(value_counts, results)


def column_tests(
    models: Mapping[str, DataFrame],
    expectations: Sequence[ColumnExpectation] = EXPECTATIONS,
) -> DataFrame:
    """Return ``target``, ``kind`` and ``failures`` for every test in ``expectations``.

    Key columns are grouped by name, and all categorical columns form one group. Columns with only
    a not-null test reuse a group's scan of their model, or else share one aggregation per model.
    """
    groups = defaultdict(list)
    null_tests = defaultdict(list)
    reports = []
    for exp in expectations:
        if exp.unique or exp.found_in:
            groups[exp.column].append(exp)
        elif exp.one_of:
            groups[_CATEGORY_GROUP].append(exp)
        elif exp.not_null:
            null_tests[exp.model].append(exp)
    for group, members in groups.items():
        group_null_tests = [
            test for member in members for test in null_tests.pop(member.model, [])
        ]
        reports.append(_run_group_tests(models, group, members, group_null_tests))
    for model, tests in null_tests.items():
        results = [
            _result_struct(test, "not_null", F.count_if(F.isnull(test.column)))
            for test in tests
        ]
        reports.append(_aggregate_results(models[model], results))
    return union_all(reports)


def run_check_suite(
    checks: Mapping[str, DataFrame], kind: str = "invariant"
) -> DataFrame:
    """Count each check's violations: the sum of ``failures`` if present, else the row count."""
    counts = {
        name: df.agg(
            (
                sum_or_zero("failures") if "failures" in df.columns else F.count("*")
            ).alias("failures")
        )
        for name, df in checks.items()
    }
    return union_with_labels(counts, "target").select(
        "target", F.lit(kind).alias("kind"), "failures"
    )


def invariant_tests(
    models: Mapping[str, DataFrame], window: ReportingWindow
) -> DataFrame:
    """Return failure counts for the three tests that span multiple rows or models."""
    cancels = cancellations(
        models["stg_subscription_events"], models["stg_subscriptions"]
    )
    panel = models["int_customer_months"]
    customers = models["stg_customers"]
    reconciled = check_mrr_reconciles(models["mart_mrr_movements"], models["mart_mrr"])
    flags = reconciled.unpivot(
        "month", ["sums_match", "snapshot_matches"], "flag", "holds"
    )
    return run_check_suite(
        {
            "check_customer_months": count_panel_issues(
                panel, customers, cancels, window
            ),
            "check_no_overlap": count_overlaps(models["int_subscriptions_history"]),
            "check_mrr_reconciles": flags.filter(~F.col("holds")),
        }
    )


def data_tests(models: Mapping[str, DataFrame], window: ReportingWindow) -> DataFrame:
    """Return failure counts for all 59 tests. A failing test does not stop the others."""
    return column_tests(models).unionByName(invariant_tests(models, window))


@dataclass(frozen=True)
class ValidationResult:
    """The failure counts of a test run, keyed by '<target> <kind>'."""

    failures: Mapping[str, int]

    @classmethod
    def of(cls, results: DataFrame) -> ValidationResult:
        """Collect a DataFrame with one row per test into a ``ValidationResult``."""
        return cls(
            {f"{row.target} {row.kind}": row.failures for row in results.collect()}
        )

    @property
    def failed_tests(self) -> list[str]:
        return sorted(name for name, count in self.failures.items() if count)

    @property
    def total_failures(self) -> int:
        return sum(self.failures.values())

    @property
    def passed(self) -> bool:
        return not self.failed_tests

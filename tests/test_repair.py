"""History repair fixes injected corruption, preserves valid rows and logs every change."""

from __future__ import annotations

import pytest

from revloom import DEFAULT_WINDOW, Dataset
from revloom.quality import repair, versions
from revloom.queries.versions import repair_mrr_impact
from revloom.sources.schemas import SOURCE_SCHEMAS
from revloom.sources.storage import pin
from tests import books
from tests.books import CLEAN_WINDOW, day
from tests.comparison import assert_rows_equal

FIELDS = SOURCE_SCHEMAS["subscriptions"].names

# (version ID, field, corrupted value, expected repair reason)
CORRUPTION_CASES = [
    ("V01", "plan_id", 9, "plan_from_event"),
    ("V01", "is_current", False, "flag_follows_end_date"),
    ("V02", "valid_to", day("2024-04-15"), "overlap_trimmed"),
    ("V03", "valid_to", day("2024-05-20"), "false_gap_closed"),
    ("V04", "plan_id", None, "plan_from_invoices"),
    ("V04", "status", "canceled", "never_ended"),
    ("V05", "valid_to", None, "end_from_cancel_event"),
    ("V06", "valid_from", day("2024-02-20"), "dates_swapped"),
    ("V06", "valid_to", day("2024-02-05"), "dates_swapped"),
    ("V07", "valid_to", None, "closed_at_next_version"),
    ("V08", "valid_to", day("2024-04-03"), "closed_at_next_version"),
    ("V09", "status", " Cancelled", "status_normalised"),
    ("V10", "valid_to", day("2024-02-01"), "billed_beyond_its_end"),
    ("V11", "status", "active", "status_from_cancel_event"),
]


def run_repair(data, as_of, subscriptions=None):
    subscriptions = data.subscriptions if subscriptions is None else subscriptions
    return pin(
        repair.repair_history(
            subscriptions, data.events, data.invoices, data.plans, as_of
        )
    )


def test_valid_history_is_unchanged(spark, tidy_data):
    data = Dataset(spark, tidy_data)
    result = run_repair(data, CLEAN_WINDOW.as_of)
    assert_rows_equal(repair.corrected_versions(result), data.subscriptions)
    assert_rows_equal(repair.repair_log(result), [])


def test_repairs_corrupted_rows_and_logs_expected_reasons(spark, tmp_path):
    tables = books.make_clean_tables()
    clean_rows = tables["raw_subscriptions"]
    rows = {row[0]: dict(zip(FIELDS, row)) for row in clean_rows}
    rows["V00"] = rows["V10"] | {"subscription_id": "V00"}
    rows["V99"] = rows["V01"] | {
        "subscription_id": "V99",
        "valid_to": day("2024-01-31"),
    }
    for version_id, field, value, _ in CORRUPTION_CASES:
        rows[version_id][field] = value
    tables["raw_subscriptions"] = [tuple(row.values()) for row in rows.values()]
    tables["raw_subscription_events"] = [
        e for e in tables["raw_subscription_events"] if e[1] != "V04"
    ]

    result = run_repair(
        Dataset(spark, books.write_tables(tmp_path, tables)), CLEAN_WINDOW.as_of
    )
    assert_rows_equal(repair.corrected_versions(result), clean_rows)
    assert_rows_equal(
        repair.repair_log(result).select("subscription_id", "field", "reason"),
        [
            (version_id, field, reason)
            for version_id, field, _, reason in CORRUPTION_CASES
        ]
        + [
            ("V00", "subscription_id", "duplicate"),
            ("V99", "subscription_id", "never_live"),
        ],
    )


def test_closing_false_gap_removes_spurious_churn_and_reactivation(spark, tmp_path):
    tables = books.make_clean_tables()
    tables["raw_subscriptions"] = [
        (*row[:5], day("2024-02-20"), False) if row[0] == "V02" else row
        for row in tables["raw_subscriptions"]
    ]
    impact = repair_mrr_impact(
        spark, books.write_tables(tmp_path, tables), CLEAN_WINDOW
    ).collect()
    assert len(impact) == 6 * 5
    assert_rows_equal(
        [row for row in impact if row.difference],
        [
            (day("2024-02-01"), "churned_mrr", -29, 0, 29),
            (day("2024-02-01"), "ending_mrr", 326, 355, 29),
            (day("2024-03-01"), "new_mrr", 128, 29, -99),
            (day("2024-03-01"), "expansion_mrr", 0, 70, 70),
        ],
    )


@pytest.mark.parametrize("folder", ["odd_data", "sample_data"])
def test_repair_is_consistent_fully_logged_and_idempotent(crowded, request, folder):
    data = Dataset(crowded, request.getfixturevalue(folder))
    result = run_repair(data, DEFAULT_WINDOW.as_of)
    corrected = repair.corrected_versions(result)

    assert_rows_equal(versions.check_no_overlap(corrected), [])
    assert_rows_equal(versions.check_scd2_current(corrected), [])
    assert_rows_equal(corrected.filter("valid_to <= valid_from"), [])
    contiguity_issues = versions.check_scd2_contiguous(corrected).join(
        corrected, "subscription_id"
    )
    assert_rows_equal(
        contiguity_issues.select("issue", "status").distinct(), [("gap", "canceled")]
    )

    before = {row[0]: row for row in data.subscriptions.collect()}
    after = {row[0]: row for row in corrected.collect()}
    changes = [
        (key, field)
        for key in after
        for field in FIELDS
        if before[key][field] != after[key][field]
    ]
    changes += [(key, "subscription_id") for key in before.keys() - after.keys()]
    log = repair.repair_log(result).filter("reason IS NOT NULL")
    assert_rows_equal(log.select("subscription_id", "field"), changes)

    assert_rows_equal(
        repair.repair_log(run_repair(data, DEFAULT_WINDOW.as_of, corrected)), []
    )

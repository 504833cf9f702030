"""Repair an inconsistent version history using its events and invoices as evidence.

Each version is first repaired independently, then aligned with the customer's other versions. Only
conflicting values are modified, so a valid history is returned unchanged. Every change is logged
with its reason, and deletes are soft: rows to drop are marked 'removed'.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revloom.functions.measures import coalesce_zero
from revloom.operators.skew import join_dimension
from revloom.operators.staging import latest_deliveries, stage_table
from revloom.sources.schemas import OPENING_EVENT_TYPES, SOURCE_SCHEMAS
from revloom.sources.storage import pin

_REPAIRABLE_FIELDS = ("plan_id", "status", "valid_from", "valid_to", "is_current")
# Status values treated as 'canceled' after trimming and lowercasing.
_CANCELED_SPELLINGS = ("canceled", "cancelled")


def _event_evidence(events: DataFrame) -> DataFrame:
    is_opening = F.col("event_type").isin(*OPENING_EVENT_TYPES)
    is_cancel = F.col("event_type") == "cancel"
    opening = F.struct(
        "event_date", "event_type", F.col("new_plan_id").alias("plan_id")
    )
    cancel = F.struct("event_date", F.col("old_plan_id").alias("plan_id"))
    first_events = (
        latest_deliveries(events, "event_id")
        .groupBy("subscription_id")
        .agg(
            F.min(F.when(is_opening, opening)).alias("opening"),
            F.min(F.when(is_cancel, cancel)).alias("cancel"),
        )
    )
    return first_events.select(
        "subscription_id",
        F.col("opening.event_date").alias("opened_on"),
        F.col("opening.event_type").alias("opened_by"),
        F.col("cancel.event_date").alias("canceled_on"),
        F.coalesce("opening.plan_id", "cancel.plan_id").alias("logged_plan_id"),
    )


def _invoice_evidence(invoices: DataFrame) -> DataFrame:
    return (
        latest_deliveries(
            invoices, "invoice_id", "subscription_id", "invoice_date", "amount"
        )
        .groupBy("subscription_id", "amount")
        .agg(F.count("*").alias("invoices"), F.max("invoice_date").alias("last_billed"))
        .groupBy("subscription_id")
        .agg(
            F.sum("invoices").alias("invoices"),
            F.max("last_billed").alias("last_billed"),
            F.max_by("amount", F.struct("invoices", "amount")).alias("usual_amount"),
        )
    )


def _with_evidence(
    subscriptions: DataFrame, events: DataFrame, invoices: DataFrame, plans: DataFrame
) -> DataFrame:
    versions = (
        stage_table(subscriptions, "subscriptions")
        .withColumn("original", F.struct(*_REPAIRABLE_FIELDS))
        .join(_event_evidence(events), "subscription_id", "left")
        .join(_invoice_evidence(invoices), "subscription_id", "left")
    )
    plan_lookups = [
        ("stated_plan", "plan_id", "plan_id"),
        ("logged_plan", "logged_plan_id", "plan_id"),
        ("billed_plan", "usual_amount", "monthly_price"),
    ]
    for output_column, join_key, plan_column in plan_lookups:
        # A price shared by multiple plans is ambiguous, so it resolves to null.
        unique_match = F.when(F.count("*") == 1, F.max("plan_id")).alias(output_column)
        lookup = plans.groupBy(F.col(plan_column).alias(join_key)).agg(unique_match)
        versions = join_dimension(versions, lookup, join_key)
    return versions


def _apply_repair_rules(
    versions: DataFrame, field: str, *rules: tuple[Column, Column, str]
) -> DataFrame:
    """Apply the first matching (condition, value, reason) rule to ``field`` and record its reason."""
    reason_column = f"{field}_reason"
    value = F.col(field)
    reason = (
        F.col(reason_column)
        if reason_column in versions.columns
        else F.lit(None).cast("string")
    )
    for condition, replacement, rule_reason in reversed(rules):
        value = F.when(condition, replacement).otherwise(value)
        reason = F.when(condition, rule_reason).otherwise(reason)
    return versions.withColumns({field: value, reason_column: reason})


def _apply_version_repairs(versions: DataFrame, as_of: date) -> DataFrame:
    """Apply repairs that depend only on each version's own events and invoices."""
    start = F.col("valid_from")
    end = F.col("valid_to")
    no_plan = F.isnull("stated_plan")
    versions = _apply_repair_rules(
        versions,
        "plan_id",
        (no_plan & F.isnotnull("logged_plan"), F.col("logged_plan"), "plan_from_event"),
        (
            no_plan & F.isnotnull("billed_plan"),
            F.col("billed_plan"),
            "plan_from_invoices",
        ),
    )

    original_start = F.col("original.valid_from")
    original_end = F.col("original.valid_to")
    dates_swapped = (original_end < original_start) & (
        F.col("opened_on") == original_end
    )
    versions = _apply_repair_rules(
        versions, "valid_from", (dates_swapped, original_end, "dates_swapped")
    )

    has_canceled_status = (
        F.lower(F.trim("status")).isin(*_CANCELED_SPELLINGS).eqNullSafe(True)
    )
    invalid_period = end <= start
    needs_end = end.isNull() | invalid_period
    canceled_on = F.col("canceled_on")
    billed_until = F.add_months("last_billed", 1)
    billing_stopped = (
        canceled_on.isNull() & (billed_until > start) & (billed_until <= as_of)
    )
    billed_without_cancel = canceled_on.isNull() & (F.col("last_billed") >= start)
    versions = _apply_repair_rules(
        versions,
        "valid_to",
        (dates_swapped, original_start, "dates_swapped"),
        (needs_end & (canceled_on > start), canceled_on, "end_from_cancel_event"),
        (
            needs_end & has_canceled_status & billing_stopped,
            billed_until,
            "end_from_invoices",
        ),
        (invalid_period & billed_without_cancel, F.lit(None), "billed_beyond_its_end"),
    )
    is_canceled = end.isNotNull() & (
        has_canceled_status | (canceled_on > start).eqNullSafe(True)
    )
    return versions.withColumns(
        {
            "says_canceled": has_canceled_status,
            "canceled": is_canceled,
            "never_live": invalid_period.eqNullSafe(True),
        }
    )


def _build_timeline(versions: DataFrame) -> DataFrame:
    """Pick one version per customer and start date, and add the next one's start and opening event.

    Deduplicating to one row per day bounds the window partition size, even for skewed customers.
    """
    priority = F.struct(
        -coalesce_zero("invoices"),
        F.isnull("opened_on"),
        F.col("subscription_id"),
        F.col("opened_by"),
    )
    deduplicated = (
        versions.filter(F.isnotnull("customer_id") & ~F.col("never_live"))
        .groupBy("customer_id", "valid_from")
        .agg(F.min(priority).alias("best"))
    )
    customer_window = Window.partitionBy("customer_id").orderBy("valid_from")
    return deduplicated.select(
        "customer_id",
        "valid_from",
        F.col("best.subscription_id").alias("keeper"),
        F.lead("valid_from").over(customer_window).alias("next_start"),
        F.lead("best.opened_by").over(customer_window).alias("next_opened_by"),
    )


def _apply_timeline_repairs(versions: DataFrame, as_of: date) -> DataFrame:
    """Apply repairs that depend on each version's position in the customer's timeline."""
    end = F.col("valid_to")
    next_start = F.col("next_start")
    has_customer = F.isnotnull("customer_id")
    not_canceled = ~F.col("canceled")
    billed_after_end = F.col("last_billed") >= end
    still_billed = billed_after_end & (F.add_months("last_billed", 1) >= as_of)
    is_continuous = not_canceled & (
        billed_after_end | ~F.col("next_opened_by").eqNullSafe("signup")
    )
    is_last = has_customer & next_start.isNull()
    versions = _apply_repair_rules(
        join_dimension(
            versions, _build_timeline(versions), ["customer_id", "valid_from"]
        ),
        "valid_to",
        (end.isNull() & next_start.isNotNull(), next_start, "closed_at_next_version"),
        (end > next_start, next_start, "overlap_trimmed"),
        ((end < next_start) & is_continuous, next_start, "false_gap_closed"),
        (is_last & not_canceled & still_billed, F.lit(None), "billed_beyond_its_end"),
    )

    status = F.col("status")
    has_canceled_status = F.col("says_canceled")
    ended_without_successor = end.isNotNull() & ~end.eqNullSafe(next_start)
    versions = _apply_repair_rules(
        versions,
        "status",
        (has_canceled_status & end.isNull(), F.lit("active"), "never_ended"),
        (has_canceled_status, F.lit("canceled"), "status_normalised"),
        (
            ended_without_successor & F.col("canceled"),
            F.lit("canceled"),
            "status_from_cancel_event",
        ),
        (
            ended_without_successor & has_customer,
            F.lit("canceled"),
            "ended_without_successor",
        ),
        (~status.eqNullSafe("active"), F.lit("active"), "status_normalised"),
    )
    return _apply_repair_rules(
        versions, "is_current", (F.lit(True), end.isNull(), "flag_follows_end_date")
    )


def _log_entry(field: Column, old: Column, new: Column, reason: Column) -> Column:
    return F.struct(
        field.alias("field"),
        old.cast("string").alias("old_value"),
        new.cast("string").alias("new_value"),
        reason.alias("reason"),
    )


def repair_history(
    subscriptions: DataFrame,
    events: DataFrame,
    invoices: DataFrame,
    plans: DataFrame,
    as_of: date,
) -> DataFrame:
    """Return every version with its ``action`` ('kept', 'corrected' or 'removed') and ``changes``.

    Removed versions retain their original values. A duplicate's log entry references the version
    that was kept instead. Versions without a customer get only version-level repairs.
    """
    partially_repaired = pin(
        _apply_version_repairs(
            _with_evidence(subscriptions, events, invoices, plans), as_of
        )
    )
    version_id = F.col("subscription_id")
    original = F.col("original")
    removal_reason = F.when(F.col("never_live"), "never_live").when(
        version_id != F.col("keeper"), "duplicate"
    )
    is_removed = removal_reason.isNotNull()
    corrections = [
        F.when(
            ~F.col(field).eqNullSafe(original[field]),
            _log_entry(
                F.lit(field), original[field], F.col(field), F.col(f"{field}_reason")
            ),
        )
        for field in _REPAIRABLE_FIELDS
    ]
    changes = F.when(
        is_removed,
        F.array(
            _log_entry(
                F.lit("subscription_id"), version_id, F.col("keeper"), removal_reason
            )
        ),
    ).otherwise(F.array_compact(F.array(*corrections)))
    action = (
        F.when(is_removed, "removed")
        .when(F.size("changes") > 0, "corrected")
        .otherwise("kept")
    )
    final_values = {
        name: F.when(is_removed, original[name]).otherwise(F.col(name))
        for name in _REPAIRABLE_FIELDS
    }
    return (
        _apply_timeline_repairs(partially_repaired, as_of)
        .withColumn("changes", changes)
        .withColumns({"action": action, **final_values})
        .select(*SOURCE_SCHEMAS["subscriptions"].names, "action", "changes")
    )


def corrected_versions(repaired: DataFrame) -> DataFrame:
    """Return the non-removed versions as a drop-in replacement for the subscriptions table."""
    return stage_table(repaired.filter(F.col("action") != "removed"), "subscriptions")


def repair_log(repaired: DataFrame) -> DataFrame:
    """Return one row per change, with the version, field, old and new values, and reason."""
    return repaired.select(
        "subscription_id", "customer_id", "action", F.inline("changes")
    )

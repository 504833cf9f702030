"""Source table schemas and accepted values. The first column of each table is its key."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_WHOLE = LongType()
_DATE = DateType()
_ARRIVAL = TimestampNTZType()


def _schema(**fields: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in fields.items()])


# The business fields of the five source tables, in column order.
SOURCE_SCHEMAS = {
    "customers": _schema(
        customer_id=_TEXT,
        company_name=_TEXT,
        industry=_TEXT,
        region=_TEXT,
        employee_size_band=_TEXT,
        signup_date=_DATE,
    ),
    "plans": _schema(
        plan_id=_WHOLE, plan_name=_TEXT, monthly_price=_WHOLE, annual_price=_WHOLE
    ),
    "subscriptions": _schema(
        subscription_id=_TEXT,
        customer_id=_TEXT,
        plan_id=_WHOLE,
        status=_TEXT,
        valid_from=_DATE,
        valid_to=_DATE,
        is_current=BooleanType(),
    ),
    "subscription_events": _schema(
        event_id=_TEXT,
        subscription_id=_TEXT,
        event_type=_TEXT,
        event_date=_DATE,
        old_plan_id=_WHOLE,
        new_plan_id=_WHOLE,
    ),
    "invoices": _schema(
        invoice_id=_TEXT,
        subscription_id=_TEXT,
        invoice_date=_DATE,
        amount=_WHOLE,
        currency=_TEXT,
        status=_TEXT,
    ),
}


def _schema_with_loaded_at(table: str) -> StructType:
    return StructType([*SOURCE_SCHEMAS[table], StructField("loaded_at", _ARRIVAL)])


# Schemas of the tables in a data directory. Feeds include a per-row ingestion timestamp.
STORED_SCHEMAS = {
    "raw_customers": SOURCE_SCHEMAS["customers"],
    "raw_plans": SOURCE_SCHEMAS["plans"],
    "raw_subscriptions": SOURCE_SCHEMAS["subscriptions"],
    "raw_subscription_events": _schema_with_loaded_at("subscription_events"),
    "raw_invoices": _schema_with_loaded_at("invoices"),
    "plan_changes": _schema(
        change_id=_WHOLE,
        customer_id=_TEXT,
        change_date=_DATE,
        plan_id=_WHOLE,
        loaded_at=_ARRIVAL,
    ),
    "source_files": _schema(
        file_id=_WHOLE, table_name=_TEXT, body=_TEXT, loaded_at=_ARRIVAL
    ),
}

# The accepted values of each categorical column.
SUBSCRIPTION_STATUSES = ("active", "canceled")
EVENT_TYPES = ("signup", "upgrade", "downgrade", "cancel")
INVOICE_STATUSES = ("paid", "failed", "refunded")
CUSTOMER_STATUSES = ("active", "churned")
PLAN_NAMES = ("Starter", "Pro", "Enterprise")

# Event types that open a new subscription version.
OPENING_EVENT_TYPES = ("signup", "upgrade", "downgrade")

"""Formatting of generated identifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prefix and minimum number of digits for each type of generated id.
SUBSCRIPTION_ID = ("SUB_", 6)
EVENT_ID = ("EVT_", 6)
INVOICE_ID = ("INV_", 8)


def format_padded_id(number: Column, prefix: str, width: int) -> Column:
    """Return ``prefix`` plus ``number`` zero-padded to ``width`` digits, without truncation."""
    digits = number.cast("string")
    return F.concat(
        F.lit(prefix), F.repeat(F.lit("0"), width - F.length(digits)), digits
    )

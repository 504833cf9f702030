"""Test column expressions against exact arithmetic."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from revloom.functions.dates import calendar_months_between
from revloom.functions.identifiers import format_padded_id
from revloom.functions.measures import percent
from revloom.operators.tables import create_small_table
from tests.books import day


def test_percent_rounds_half_away_from_zero(spark):
    pairs = [
        (part, whole)
        for part in range(-90, 91)
        for whole in (-80, 0, 3, 16, 80, 400, 2000)
    ]
    pairs.append((2**62 + 1, 2**61))
    df = create_small_table(spark, pairs, "part bigint, whole bigint")
    for part, whole, actual in df.select("*", percent("part", "whole")).collect():
        expected = whole and (Decimal(100 * part) / whole).quantize(
            Decimal("0.1"), ROUND_HALF_UP
        )
        assert actual == (float(expected) if whole else None)


def test_ids_are_zero_padded_without_truncation(spark):
    ids = [format_padded_id(F.lit(number), "SUB_", 4) for number in (7, 9999, 12345)]
    assert spark.range(1).select(ids).first() == ("SUB_0007", "SUB_9999", "SUB_12345")


def test_calendar_months_between_counts_month_boundaries(spark):
    date_pairs = [
        ("2024-01-31", "2024-02-01"),
        ("2024-01-01", "2024-01-31"),
        ("2024-01-01", "2022-12-31"),
    ]
    month_diffs = [
        calendar_months_between(F.lit(day(start)), F.lit(day(end)))
        for start, end in date_pairs
    ]
    assert spark.range(1).select(month_diffs).first() == (1, 0, -13)

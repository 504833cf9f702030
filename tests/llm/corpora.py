"""Small test corpora. All texts, pages and addresses are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revloom.llm.words import WORD_PATTERN
from revloom.operators.tables import create_small_table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
PAGES_SCHEMA = "page_id long, url string, html string"

# Output and intermediate column names used by the operators, for testing name collisions.
CONFLICTING_COLUMNS = (
    "address bucket buckets cell copies digest draw host kept label node origin partition path "
    "payload rank row rule salt score size start token toxic a.b"
).split()


def extract_words(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def random_text(
    rng: random.Random, num_words: int, letters: str = "etaoinshrdlu"
) -> str:
    """Generate ``num_words`` random words, grouped into ten-word sentences."""
    words = [
        "".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(num_words)
    ]
    return " ".join(word + "." * (i % 10 == 9) for i, word in enumerate(words))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS])


def make_documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame of (doc_id, text) and optional lang and source, plus conflicting columns."""
    return with_conflicting_columns(create_small_table(spark, rows, DOCUMENTS_SCHEMA))


def make_pages(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame of (page_id, url) and optional html, plus conflicting columns."""
    return with_conflicting_columns(create_small_table(spark, rows, PAGES_SCHEMA))


def write_data_folder(folder, **tables: DataFrame) -> str:
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def run_reference_sql(statement: str, **tables: DataFrame) -> list[tuple]:
    """Run a DuckDB statement against ``tables`` and return its rows."""
    with duckdb.connect() as connection:
        for name, df in tables.items():
            connection.register(name, df.toArrow())
        return connection.execute(statement).fetchall()

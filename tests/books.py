"""Small test datasets. All names, payments and malformed files are synthetic."""

from __future__ import annotations

import json
import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from dateutil.relativedelta import relativedelta
from pyspark.sql.pandas.types import to_arrow_schema

from revloom.sources.schemas import SOURCE_SCHEMAS, STORED_SCHEMAS
from revloom.window import ReportingWindow

day = date.fromisoformat

CLEAN_WINDOW = ReportingWindow(day("2024-01-16"), day("2024-06-16"))
CLEAN_PLANS = [
    (1, "Starter", 29, 290),
    (2, "Pro", 99, 990),
    (3, "Enterprise", 299, 2990),
]

# Subscription versions for seven customers, on boundary dates: (customer, plan, from, to, status).
_CLEAN_VERSIONS = [
    ("C1", 1, "2024-01-31", None, "active"),
    ("C2", 1, "2024-01-20", "2024-03-01", "active"),
    ("C2", 2, "2024-03-01", "2024-05-31", "active"),
    ("C2", 1, "2024-05-31", None, "active"),
    ("C3", 2, "2024-01-17", "2024-04-01", "canceled"),
    ("C4", 3, "2024-02-05", "2024-02-20", "canceled"),
    ("C5", 1, "2024-03-02", "2024-04-03", "active"),
    ("C5", 3, "2024-04-03", "2024-04-20", "active"),
    ("C5", 2, "2024-04-20", "2024-05-31", "canceled"),
    ("C6", 2, "2024-01-16", None, "active"),
    ("C7", 2, "2024-01-25", "2024-05-25", "canceled"),
]
_CLEAN_REGIONS = dict(
    C1="US", C2="EU", C3="US", C4="APAC", C5="EU", C6="LATAM", C7="US"
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " padded ",
    'a "b", c',
    "back\\slash\\",
    "a\nb\r\nc\r",
    "é😀",
    "#x",
]

# Two invoice files with trailing text after the array, and two valid ones with edge-case values.
EDGE_CASE_UPLOADS = [
    '[{"invoice_id":"A"}], "x": 1',
    '[{"invoice_id":"A"}], "records": [{"invoice_id":"EVIL"}]',
    '[{"invoice_id":"A","amount":{"k":1,"k":2}},{"invoice_id":"B","amount":5}]',
    '[{"invoice_id":1.50,"point":1234567890123456789.0},{"invoice_id":1e2,"long":'
    + "9" * 39
    + "},"
    '{"invoice_id":12345678901234567890.123}]',
]
EDGE_CASE_INVOICES = [("A", None), ("B", 5), ("1.50", None), ("1e2", None)]
EDGE_CASE_INVOICES += [("12345678901234567890.123", None)]


def add_file(folder: Path | str, table: str, rows: Sequence[tuple]) -> None:
    """Append ``rows`` to a table as a new Parquet file."""
    schema = STORED_SCHEMAS[table]
    path = Path(folder, f"{table}.parquet")
    path.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    file_name = f"part-{len(list(path.iterdir())):03d}.parquet"
    pq.write_table(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), path / file_name
    )


def write_tables(
    folder: Path, tables: Mapping[str, Sequence[tuple]], files: int = 1
) -> str:
    """Write each table to ``folder``, distributing its rows round-robin across ``files`` files."""
    for table, rows in tables.items():
        for file_index in range(files):
            add_file(folder, table, rows[file_index::files])
    return str(folder)


def as_json(table: str, rows: Sequence[tuple], indent: int | None = None) -> str:
    """Serialize ``rows`` of a source table as a JSON upload body."""
    records = [dict(zip(SOURCE_SCHEMAS[table].names, row)) for row in rows]
    return json.dumps(records, default=str, indent=indent)


def make_source_file_rows(files: Sequence[tuple[str, str | None]]) -> list[tuple]:
    """Build ``source_files`` rows from (table name, body) pairs."""
    return [
        (file_id, *file, datetime(2026, 1, 1)) for file_id, file in enumerate(files)
    ]


def _noon(load_date: date) -> datetime:
    return datetime.combine(load_date, time(12))


def make_clean_tables() -> dict[str, list[tuple]]:
    """Build tables that pass every data quality check and are small enough to verify by hand."""
    customers = []
    versions = []
    events = []
    invoices = []
    changes = []
    previous_plans = {}
    for i, (customer, plan, start, end, status) in enumerate(_CLEAN_VERSIONS, start=1):
        version, start, end = f"V{i:02d}", day(start), end and day(end)
        old_plan = previous_plans.get(customer)
        previous_plans[customer] = plan
        if old_plan is None:
            customers.append(
                (customer, "Acme", "Media", _CLEAN_REGIONS[customer], "1-9", start)
            )
        versions.append((version, customer, plan, status, start, end, end is None))
        event_type = (
            "signup"
            if old_plan is None
            else "upgrade" if plan > old_plan else "downgrade"
        )
        events.append(
            (
                f"{version}-open",
                version,
                event_type,
                start,
                old_plan,
                plan,
                _noon(start),
            )
        )
        changes.append((len(changes), customer, start, plan, _noon(start)))
        if status == "canceled":
            events.append(
                (f"{version}-end", version, "cancel", end, plan, None, _noon(end))
            )
            changes.append((len(changes), customer, end, None, _noon(end)))
        for due_date in (start + relativedelta(months=cycle) for cycle in range(6)):
            if due_date < (end or CLEAN_WINDOW.as_of):
                price = CLEAN_PLANS[plan - 1][2]
                invoice_id = f"{version}-{due_date}"
                invoices.append(
                    (
                        invoice_id,
                        version,
                        due_date,
                        price,
                        "USD",
                        "paid",
                        _noon(due_date),
                    )
                )
    sources = dict(
        zip(SOURCE_SCHEMAS, [customers, CLEAN_PLANS, versions, events, invoices])
    )
    return {f"raw_{name}": list(rows) for name, rows in sources.items()} | {
        "plan_changes": changes,
        "source_files": make_source_file_rows(
            [(name, as_json(name, sources[name], 2)) for name in sources]
        ),
    }


def make_dirty_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate random tables with nulls, orphaned rows, duplicates and boundary dates.

    Keys are skewed so that one hot key accounts for about a third of the rows.
    """
    rng = random.Random(seed)
    choice = rng.choice

    def random_date() -> date:
        month_start = day("2023-06-01") + relativedelta(months=rng.randrange(43))
        boundary = month_start + timedelta(days=choice([-1, 0, 0, 1, 14, 15, 16, 28]))
        return choice(
            [boundary] * 9 + [day("2026-09-16") + timedelta(days=choice([-1, 0, 1]))]
        )

    def random_loaded_at(base_date: date) -> datetime:
        return datetime.combine(base_date, time()) + timedelta(
            hours=choice([0, -30, 5, 190, 2000, 9000])
        )

    def random_key(
        prefix: str, num_valid_keys: int, nullable: bool = True
    ) -> str | None:
        uniform_keys = [
            f"{prefix}{rng.randrange(num_valid_keys + 4)}" for _ in range(11)
        ]
        return choice([f"{prefix}0"] * 6 + uniform_keys + [None] * nullable)

    def random_plan_id() -> int | None:
        return choice([1, 2, 2, 3, 3, 4, 5, 9, None])

    def make_feed(prefix: str, count: int, make_fields) -> list[tuple]:
        rows = {}
        for _ in range(count):
            row_date = random_date()
            row_id = f"{prefix}{max(0, rng.randrange(-count // 10, count))}"
            loaded_at = random_loaded_at(row_date)
            rows[row_id, loaded_at] = (
                row_id,
                random_key("S", 300),
                *make_fields(row_date),
                loaded_at,
            )
        rows = list(rows.values())
        return rng.sample(
            rows + rows[:40] + rows[:1] * (count // 3), len(rows) + 40 + count // 3
        )

    def make_event_fields(event_date: date) -> tuple:
        event_types = ["signup", "upgrade", "downgrade"] * 2 + [
            "cancel",
            "Cancel",
            "",
            None,
        ]
        return choice(event_types), event_date, random_plan_id(), random_plan_id()

    def make_invoice_fields(invoice_date: date) -> tuple:
        statuses = ["paid"] * 5 + ["failed", "refunded", "paid ", None]
        return (
            invoice_date,
            choice([20, 20, 75, 300, 0, -75, None]),
            choice(["USD", None]),
            choice(statuses),
        )

    customers = [
        (
            f"C{i}",
            choice(EDGE_CASE_TEXTS),
            choice(["Media", "media", None]),
            choice(["NA", "NA", " NA", "", None]),
            choice(["1-9", "10-49", None]),
            choice([random_date()] * 7 + [day("2022-08-31"), day("2022-09-01"), None]),
        )
        for i in range(120)
    ]
    plans = [
        (1, "Free", 0, 0),
        (2, "Starter", 20, 1),
        (3, "Pro", 75, 1),
        (4, "Équipe", 75, 1),
    ]
    plans.append((5, "Enterprise", 300, 1))
    versions = []
    for i in range(300):
        start = random_date()
        end = choice(
            [
                None,
                random_date(),
                start + timedelta(days=choice([-3, 0, 1, 31, 200, 400])),
            ]
        )
        status = choice(["active", "active", "canceled", "Cancelled", None])
        row = (
            f"S{i}",
            random_key("C", 120),
            random_plan_id(),
            status,
            start,
            end,
            choice([True, False]),
        )
        versions.append(row)
    change_dates = [random_date() for _ in range(400)]
    changes = [
        (
            i,
            random_key("A", 40, nullable=False),
            change_date,
            random_plan_id(),
            random_loaded_at(change_date),
        )
        for i, change_date in enumerate(change_dates)
    ]

    feeds = [
        make_feed("E", 700, make_event_fields),
        make_feed("I", 1500, make_invoice_fields),
    ]
    sources = dict(zip(SOURCE_SCHEMAS, [customers, plans, versions, *feeds]))
    files = [
        ("invoices", None),
        ("invoices", "[]"),
        ("plans", "[1]"),
        ("Invoices", '[{"n": 1.5}]'),
    ]
    for name, rows in sources.items():
        bodies = [as_json(name, rows[::2]), as_json(name, rows[1::2], indent=1)]
        files += [(name, body) for body in [*bodies, bodies[0][:-9]]]
    return {f"raw_{name}": rows for name, rows in sources.items()} | {
        "plan_changes": changes + changes[:50],
        "source_files": make_source_file_rows(files),
    }

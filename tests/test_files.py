"""Tests for reading and writing JSON and CSV. The malformed files are synthetic test data."""

from __future__ import annotations

import csv
import json

import pytest
from pyspark.sql import functions as F

from revloom import DEFAULT_WINDOW, Dataset
from revloom.operators.tables import create_small_table
from revloom.plans import publish, warehouse
from revloom.plans.inferred_load import column_report, load_inferred
from revloom.plans.load import load_raw
from revloom.plans.source_tables import verify_copies
from revloom.queries import jobs
from revloom.sources import uploads
from revloom.sources.csv_tables import (
    read_csv,
    read_csv_records,
    write_csv,
    write_csv_file,
)
from revloom.sources.json_tables import read_json_table, write_json_table
from revloom.sources.schemas import SOURCE_SCHEMAS
from tests import books
from tests.books import EDGE_CASE_TEXTS, CLEAN_WINDOW, day
from tests.comparison import assert_matches_sql, assert_rows_equal

MALFORMED_UPLOADS = [
    None,
    "",
    "null",
    '""',
    "<html>timed out</html>",
    '{"invoice_id": "I1"}',
    '[{"invoice_id": "I1"}, {"invoice_id": "I',
    '[{"invoice_id": "I1"}',
    '[{"invoice_id": "I1"}] and more',
    '[{"invoice_id": "I1"}][]',
    '[{"invoice_id": "I1"}], "seal": 1}',
    '[{"invoice_id": "I1"},]',
    "[{'invoice_id': 'I1'}]",
    '[{"invoice_id": "I1"}, null]',
    '[{"invoice_id": "I1"}, 2]',
    '[[{"invoice_id": "I1"}]]',
    '[{"extra": NaN}]',
    '[{"amount": 01}]',
    '[{"amount": 1.}]',
    '[{"amount": -}]',
    "[{1: 2}]",
    '[""]',
    '[{"status": "a\nb"}]',
    '[], "seal": 1',
    '[], "unreadable": null',
]


def make_source_files(spark, data_dir, table, bodies):
    rows = books.make_source_file_rows([(table, body) for body in bodies])
    return Dataset(
        spark, books.write_tables(data_dir, {"source_files": rows})
    ).source_files


def test_rejects_uploads_that_are_not_a_single_array_of_objects(spark, tmp_path):
    valid_uploads = ["[]", " \n[ {} ]\n"]
    parsed_df = uploads.parse_upload_files(
        make_source_files(
            spark, tmp_path, "invoices", MALFORMED_UPLOADS + valid_uploads
        )
    )
    assert_rows_equal(
        uploads.rejected_files(parsed_df).select("body"),
        [(body,) for body in MALFORMED_UPLOADS],
    )
    assert uploads.table_records(parsed_df, "invoices").count() == 1


@pytest.mark.parametrize(
    ("table", "field", "cases"),
    [
        (
            "invoices",
            "amount",
            {"85": 85, "-1": -1, "85.0": None, "1e2": None, '"85"': None, "true": None}
            | {
                "[1]": None,
                '{"a": 1}': None,
                "9" * 20: None,
                str(2**63 - 1): 2**63 - 1,
            },
        ),
        (
            "invoices",
            "invoice_date",
            {
                '"2024-02-29"': day("2024-02-29"),
                '"2023-02-29"': None,
                '"2024-2-9"': None,
            }
            | {'"2024-02-29T00:00"': None, '"2024-02-29\\n"': None, "20240229": None},
        ),
        (
            "invoices",
            "status",
            {
                '""': "",
                '" a\\u00e9\\n"': " aé\n",
                "7": "7",
                "false": "false",
                "null": None,
            }
            | {'{"b": [1, 2]}': '{"b":[1,2]}', '"|7|"': "|7|", '"[\\"1|\\"]"': '["1|"]'}
            | {
                '[1.50, "2|", "|\\"3", -0, {"": 1E+2}]': '[1.50,"2|","|\\"3",-0,{"":1E+2}]'
            },
        ),
        ("subscriptions", "is_current", {"true": True, '"true"': None, "1": None}),
    ],
)
def test_type_mismatch_becomes_null_without_affecting_other_fields(
    spark, tmp_path, table, field, cases
):
    body = ",".join(f'{{"{field}": {text}, "subscription_id": "S"}}' for text in cases)
    df = uploads.read_uploaded_table(
        make_source_files(spark, tmp_path, table, [f"[{body}]"]), table
    )
    expected = [(position, value, "S") for position, value in enumerate(cases.values())]
    assert_rows_equal(df.select("position", field, "subscription_id"), expected)


def test_inferred_types_cover_values_across_all_files(spark, tmp_path):
    cases = {
        "nothing": ("null", "null", "null"),
        "flag": ("true", "null", "boolean"),
        "whole": ("1", "9" * 25, "bigint"),
        "fraction": ("1", "2.0", "double"),
        "exponent": ("1e3", "1e3", "double"),
        "dated": ('"2024-02-29"', '"2020-01-01"', "date"),
        "misdated": ('"2024-02-29"', '"2023-02-29"', "string"),
        "mixed": ("1", '"1"', "string"),
        "list": ("[]", "[1]", "array"),
        "nested": ("{}", '{"a": 1}', "struct"),
    }
    bodies = [
        "[{"
        + ",".join(f'"{name}": {texts[file_index]}' for name, texts in cases.items())
        + "}]"
        for file_index in (0, 1)
    ]
    bodies += ['[{"Twice": "x", "Twice": 1}]', '[{"unseen": 1}']
    assert_rows_equal(
        uploads.infer_json_schema(
            make_source_files(spark, tmp_path, "any", bodies)
        ).drop("table_name"),
        [
            (name, data_type, 2, 2 - texts.count("null"))
            for name, (*texts, data_type) in cases.items()
        ]
        + [("Twice", "bigint", 1, 1)],
    )


def test_rejects_trailing_text_but_accepts_edge_case_values(spark, tmp_path):
    files_df = make_source_files(
        spark, tmp_path / "in", "invoices", books.EDGE_CASE_UPLOADS
    )
    tables = load_raw(files_df, str(tmp_path / "out"))
    assert_rows_equal(tables["rejected_files"].select("file_id"), [(0,), (1,)])
    assert_rows_equal(
        tables["raw_invoices"].select("invoice_id", "amount"), books.EDGE_CASE_INVOICES
    )
    assert_rows_equal(
        uploads.infer_json_schema(files_df).select(
            "field_name", "inferred_type", "filled_rows"
        ),
        [("invoice_id", "string", 5), ("amount", "string", 2)]
        + [("point", "double", 1), ("long", "bigint", 1)],
    )


def test_reads_long_escaped_string_without_truncation(spark, tmp_path):
    text = '1"\\' * 200_000
    files_df = make_source_files(
        spark, tmp_path, "invoices", [json.dumps([{"status": text}])]
    )
    assert uploads.read_uploaded_table(files_df, "invoices").first().status == text


def test_inferred_load_widens_types_without_data_loss(spark, tmp_path):
    bodies = [
        '[{"n": 1, "N": 1.50, "on": "2024-02-29", "a.b`": [1, "x"], "": null, "big": 1, "z": 0.0}]',
        '[{"n": 2, "N": "1.50", "on": "2020-01-01", "o": {"k": 1, "k": [2]}, "z": -0.0},'
        f'{{"n": "x", "n": 2, "big": {2**64}, "ok": true}}]',
        '[{"unseen": 1}',
    ]
    output_dir = str(tmp_path / "out")
    tables = load_inferred(
        make_source_files(spark, tmp_path / "first", "plans", bodies), output_dir
    )
    assert_rows_equal(
        column_report(tables).drop("table_name", "row_count"),
        [
            ("", "string", 0, 0, None, None, None),
            ("N", "string", 2, 1, None, None, None),
            ("a.b`", "array", 1, None, None, None, None),
            ("big", "double", 2, 2, None, None, 2.0**64),
            ("n", "bigint", 3, 2, None, None, 5.0),
            ("o", "struct", 1, None, None, None, None),
            ("ok", "boolean", 1, 1, None, None, None),
            ("on", "date", 2, 2, day("2020-01-01"), day("2024-02-29"), None),
            ("z", "double", 2, 1, None, None, 0.0),
        ],
    )
    assert_rows_equal(tables["raw_plans"].select("o").dropna(), [({"k": "[2]"},)])
    assert_rows_equal(tables["rejected_files"].select("file_id"), [(2,)])

    reloaded = load_inferred(
        make_source_files(spark, tmp_path / "second", "invoices", ['[{"x": 1}, {}]']),
        output_dir,
    )
    assert_rows_equal(
        column_report(reloaded), [("invoices", "x", "bigint", 2, 1, 1, None, None, 1.0)]
    )
    assert spark.read.parquet(f"{output_dir}/raw_plans.parquet").isEmpty()


def test_inferred_schemas_match_declared_schemas_for_clean_uploads(
    spark, tidy_data, tmp_path
):
    jobs.load_inferred_json(spark, tidy_data, out=str(tmp_path))
    for name, source_df in Dataset(spark, tidy_data).source_tables().items():
        source_df = source_df.drop("loaded_at")
        stored_df = spark.read.parquet(f"{tmp_path}/raw_{name}.parquet").select(
            source_df.columns
        )
        assert stored_df.dtypes == source_df.dtypes
        assert_rows_equal(stored_df, source_df)


def test_read_json_infers_date_columns(spark, tmp_path):
    path = tmp_path / "customers.json"
    schema = SOURCE_SCHEMAS["customers"]
    rows = [("C1", "2024-01-01", None, "2023-02-29", "1-9", day("2024-02-29"))]
    rows.append(("C2", "Acme", None, None, "1-9", None))
    path.write_text(books.as_json("customers", rows))
    df = read_json_table(spark, str(path)).select(schema.names)
    assert df.schema == schema
    assert_rows_equal(df, rows)


def test_reload_overwrites_previous_load(spark, odd_data, tidy_data, tmp_path):
    jobs.load_raw_json(spark, odd_data, out=str(tmp_path))
    assert spark.read.parquet(f"{tmp_path}/rejected_files.parquet").count() == 7
    jobs.load_raw_json(spark, tidy_data, out=str(tmp_path))
    assert spark.read.parquet(f"{tmp_path}/rejected_files.parquet").count() == 0
    for name, source_df in Dataset(spark, tidy_data).source_tables().items():
        stored_df = spark.read.parquet(f"{tmp_path}/raw_{name}.parquet")
        assert stored_df.dtypes == source_df.drop("loaded_at").dtypes
        assert_rows_equal(stored_df, source_df.drop("loaded_at"))


def test_reads_json_array_with_or_without_schema(spark, tmp_path):
    path = tmp_path / "plans.json"
    path.write_text(books.as_json("plans", books.CLEAN_PLANS, indent=2))
    schema = SOURCE_SCHEMAS["plans"]
    assert_rows_equal(read_json_table(spark, str(path), schema), books.CLEAN_PLANS)
    assert_rows_equal(
        read_json_table(spark, str(path)).select(schema.names), books.CLEAN_PLANS
    )
    path.write_text('[{"plan_id": 1}, {"plan')
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED"):
        read_json_table(spark, str(path), schema).collect()


@pytest.fixture
def awkward(spark):
    rows = [(text, day("2024-02-29") if text else None, 5) for text in EDGE_CASE_TEXTS]
    return create_small_table(spark, rows, "text string, on date, amount bigint")


def test_json_round_trip_preserves_nulls_dates_and_text(awkward, tmp_path):
    assert_rows_equal(write_json_table(awkward, str(tmp_path)), awkward)
    lines = [
        line
        for file in tmp_path.glob("*.json")
        for line in file.read_bytes().splitlines()
    ]
    records = [json.loads(line) for line in lines]
    assert {"text": None, "on": None, "amount": 5} in records
    assert {"text": " ", "on": "2024-02-29", "amount": 5} in records


def test_detects_corrupt_copy_with_identical_profile(spark):
    source_df = create_small_table(
        spark, [("a", None), ("b", "c"), ("b", "c")], "x string, y string"
    )
    corrupt_df = create_small_table(
        spark, [(None, "a"), ("b", "c"), ("b", "c")], "x string, y string"
    )
    report_df = verify_copies(
        {"bad": source_df, "good": source_df}, {"bad": corrupt_df, "good": source_df}
    )
    assert_rows_equal(report_df, [("bad", 3, 1, 5, 2), ("good", 3, 1, 5, 0)])


def read_csv_rows(csv_dir) -> list[dict]:
    rows = []
    for path in sorted(csv_dir.glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


def test_csv_preserves_text_for_spark_and_stdlib_readers(spark, awkward, tmp_path):
    write_csv(awkward, str(tmp_path), "text")
    assert_rows_equal(read_csv(spark, str(tmp_path), awkward.schema), awkward)
    texts = sorted(text for text in EDGE_CASE_TEXTS if text is not None)
    assert [row["text"] for row in read_csv_rows(tmp_path)] == [*texts, ""]


def test_csv_part_files_are_globally_sorted_in_filename_order(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    df = session.range(3000, numPartitions=6).selectExpr("greatest(hash(id), 0) AS n")
    write_csv(df, str(tmp_path), "n")
    numbers = [int(row["n"]) for row in read_csv_rows(tmp_path)]
    assert len(list(tmp_path.glob("*.csv"))) == 8
    assert numbers == sorted(row.n for row in df.collect())


def test_single_csv_file_is_byte_identical_regardless_of_row_order(spark, tmp_path):
    rows = [
        (None, 1e10),
        ("", -0.0),
        (" a ", 0.1),
        ('b"\r\n', None),
        ("c,é", 2.0),
        ("d\n", 3.0),
    ]
    records = ["text,n", '"",0.0', " a ,0.1", '"b""\r\n",', '"c,é",2.0', '"d\n",3.0']
    records.append(",10000000000.0")
    path = tmp_path / "out.csv"
    for input_rows in (rows, rows[::-1]):
        df = create_small_table(spark, input_rows, "text string, n double")
        write_csv_file(df, str(path), ["text"])
        assert (
            path.read_bytes() == "".join(f"{record}\n" for record in records).encode()
        )
    assert_rows_equal(read_csv(spark, str(path), df.schema), rows)
    assert_rows_equal(
        read_csv_records(spark, [str(path)]).drop("file_name"), enumerate(records)
    )
    write_csv_file(df.limit(0), str(path), ["text"])
    assert path.read_text() == "text,n\n"


def test_dashboard_export_uses_fixed_filenames(spark, tidy_data, tmp_path):
    records_df = jobs.dashboard_csv_files(
        spark, tidy_data, CLEAN_WINDOW, out=str(tmp_path)
    )
    assert {path.stem for path in tmp_path.glob("[!.]*")} == set(
        publish.DASHBOARD_FILES
    )
    assert_rows_equal(
        records_df.filter("file_name = 'churn_by_month.csv'").drop("file_name"),
        [
            (0, "churn_month,plan_name,churned_subscriptions,avg_days_to_churn"),
            (1, "2024-02-01,Enterprise,1,15.0"),
            (2, "2024-04-01,Pro,1,75.0"),
            (3, "2024-05-01,Pro,2,105.5"),
        ],
    )


def test_export_computes_each_invoice_once(spark, odd_data, tmp_path):
    raw_tables = Dataset(spark, odd_data).source_tables()
    udf_calls = spark.sparkContext.accumulator(0)
    models = warehouse.build_marts(raw_tables, DEFAULT_WINDOW) | {
        "raw_invoices": raw_tables["invoices"]
    }
    instrumented_date = F.udf(
        lambda invoice_date: udf_calls.add(1) or invoice_date, "date"
    )("invoice_date")
    models["fct_invoices"] = models["fct_invoices"].withColumn(
        "invoice_date", instrumented_date
    )
    extracts = publish.export_csv(models, str(tmp_path))
    assert udf_calls.value == raw_tables["invoices"].count()
    dates = [row["invoice_date"] for row in read_csv_rows(tmp_path / "invoices")]
    assert dates == sorted(dates) and len(list(tmp_path.glob("invoices/*.csv"))) > 1
    assert (tmp_path / "mrr_by_month.csv").is_file()
    assert_matches_sql(extracts["invoices"], odd_data, "fct_invoices")
    assert_matches_sql(extracts["mrr_by_month"], odd_data, "mrr_snapshot")


def test_derived_source_tables_have_consecutive_ids(spark, tidy_data, tmp_path):
    jobs.build_source_tables(spark, tidy_data, CLEAN_WINDOW, out=str(tmp_path))
    table_specs = {
        "subscriptions": ("SUB_{:06d}", 11, ["customer_id", "valid_from"]),
        "subscription_events": ("EVT_{:06d}", 15, ["subscription_id", "event_date"]),
        "invoices": ("INV_{:08d}", 29, ["subscription_id", "invoice_date"]),
    }
    for name, (id_format, row_count, sort_columns) in table_specs.items():
        written_df = read_json_table(
            spark, f"{tmp_path}/{name}", SOURCE_SCHEMAS[name], lines=True
        )
        rows = written_df.orderBy(sort_columns).collect()
        assert [row[0] for row in rows] == [
            id_format.format(n + 1) for n in range(row_count)
        ]
        assert {row.subscription_id for row in rows} == {
            f"SUB_{n + 1:06d}" for n in range(11)
        }

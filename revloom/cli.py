"""Recurring-revenue analytics from the command line."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from datetime import date

from revloom.plans.refresh import STEPS, RefreshJob, StepError
from revloom.quality.suite import ValidationResult
from revloom.queries.catalog import all_queries
from revloom.queries.jobs import data_test_suite
from revloom.session import build_session
from revloom.sources.uploads import read_upload_folder
from revloom.window import DEFAULT_WINDOW, ReportingWindow


def _window(options: argparse.Namespace) -> ReportingWindow:
    return ReportingWindow(options.start, options.end)


def _run_list(options: argparse.Namespace) -> int:
    for name, query in all_queries().items():
        print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")
    return 0


def _run_query(options: argparse.Namespace) -> int:
    query = all_queries()[options.name]
    query_params = inspect.signature(query).parameters
    if options.out and "out" not in query_params:
        print(
            f"{options.name} stores nothing; use --save to keep its result",
            file=sys.stderr,
        )
        return 2
    cli_kwargs = {"window": _window(options), "out": options.out}
    query_kwargs = {
        name: value for name, value in cli_kwargs.items() if name in query_params
    }
    result = query(build_session(), options.data_dir, **query_kwargs)
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(options.show, truncate=False)
    return 0


def _test(options: argparse.Namespace) -> int:
    results = data_test_suite(build_session(), options.data_dir, _window(options))
    validation = ValidationResult.of(results)
    for name in validation.failed_tests:
        print(f"FAIL {name}: {validation.failures[name]}")
    print(f"{len(validation.failed_tests)} of {len(validation.failures)} tests failed")
    return 0 if validation.passed else 1


def _attempt(options: argparse.Namespace) -> RefreshJob:
    spark = build_session()
    uploads_path = options.uploads.rstrip("/")
    window = _window(options)
    if options.lines:
        return RefreshJob.of_json_lines(spark, uploads_path, options.out, window)
    is_table = uploads_path.endswith(".parquet")
    files = (
        spark.read.parquet(uploads_path)
        if is_table
        else read_upload_folder(spark, uploads_path)
    )
    return RefreshJob.of_uploads(files, options.out, window)


def _run_refresh(options: argparse.Namespace) -> int:
    job = _attempt(options)
    try:
        if options.only:
            job.run_step(options.only)
        elif options.resume:
            job.resume(options.until)
        else:
            job.run(options.until)
    except StepError as error:
        print(error, file=sys.stderr)
        return 1
    progress = job.progress()
    for step, record in progress.items():
        unit = "failures" if step == "test" else "rows"
        print(
            f"{step:8}{record.state:9}{record.row_count} {unit} (attempt {record.attempt})"
        )
    return 1 if any(record.state == "failed" for record in progress.values()) else 0


def _build_parser() -> argparse.ArgumentParser:
    window_parser = argparse.ArgumentParser(add_help=False)
    for flag, default in {
        "--start": DEFAULT_WINDOW.start,
        "--end": DEFAULT_WINDOW.end,
    }.items():
        help_text = f"{flag[2:]} of the reporting window (default {default})"
        window_parser.add_argument(
            flag, type=date.fromisoformat, default=default, help=help_text
        )

    parser = argparse.ArgumentParser(prog="revloom", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")
    commands.add_parser("list", help="list the queries and jobs").set_defaults(
        run=_run_list
    )

    query = commands.add_parser(
        "query", parents=[window_parser], help="run one query or job"
    )
    query.add_argument("name", choices=all_queries(), metavar="name")
    query.add_argument("data_dir", help="folder of Parquet tables")
    query.add_argument("--out", help="folder in which a job keeps its tables")
    query.add_argument("--save", help="new Parquet folder for the whole result")
    query.add_argument(
        "--show", type=int, default=50, help="rows to print when not saving"
    )
    query.set_defaults(run=_run_query)

    test = commands.add_parser(
        "test", parents=[window_parser], help="run the 59 data tests"
    )
    test.add_argument("data_dir", help="folder of Parquet tables")
    test.set_defaults(run=_test)

    refresh = commands.add_parser(
        "refresh", parents=[window_parser], help="load, build, test and export"
    )
    refresh.add_argument(
        "uploads", help="folder of JSON files, or a .parquet table of them"
    )
    refresh.add_argument(
        "out", help="folder for the raw tables, the warehouse and the extracts"
    )
    refresh.add_argument(
        "--lines", action="store_true", help="the files hold one object per line"
    )
    refresh.add_argument(
        "--until", choices=STEPS, default=STEPS[-1], help="last step to run"
    )
    mode = refresh.add_mutually_exclusive_group()
    mode.add_argument(
        "--resume", action="store_true", help="skip the steps already done"
    )
    mode.add_argument("--only", choices=STEPS, help="run just this step")
    refresh.set_defaults(run=_run_refresh)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status, which is 1 if a step or data test failed."""
    logging.basicConfig(format="%(levelname)s %(message)s")
    options = _build_parser().parse_args(argv)
    return options.run(options)

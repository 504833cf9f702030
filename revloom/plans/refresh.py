"""Run the end-to-end refresh, from uploads to published extracts, in four restartable steps."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping
from dataclasses import asdict, dataclass
from functools import partial
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from revloom.operators.skew import estimate_input_bytes
from revloom.operators.tables import row_counts
from revloom.plans import publish, warehouse
from revloom.plans.load import load_json_lines, load_raw
from revloom.sources.dataset import Dataset
from revloom.sources.json_tables import read_json_tables
from revloom.sources.storage import Journal
from revloom.window import DEFAULT_WINDOW, ReportingWindow

logger = logging.getLogger(__name__)

STEPS = ("load", "build", "test", "export")


class StepError(RuntimeError):
    """Raised when a step cannot start or complete. Failing data tests do not raise this error."""

    def __init__(self, step: str, problem: str) -> None:
        super().__init__(f"Step '{step}' {problem}")
        self.step = step


@dataclass(frozen=True)
class StepRecord:
    """A step's attempt number and state ('started', 'done', 'failed' or 'skipped').

    ``row_count`` is the number of rows written or, for the test step, the number of failures.
    """

    attempt: int
    state: str
    row_count: int = 0


def total_rows(tables: Mapping[str, DataFrame]) -> int:
    """Return the total row count across ``tables``."""
    return sum(row.row_count for row in row_counts(tables).collect()) if tables else 0


def _fingerprint_inputs(inputs: Iterable[DataFrame]) -> str:
    """Hash the file names and total size of each input without reading the files."""
    file_metadata = [
        (sorted(df.inputFiles()), estimate_input_bytes(df)) for df in inputs
    ]
    return sha256(repr(file_metadata).encode()).hexdigest()


class RefreshJob:
    """A single attempt to refresh ``folder``. ``load`` writes the raw tables to a given folder.

    Steps share state only through storage, so a new attempt in another process can resume where
    this one stopped. A step is marked as started before it writes, which invalidates downstream
    steps, and as done only after it finishes. ``source`` identifies the input: progress recorded
    for any other input is ignored.
    """

    def __init__(
        self,
        spark: SparkSession,
        load: Callable[[str], object],
        folder: str,
        window: ReportingWindow = DEFAULT_WINDOW,
        source: str | None = None,
    ) -> None:
        self._spark = spark
        self._load_into = load
        self._window = window
        self._source = source
        self._raw = Dataset(self._spark, f"{folder}/raw")
        self._warehouse = f"{folder}/warehouse"
        self._test_results = f"{folder}/test_results.parquet"
        self._extracts = f"{folder}/extracts"
        self._journal = Journal(self._spark, f"{folder}/progress")
        self._attempt = 1 + max(
            (step.attempt for step in self.progress().values()), default=0
        )

    @classmethod
    def of_uploads(
        cls, files: DataFrame, folder: str, window: ReportingWindow = DEFAULT_WINDOW
    ) -> RefreshJob:
        """Create a refresh job that loads uploaded JSON array ``files``."""
        return cls(
            files.sparkSession,
            partial(load_raw, files),
            folder,
            window,
            _fingerprint_inputs([files]),
        )

    @classmethod
    def of_json_lines(
        cls,
        spark: SparkSession,
        source: str,
        folder: str,
        window: ReportingWindow = DEFAULT_WINDOW,
    ) -> RefreshJob:
        """Create a refresh job that loads the JSON Lines datasets in ``source``."""
        fingerprint = _fingerprint_inputs(read_json_tables(spark, source).values())
        return cls(
            spark, partial(load_json_lines, spark, source), folder, window, fingerprint
        )

    def progress(self) -> dict[str, StepRecord]:
        """Return the stored step records, or only the load step's if the window has changed."""
        latest_entry = self._journal.latest()
        if latest_entry is None or latest_entry.get("source") != self._source:
            return {}
        reusable_steps = (
            STEPS if latest_entry["window"] == self._period() else STEPS[:1]
        )
        steps = latest_entry["steps"]
        return {
            step: StepRecord(**steps[step]) for step in reusable_steps if step in steps
        }

    def models(self) -> dict[str, DataFrame]:
        """Return the stored raw tables and models."""
        return warehouse.open_warehouse(
            self._spark, self._raw.source_tables(), self._warehouse
        )

    def test_results(self) -> DataFrame:
        """Return the stored failure count for each data test."""
        return self._spark.read.parquet(self._test_results)

    def run(self, until: str = STEPS[-1]) -> dict[str, StepRecord]:
        """Run all steps through ``until`` as attempt 1, ignoring any previous progress."""
        self._attempt = 1
        return self._run(STEPS[: STEPS.index(until) + 1])

    def resume(self, until: str = STEPS[-1]) -> dict[str, StepRecord]:
        """Run the remaining steps through ``until``."""
        return self._run(STEPS[self._steps_done() : STEPS.index(until) + 1])

    def run_step(self, step: str) -> StepRecord:
        """Run a single step. All upstream steps must be done."""
        num_completed = self._steps_done()
        if num_completed < STEPS.index(step):
            raise StepError(
                step, f"cannot start until '{STEPS[num_completed]}' is done"
            )
        self._record(step, "started")
        handlers = dict(zip(STEPS, [self._load, self._build, self._test, self._export]))
        try:
            row_count = handlers[step]()
        except Exception as error:
            raise StepError(step, f"failed: {error}") from error
        return self._record(
            step, "failed" if step == "test" and row_count else "done", row_count
        )

    def _run(self, steps: tuple[str, ...]) -> dict[str, StepRecord]:
        halted = False
        for step in steps:
            if halted:
                self._record(step, "skipped")
            elif self.run_step(step).state == "failed":
                logger.warning("The refresh halted at step '%s'", step)
                halted = True
        return self.progress()

    def _steps_done(self) -> int:
        return sum(record.state == "done" for record in self.progress().values())

    def _period(self) -> str:
        return f"{self._window.start}/{self._window.end}"

    def _record(self, step: str, state: str, row_count: int = 0) -> StepRecord:
        progress = self.progress()
        record = StepRecord(self._attempt, state, row_count)
        steps = {name: asdict(progress[name]) for name in STEPS[: STEPS.index(step)]}
        steps[step] = asdict(record)
        self._journal.append(
            {"source": self._source, "window": self._period(), "steps": steps}
        )
        logger.info("Step '%s' %s", step, state)
        return record

    def _load(self) -> int:
        self._load_into(self._raw.folder)
        return total_rows(self._raw.source_tables())

    def _build(self) -> int:
        models = warehouse.build_warehouse(
            self._raw.source_tables(), self._warehouse, self._window
        )
        return total_rows({name: models[name] for name in warehouse.TABLES})

    def _test(self) -> int:
        return publish.run_data_tests(
            self.models(), self._window, self._test_results
        ).total_failures

    def _export(self) -> int:
        return total_rows(publish.export_csv(self.models(), self._extracts))

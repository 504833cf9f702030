"""Apply vectorised functions to a text column in size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 2**20

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SLICES_PER_BATCH = 4


def _slice_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        slice_ids = sizes_to_offsets(sizes)[:-1] // SLICE_BYTES
        for start, stop in pairwise(find_run_offsets(slice_ids)):
            yield batch.slice(start, stop - start)


def map_slices(
    df: DataFrame,
    column: str,
    func: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` via ``mapInArrow`` to slices with about ``SLICE_BYTES`` of ``column`` each.

    Rows are never split. If the session has no Arrow batch byte limit, a small one is set because
    both the JVM and the Python worker buffer several batches at once.
    """
    conf = df.sparkSession.conf
    if conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        conf.set(_MAX_BATCH_BYTES_CONF, _SLICES_PER_BATCH * SLICE_BYTES)
    return df.mapInArrow(lambda batches: func(_slice_batches(batches, column)), schema)


def annotate_texts(
    df: DataFrame,
    keep_cols: Sequence[str],
    column: str,
    func: Callable[[pa.Array], Sequence],
    fields_ddl: str,
) -> DataFrame:
    """Return ``keep_cols`` plus the ``fields_ddl`` fields computed by ``func`` from ``column``.

    ``func`` takes a text array with nulls replaced by empty strings and returns one array per field.
    """
    schema = StructType(
        [*df.select(*keep_cols).schema, *StructType.fromDDL(fields_ddl)]
    )
    arrow_schema = to_arrow_schema(schema)

    def annotate_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            computed = func(get_text_array(batch, column))
            yield pa.record_batch(
                [*batch.select(keep_cols).columns, *computed], schema=arrow_schema
            )

    return map_slices(
        df.select(*keep_cols, F.col(column).cast("string")),
        column,
        annotate_batches,
        schema,
    )


def filter_by_text(
    docs: DataFrame, predicate: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Filter ``docs`` to rows whose ``text`` satisfies ``predicate``, preserving all columns."""
    # Rename columns by position because the original names may be duplicated or contain dots.
    renamed = docs.toDF(*[f"c{i}" for i in range(len(docs.columns))])
    column = renamed.columns[docs.columns.index("text")]

    def filter_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(predicate(get_text_array(batch, column)))

    return map_slices(renamed, column, filter_batches, renamed.schema).toDF(
        *docs.columns
    )


def get_text_array(batch: pa.RecordBatch, column: str) -> pa.Array:
    """Return a column as a string array, replacing nulls with empty strings."""
    return batch[column].cast(pa.string()).fill_null("")


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array."""
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_run_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the run offsets."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal ``values``."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def sum_runs(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer values in each run, returning 0 for an empty run."""
    return np.diff(sizes_to_offsets(values)[offsets])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)``."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)

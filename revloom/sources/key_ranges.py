"""Range-partitioned Parquet storage with per-file min/max key statistics for file pruning."""

from __future__ import annotations

import json
from bisect import bisect_left, bisect_right
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from revloom.sources.storage import Journal

ROWS_PER_FILE_CONF = "spark.revloom.rowsPerFile"


def write_range_partitioned(df: DataFrame, path: str, key: str) -> None:
    """Write a new directory sorted by a string or integer ``key`` and record per-file min/max."""
    spark = df.sparkSession
    max_rows_per_file = spark.conf.get(ROWS_PER_FILE_CONF, "1000000")
    sorted_df = df.repartitionByRange(key).sortWithinPartitions(key)
    sorted_df.write.option("maxRecordsPerFile", max_rows_per_file).parquet(path)
    written_df = spark.read.schema(df.schema).parquet(path).filter(F.isnotnull(key))
    ranges = written_df.groupBy(F.col("_metadata.file_name")).agg(
        F.min(key), F.max(key)
    )
    Journal(spark, f"{path}/_ranges").append(
        {name: bounds for name, *bounds in ranges.collect()}
    )


def _bisect_right(value: Column, bounds: Sequence, dtype: DataType) -> Column:
    """Count the sorted ``bounds`` less than or equal to ``value`` using binary search."""
    bounds_array = F.from_json(F.lit(json.dumps(bounds)), ArrayType(dtype))
    steps = F.lit([2**bit for bit in reversed(range(len(bounds).bit_length() + 1))])

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(bounds_array, index + step - 1) <= value, index + step
        ).otherwise(index)

    return F.aggregate(steps, F.lit(0), advance)


def find_files_for_keys(
    keys: DataFrame, folders: Sequence[str]
) -> tuple[list[str], Column]:
    """Return files whose range contains any of ``keys``, and a predicate for Parquet page skipping.

    Keys are bucketed by the file range boundaries. Any range containing a key also contains the
    minimum key of its bucket, so only one row per bucket is collected. The data sent to the driver
    therefore scales with the number of files rather than the number of keys.
    """
    spark, (field,) = keys.sparkSession, keys.schema
    key, file_ranges = F.col(field.name), {}
    for folder in folders:
        file_stats = Journal(spark, f"{folder}/_ranges").latest()
        if file_stats is None:
            return list(folders), F.lit(True)
        file_ranges |= {
            f"{folder}/{name}": key_range for name, key_range in file_stats.items()
        }
    bounds = sorted(
        {bound for key_range in file_ranges.values() for bound in key_range}
    )
    buckets = keys.dropna().groupBy(
        _bisect_right(key, bounds, field.dataType).alias("stretch")
    )
    bucket_stats = buckets.agg(
        F.min(key).alias("low"), F.max(key).alias("high")
    ).collect()
    min_keys = sorted(row.low for row in bucket_stats)
    candidate_files = [
        path
        for path, (file_min, file_max) in file_ranges.items()
        if bisect_left(min_keys, file_min) < bisect_right(min_keys, file_max)
    ]
    return candidate_files, (
        key.between(min_keys[0], max(row.high for row in bucket_stats))
        if bucket_stats
        else F.lit(False)
    )

"""Keep task sizes bounded as tables grow, for operations that hold all their rows in memory.

Spark sizes tasks by compressed bytes. An ID takes a few bytes in a file or a shuffle and over a
hundred in a sort or a hash table, so a task of the default size can need gigabytes.
"""

from __future__ import annotations

from math import ceil
from threading import Lock

from pyspark.sql import Column, DataFrame

from revloom.operators.skew import (
    TASK_BYTES_CONF,
    build_hot_key_predicate,
    estimate_input_bytes,
    is_small_table,
    get_conf,
    get_shuffle_partitions,
)
from revloom.sources.storage import pin

_UNKNOWN_SIZE = 2**63 - 1
_PARTITION_SIZE_CONFS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize",
)
_INITIAL_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

_conf_lock = Lock()


def estimate_num_tasks(df: DataFrame) -> int:
    """Estimate one task per ``spark.revloom.taskBytes`` of input; 1 for small or unknown sizes."""
    input_bytes = estimate_input_bytes(df)
    if is_small_table(df) or input_bytes >= _UNKNOWN_SIZE:
        return 1
    return ceil(input_bytes / get_conf(df, TASK_BYTES_CONF))


def aggregate_in_small_tasks(df: DataFrame, key: str, agg_expr: Column) -> DataFrame:
    """Compute ``agg_expr`` per ``key``, for data where most keys have only one or two rows.

    Partial aggregation would sort a whole file split and barely reduce it, so large tables are
    repartitioned by key first. Hot keys are still partially aggregated before their shuffle.
    """
    num_tasks = 1 if df.isStreaming else estimate_num_tasks(df)
    if num_tasks <= df.sparkSession.sparkContext.defaultParallelism:
        return df.groupBy(key).agg(agg_expr)
    is_hot_key = build_hot_key_predicate(df, [key])
    non_skewed = df if is_hot_key is None else df.filter(~is_hot_key)
    aggregated = non_skewed.repartition(num_tasks, key).groupBy(key).agg(agg_expr)
    return (
        aggregated
        if is_hot_key is None
        else aggregated.unionByName(df.filter(is_hot_key).groupBy(key).agg(agg_expr))
    )


def checkpoint_in_small_tasks(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` with scan and shuffle partitions limited to ``spark.revloom.taskBytes``.

    Scans and the shuffle inside an aggregate can only be sized through session config. It is
    overridden for this write and then restored, so concurrent jobs may also get smaller tasks.
    """
    num_tasks = estimate_num_tasks(df)
    task_bytes = get_conf(df, TASK_BYTES_CONF)
    if num_tasks == 1:
        return pin(df)
    conf = df.sparkSession.conf
    parse_bytes = getattr(
        df.sparkSession._jvm, "org.apache.spark.util.Utils"
    ).byteStringAsBytes
    with _conf_lock:
        overrides = {
            name: min(task_bytes, parse_bytes(conf.get(name)))
            for name in _PARTITION_SIZE_CONFS
        }
        overrides[_INITIAL_PARTITIONS_CONF] = max(
            num_tasks,
            int(conf.get(_INITIAL_PARTITIONS_CONF, None) or get_shuffle_partitions(df)),
        )
        original_conf = {name: conf.get(name, None) for name in overrides}
        try:
            for name, value in overrides.items():
                conf.set(name, value)
            return pin(df)
        finally:
            for name, value in original_conf.items():
                if value is None:
                    conf.unset(name)
                else:
                    conf.set(name, value)

"""SparkSession setup and concurrent job execution."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Prefer shuffled hash join over sort-merge join when build-side partitions fit this limit.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # A refresh compiles several hundred stages, exceeding the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site costs several JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the recommended (but not required) settings."""
    builder = SparkSession.builder.appName("revloom")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()
    sc = spark.sparkContext
    partitions_conf = "spark.sql.shuffle.partitions"
    if sc.master.startswith("local") and spark.conf.get(partitions_conf, None) is None:
        spark.conf.set(partitions_conf, sc.defaultParallelism)
    return spark


def run_concurrently(
    spark: SparkSession, jobs: Mapping[str, Callable[[], T]]
) -> dict[str, T]:
    """Run independent jobs concurrently so small jobs can use cores left idle by large ones.

    Waits for all jobs to finish before returning or raising.
    """
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        futures = {
            name: pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for name, job in jobs.items()
        }
    return {name: future.result() for name, future in futures.items()}

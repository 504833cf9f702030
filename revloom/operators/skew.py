"""Skew-aware joins and row replication that stay parallel when the data has hot keys.

A single reseller subscription can account for 10% or more of all invoices, and null keys cause
similar skew. The statistics collected here only affect how rows are distributed, never the results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SMALL_TABLE_BYTES_CONF = "spark.revloom.smallTableBytes"
HOT_KEY_ROWS_CONF = "spark.revloom.hotKeyRows"
TASK_BYTES_CONF = "spark.revloom.taskBytes"
TASK_ROWS_CONF = "spark.revloom.taskRows"
_CONF_DEFAULTS = {
    SMALL_TABLE_BYTES_CONF: 20 * 2**20,
    HOT_KEY_ROWS_CONF: 100_000,
    TASK_BYTES_CONF: 8 * 2**20,
    TASK_ROWS_CONF: 2_000_000,
}

# A key outside the top 1,000 holds under 0.1% of the rows and gets no skew handling.
_MAX_HOT_KEYS = 1000
_SAMPLED_ROWS_PER_HOT_KEY = 100
_MAX_SMALL_TABLE_PARTITIONS = 32


def get_conf(df: DataFrame, name: str) -> int:
    """Return the session's value for one of this module's config keys, or its default."""
    return int(df.sparkSession.conf.get(name, str(_CONF_DEFAULTS[name])))


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total input size of ``df``. Inputs of unknown size count as very large.

    Spark's own estimate multiplies the sizes of joined tables, so a table joined to its prices
    would never count as small. The sum of the inputs bounds any result without row fan-out.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (leaves.apply(i).computeStats().sizeInBytes() for i in range(leaves.size()))
    return sum(int(str(size)) for size in sizes)


def is_small_table(df: DataFrame) -> bool:
    """Return whether the inputs of ``df`` fit in ``spark.revloom.smallTableBytes``."""
    return estimate_input_bytes(df) <= get_conf(df, SMALL_TABLE_BYTES_CONF)


def repartition_if_small(df: DataFrame, key: str | Column) -> DataFrame:
    """Repartition a small table by an evenly distributed ``key`` before expensive per-row work.

    A small table is read by only one or two tasks. A large one has enough splits and is unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or not is_small_table(df):
        return df
    return df.repartition(min(parallelism, _MAX_SMALL_TABLE_PARTITIONS), key)


def build_hot_key_predicate(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Build a predicate for keys with about ``spark.revloom.hotKeyRows`` rows or more, if any."""
    threshold = get_conf(df, HOT_KEY_ROWS_CONF)
    sample_threshold = min(threshold, _SAMPLED_ROWS_PER_HOT_KEY)
    key_hash = F.xxhash64(*[F.col(key).cast("string") for key in keys])
    counts = (
        df.select(*keys)
        .sample(sample_threshold / threshold, seed=0)
        .groupBy(key_hash)
        .count()
    )
    hot_key_counts = counts.filter(F.col("count") >= sample_threshold).orderBy(
        F.desc("count")
    )
    hot_hashes = [row[0] for row in hot_key_counts.take(_MAX_HOT_KEYS)]
    return key_hash.isin(hot_hashes) if hot_hashes else None


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Join ``facts`` to a dimension with about one row per key (inner, left, semi or anti join).

    A dimension known to be small is broadcast. Otherwise the hot keys of ``facts`` are salted and
    their dimension rows replicated once per salt. A sort-merge join is used only if a single
    partition of the dimension is too large to hash. When ``facts`` is expensive to compute, pass
    a stored table with the same key distribution as ``skewed_like`` to sample instead.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    dim_bytes = estimate_input_bytes(dimension)
    broadcast_limit = get_conf(facts, SMALL_TABLE_BYTES_CONF)
    if dim_bytes <= broadcast_limit:
        return facts.join(F.broadcast(dimension), join_keys, how)
    if dim_bytes / get_shuffle_partitions(facts) <= broadcast_limit / 2:
        dimension = dimension.hint("shuffle_hash")
    is_hot_key = build_hot_key_predicate(
        facts if skewed_like is None else skewed_like, join_keys
    )
    if is_hot_key is None:
        return facts.join(dimension, join_keys, how)
    # Salt by input partition ID: it spreads even identical rows and is stable across task retries.
    num_salts = F.when(is_hot_key, get_shuffle_partitions(facts)).otherwise(1)
    salted_facts = facts.withColumn("salt", F.spark_partition_id() % num_salts)
    replicated_dim = dimension.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_facts.join(replicated_dim, [*join_keys, "salt"], how).drop("salt")


def replicate_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Replicate each row ``count_col`` (1 or more) times, splitting large counts across tasks."""
    chunk_size = get_conf(df, HOT_KEY_ROWS_CONF)
    offsets = F.sequence(F.lit(0), F.col(count_col) - 1, F.lit(chunk_size))
    chunks = df.withColumn("done", F.explode(offsets))
    chunks = chunks.repartition(get_shuffle_partitions(df), *chunks.columns)
    rows_in_chunk = F.least(F.col(count_col) - F.col("done"), F.lit(chunk_size))
    replicated = chunks.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), rows_in_chunk))
    )
    return replicated.drop(count_col, "done", "copy")

"""Mix sources to target weights by hash-based sampling, using only built-in expressions.

Every document has a sampling hash (``draw``) that orders it randomly within its source. A source's
target is met by full passes over it plus the documents whose hash is below a threshold. The
threshold is found with histograms of word counts by hash: each round refines only the bucket where
the previous round exhausted the budget. Documents are never sorted, and only partial sums are
shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revloom.llm.words import WORD_PATTERN
from revloom.operators.skew import join_dimension
from revloom.sources.storage import pin

MAX_SOURCES = 1_000_000

_SAMPLE_HASH_BITS = 60
_BUCKET_BITS = 12


def _measures(seed: int) -> list[Column]:
    """Return the source (in a struct for null-safe joins), word count and sampling hash columns."""
    word_count = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD_PATTERN))
    sample_hash = F.shiftrightunsigned(
        F.xxhash64("doc_id", "text", F.lit(seed)), 64 - _SAMPLE_HASH_BITS
    )
    return [
        F.struct("source").alias("origin"),
        word_count.cast("long").alias("size"),
        sample_hash.alias("draw"),
    ]


@dataclass(frozen=True)
class Mixture:
    """A sampling plan: document sizes and hashes, plus passes and thresholds by source and budget."""

    sizes: DataFrame
    quotas: DataFrame
    budgets: tuple[float, ...]
    seed: int

    def decisions(self, budget: float) -> DataFrame:
        """Return each document's source size and target, ``copies`` and sampled words (``taken``)."""
        sampled_words = (F.col("copies") * F.col("size")).alias("taken")
        return self._with_copies(self.sizes, budget).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_words,
            "origin.source",
            "copies",
        )

    def apply(self, docs: DataFrame, budget: float) -> DataFrame:
        """Return the mixed corpus: each row of ``docs``, with all its columns, once per copy."""
        sized_docs = docs.select(F.struct("*").alias("row"), *_measures(self.seed))
        repeated_rows = F.array_repeat("row", F.col("copies").cast("int"))
        return self._with_copies(sized_docs, budget).select(F.inline(repeated_rows))

    def _with_copies(self, sized_docs: DataFrame, budget: float) -> DataFrame:
        if budget not in self.budgets:
            raise ValueError(
                f"The mixture was planned for the budgets {self.budgets} only"
            )
        quotas = self.quotas.filter(F.col("budget") == budget)
        copies = F.col("passes") + (F.col("draw") < F.col("threshold")).cast("long")
        return join_dimension(sized_docs, quotas, "origin", "inner").withColumn(
            "copies", F.when(F.col("size") > 0, copies).otherwise(0)
        )


def _source_weight(weights: Sequence[float] | Mapping[str | None, float]) -> Column:
    source = F.col("origin.source")
    if isinstance(weights, Mapping):
        cases = [
            F.when(source.eqNullSafe(name), float(value))
            for name, value in weights.items()
        ]
        return F.coalesce(*cases, F.lit(0.0))
    source_index = F.row_number().over(Window.orderBy(source.asc_nulls_last())) - 1
    return F.lit([float(value) for value in weights])[source_index % len(weights)]


def _allocate_budgets(
    sources: DataFrame, budgets: Sequence[float], max_repeats: int
) -> DataFrame:
    """Allocate each budget by weight, redistributing whatever a source cannot supply.

    Uses water-filling: sources saturate in order of capacity per unit of weight. For each source,
    assuming that all earlier ones are saturated gives a candidate level for the rest. The true
    level is the maximum of those candidates.
    """
    size = F.col("source_size")
    weight = F.col("weight")
    capacity = size * max_repeats
    budget_window = Window.partitionBy("budget")
    asc_window = budget_window.orderBy(
        F.try_divide(capacity, weight).asc_nulls_last(), "origin"
    )
    desc_window = budget_window.orderBy(
        F.try_divide(capacity, weight).desc_nulls_first(), F.desc("origin")
    )
    remaining = F.col("budget") * F.sum(size).over(budget_window) - (
        F.sum(capacity).over(asc_window) - capacity
    )
    level = F.coalesce(F.max("level").over(budget_window), F.lit(0.0))
    target_words = F.round("target").cast("long")
    divisor = F.greatest(size, F.lit(1))
    return (
        sources.withColumn("budget", F.explode(F.lit(list(budgets))))
        .withColumn("level", F.try_divide(remaining, F.sum(weight).over(desc_window)))
        .select(
            "origin", "budget", size, F.least(capacity, level * weight).alias("target")
        )
        .withColumns(
            {
                "passes": F.call_function("div", target_words, divisor),
                "wanted": target_words % divisor,
            }
        )
    )


def _compute_sampling_thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Find the hash threshold that samples closest to ``wanted`` words, per source and budget."""
    join_keys = ["origin", "prefix"]
    remaining = F.col("wanted")
    bucket_words = F.col("words")
    pending = targets.filter(remaining > 0).withColumn("prefix", F.lit(0).cast("long"))
    resolved = []
    for shift in range(_SAMPLE_HASH_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        prefixed = sizes.withColumn(
            "prefix", F.shiftright("draw", shift + _BUCKET_BITS)
        )
        histogram = (
            join_dimension(
                prefixed, pending.select(*join_keys).distinct(), join_keys, "left_semi"
            )
            .groupBy(*join_keys, F.shiftright("draw", shift).alias("bucket"))
            .agg(F.sum("size"), F.min("draw"), F.min("draw") == F.max("draw"))
            .toDF(*join_keys, "bucket", "words", "draw", "single")
            .withColumn(
                "sum",
                F.sum(bucket_words).over(
                    Window.partitionBy(*join_keys).orderBy("bucket")
                ),
            )
        )
        boundaries = pin(
            histogram.join(pending.select(*join_keys, "budget", remaining), join_keys)
            .withColumns(
                {
                    "wanted": remaining - (F.col("sum") - bucket_words),
                    "prefix": F.col("bucket"),
                }
            )
            .filter((remaining >= 0) & (remaining < bucket_words))
        )
        threshold = (
            F.col("draw") + (2 * remaining >= bucket_words).cast("long")
        ).alias("threshold")
        resolved.append(
            boundaries.filter("single").select("origin", "budget", threshold)
        )
        pending = boundaries.filter(~F.col("single"))
        if pending.isEmpty():
            break
    return reduce(DataFrame.unionByName, resolved)


def plan_mixture(
    docs: DataFrame,
    weights: Sequence[float] | Mapping[str | None, float],
    budgets: Sequence[float] = (1.0,),
    max_repeats: int = 2,
    seed: int = 0,
) -> Mixture:
    """Plan how often to sample each document for each budget, a multiple of the total word count.

    ``weights`` maps sources to weights (others get 0), or is a list cycled over the sources in code
    point order, nulls last. No document is sampled more than ``max_repeats`` times, and any
    shortfall is redistributed to the other sources by weight. Documents are never split, so a
    source misses its target by at most half a document. Mixtures are nested: a larger budget only
    adds copies.

    Null is treated as a separate source. A text that is null or has no words has size 0 and is
    never sampled. Long texts are not truncated. Rows with the same ``doc_id`` and ``text`` each
    count, but are sampled together as one document. The result does not depend on partitioning or
    on other columns, and empty input gives empty output. Raises ``ValueError`` if there are more
    than ``MAX_SOURCES`` sources.
    """
    budgets = tuple(dict.fromkeys(map(float, budgets)))
    sizes = pin(docs.select("doc_id", *_measures(seed)))
    sources = sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
    if sources.count() > MAX_SOURCES:
        raise ValueError(f"More than {MAX_SOURCES} sources; group them before mixing")
    targets = pin(
        _allocate_budgets(
            sources.withColumn("weight", _source_weight(weights)), budgets, max_repeats
        )
    )
    quotas = targets.join(
        _compute_sampling_thresholds(sizes, targets), ["origin", "budget"], "left"
    )
    return Mixture(
        sizes, pin(quotas.drop("wanted").fillna({"threshold": 0})), budgets, seed
    )

"""Shared classifier training utilities: fold assignment, balanced sampling and an optimiser."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_CLASSES = 1000


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold`` (CRC-32 of its string form). False for null."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def balanced_sample(
    df: DataFrame, label_col: str, row_hash: Column, max_rows: int
) -> DataFrame:
    """Sample at most ``max_rows`` labelled rows by ``row_hash``, roughly balanced across classes.

    A class smaller than its quota is included in full, and the unused quota goes to the others.
    Rows are filtered within their partitions, so only the sampled rows are shuffled.
    """
    labelled = df.filter(F.col(label_col).isNotNull())
    class_counts = (
        labelled.groupBy(label_col)
        .count()
        .orderBy("count", label_col)
        .take(MAX_CLASSES + 1)
    )
    if len(class_counts) > MAX_CLASSES:
        raise ValueError(f"{label_col} has more than {MAX_CLASSES} different values")
    if not class_counts:
        return labelled.limit(0)
    sample_rates, remaining = [], max_rows
    for i, (label, count) in enumerate(class_counts):
        quota = min(count, remaining / (len(class_counts) - i))
        sample_rates += [F.lit(label), F.lit(quota / count)]
        remaining -= quota
    priority = (
        F.shiftrightunsigned(row_hash, 11)
        / 2**53
        / F.create_map(*sample_rates)[F.col(label_col)]
    )
    return labelled.filter(priority < 1).orderBy(priority, label_col).limit(max_rows)


class Adam:
    """Adam optimiser that updates ``weights`` in place."""

    def __init__(self, weights: Sequence[np.ndarray], damping: float = 1e-8) -> None:
        self._slots = [
            (array, np.zeros_like(array), np.zeros_like(array)) for array in weights
        ]
        self._damping = damping
        self._steps = 0

    def step(self, gradients: Sequence[np.ndarray], learning_rate: float) -> None:
        self._steps += 1
        for (weights, first_moment, second_moment), gradient in zip(
            self._slots, gradients
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            scale = np.sqrt(second_moment / (1 - 0.99**self._steps)) + self._damping
            weights -= learning_rate * first_moment / (1 - 0.9**self._steps) / scale

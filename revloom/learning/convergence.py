"""Fit logistic regressions to convergence rather than for a fixed number of iterations."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import DataFrame


def fit_until_converged(
    estimator: LogisticRegression, train_df: DataFrame, most_iterations: int = 2000
) -> LogisticRegressionModel:
    """Fit to the estimator's tolerance, raising RuntimeError if the iteration limit is reached."""
    model = estimator.setMaxIter(most_iterations).fit(train_df)
    if model.summary.totalIterations >= most_iterations:
        raise RuntimeError(f"The fit did not converge in {most_iterations} iterations")
    return model

"""Recurring-revenue analytics on Spark: subscription history, MRR, churn, retention and billing."""

from revloom.sources.dataset import Dataset
from revloom.window import DEFAULT_WINDOW, ReportingWindow

__all__ = ["DEFAULT_WINDOW", "Dataset", "ReportingWindow"]

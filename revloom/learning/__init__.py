"""Statistical models of churn and revenue, fitted to features and aggregates computed in Spark."""

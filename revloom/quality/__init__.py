"""Data quality: row-level checks, reconciliations, the test suite and history repair."""

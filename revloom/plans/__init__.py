"""Jobs that persist their results: loads, warehouse builds, incremental merges and exports."""

"""Data I/O: table schemas, JSON uploads, CSV extracts and table storage."""

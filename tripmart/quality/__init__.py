"""Data quality checks and repairs for files, records, keys and deliveries."""

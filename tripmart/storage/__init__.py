"""Storage layer: scratch space, Parquet sinks and a warehouse with atomic multi-table commits."""

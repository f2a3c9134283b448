"""Batch jobs that write data: ingest, transform, load and warehouse maintenance."""

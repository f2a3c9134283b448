"""Structured Streaming jobs that incrementally update warehouse tables as files arrive.

Most jobs must handle arbitrarily late data, so a watermark cannot bound the state store. They keep
their state in warehouse tables partitioned by month instead, and each micro-batch rewrites only the
affected partitions.
"""

"""Turn raw bike-share trip logs into a star schema and report on it, with PySpark."""

__version__ = "0.1.0"

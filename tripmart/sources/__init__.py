"""Readers for the landed tables, raw CSV files and zip archives."""

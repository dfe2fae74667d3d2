"""Scans and sinks: landed pages, the review dump, Parquet, JSON and CSV."""

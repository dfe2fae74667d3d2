"""Incremental jobs on Structured Streaming: review ingest and catalog merge."""

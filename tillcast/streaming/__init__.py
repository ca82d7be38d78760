"""Incremental ingest of arriving log files with Structured Streaming."""

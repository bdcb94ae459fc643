"""Incremental loads and metrics aggregation with Structured Streaming."""

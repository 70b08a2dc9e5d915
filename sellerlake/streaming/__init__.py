"""Incremental ingestion and late-update merging with Structured Streaming."""

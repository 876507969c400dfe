"""Structured Streaming jobs: upserts, windows and incremental ingest."""

"""Structured Streaming jobs: raw ingest, clean-table upserts, hourly counts."""

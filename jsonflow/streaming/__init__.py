"""Structured Streaming jobs: routing, incremental ingest, running totals, windows and dedup."""

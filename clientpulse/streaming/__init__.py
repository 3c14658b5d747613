"""Structured Streaming jobs: the ingest fan-out and stateful running totals."""

"""Structured Streaming jobs: restartable ingest, classification, counts."""

"""Structured Streaming jobs: ingest, landing, and results updated incrementally from the topic."""

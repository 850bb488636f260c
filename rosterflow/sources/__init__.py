"""Data sources: HTTP endpoints, message brokers and stored tables."""

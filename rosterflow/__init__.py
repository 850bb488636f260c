"""Rosterflow: a Spark pipeline that ingests user profiles from an HTTP API through a topic into Parquet."""

__version__ = "0.1.0"

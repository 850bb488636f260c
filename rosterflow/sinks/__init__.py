"""Data sinks: streaming file tables and tables with atomic commits."""

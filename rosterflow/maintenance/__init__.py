"""Batch jobs that rewrite stored profiles: compaction, repair, retention, erasure and export."""

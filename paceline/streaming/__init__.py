"""Structured Streaming variants of the ingest and upsert jobs."""

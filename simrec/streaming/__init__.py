"""Structured Streaming versions of the ingest, visit-set, count and word-count jobs."""
